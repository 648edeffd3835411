"""Session setup, the shared working directory, and helpers for multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CANCEL_INTERVAL_SECONDS = 0.02

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Scoring and window functions are CPU-intensive, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Merges, streams and model jobs run the same plans repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the jobs also run on any other session."""
    builder = SparkSession.builder.appName("tickertone")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset and get a temporary folder.
    Spark's own checkpoints go there too.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage but preserving partitions and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_job_dir(spark: SparkSession, job_name: str, out_dir: str | None = None) -> str:
    """Return the directory for a job's tables and models: ``out_dir``, or a unique path in the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = get_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails or the caller is interrupted, the remaining jobs are cancelled and the first error is raised
    once all actions have stopped. Cancellation uses a per-call job tag, so other jobs in the session are unaffected.
    """
    sc = spark.sparkContext
    tag = f"side-by-side-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = []
        try:
            futures.extend(
                pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
                for action in actions
            )
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            # Cancel repeatedly, because an action that is between two Spark jobs misses a single cancellation.
            while pending := [future for future in futures if not future.done()]:
                sc.cancelJobsWithTag(tag)
                wait(pending, CANCEL_INTERVAL_SECONDS)
    return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size because data volume does not reflect cost.

    Uses the session's shuffle partition count, with at least one partition per core. Spark's default
    for that setting is meant for clusters, so it is ignored in local mode.
    """
    config_key = "spark.sql.shuffle.partitions"
    partitions = (
        spark.conf.get(config_key, "1")
        if _is_local_mode(spark)
        else spark.conf.get(config_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
