"""Start streaming queries and run them until all available input is processed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertone.session import task_count
from tickertone.sources.tables import VersionedTable

# Backfill state can exceed the heap, so store it on disk in RocksDB with changelog checkpointing.
# No-data micro-batches are disabled because state eviction can wait for the next non-empty batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame], None], checkpoint_path: str
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to ``handler``. A batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(lambda batch, _: handler(batch))


def foreach_batch_with_id(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], table: VersionedTable
) -> DataStreamWriter:
    """Pass each batch of a stateful stream, with its batch ID, to a ``handler`` that updates ``table``.

    The batch is cached so that reusing it does not reload the state. Adaptive query execution is disabled in a
    stateful stream's session, which would leave skewed partitions unsplit and write a small file per task and month.
    To avoid this, the batch is passed to the table's session through a global temp view.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        spark = table.spark
        view_name = f"batch_{uuid.uuid4().hex}"
        try:
            batch.persist().createGlobalTempView(view_name)
            handler(
                spark.table(
                    f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                batch_id,
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)
            batch.unpersist()

    return stream.writeStream.option(
        "checkpointLocation", f"{table.path}/_progress"
    ).foreachBatch(process_cached_batch)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, applying default state store and shuffle settings unless the session overrides them."""
    settings = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all currently available input is processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(spark, writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
