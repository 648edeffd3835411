"""Deduplicate a stream over its full history with bounded state.

An event-time watermark would bound the state but drop late rows. Instead, each row's digest is stored in
two tiers. The state store holds recent digests by *processing time*, so no row is ever considered late.
A table partitioned by month holds all digests. Each batch looks up only its own dates in that table, and
only the digests that may have been evicted from the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.session import run_in_parallel
from tickertone.sources.tables import VersionedTable

STATE_TTL_SECONDS = 3_600
DIGEST_BYTES = 16

BatchHandler = Callable[[DataFrame, int], None]


class StreamDeduplicator:
    """Two-tier deduplicator: apply ``drop_recent`` to the stream and wrap its batch handler in ``dropping_older``.

    The state store retains a digest for one to two times ``state_seconds``, plus one batch. The clock on the
    machine running the stream must never be set back by more than that.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_seconds: int = STATE_TTL_SECONDS
    ) -> None:
        self.state_seconds = state_seconds
        self.digests = VersionedTable(
            spark, path, ["digest"], "day date, digest binary, expires_at long", "day"
        )

    def drop_recent(
        self, stream: DataFrame, dedup_key: Column, day: Column
    ) -> DataFrame:
        """Drop rows whose ``dedup_key`` is still in the state store. The key is a string that determines ``day``."""
        digest = F.substring(F.unhex(F.sha2(dedup_key, 256)), 1, DIGEST_BYTES)
        timestamped = stream.withColumns(
            {"digest": digest, "day": day, "arrived_at": F.current_timestamp()}
        )
        watermarked = timestamped.withWatermark(
            "arrived_at", f"{self.state_seconds} seconds"
        )
        return watermarked.dropDuplicatesWithinWatermark(["digest"])

    def dropping_older(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to drop previously seen rows and store new digests. Rows with a null digest pass through.

        A batch replayed after a restart keeps its original arrival time, so its own digests do not filter it out.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            arrival_micros = F.unix_micros("arrived_at")
            latest_arrival_by_day = dict(
                batch.groupBy("day").agg(F.max(arrival_micros)).collect()
            )
            latest_arrival_by_day.pop(None, None)
            if latest_arrival_by_day:
                batch = batch.join(
                    self.forgotten(
                        list(latest_arrival_by_day), max(latest_arrival_by_day.values())
                    ),
                    "digest",
                    "left_anti",
                )
            new_digests = batch.filter(F.isnotnull("digest")).withColumn(
                "expires_at", arrival_micros + self.state_seconds * 10**6
            )
            deduplicated = batch.drop("digest", "day", "arrived_at")
            run_in_parallel(
                self.digests.spark,
                [
                    lambda: self.digests.append(new_digests),
                    lambda: handler(deduplicated, batch_id),
                ],
            )

        return process_batch

    def forgotten(self, days: Sequence[date], now_micros: int) -> DataFrame:
        """Return stored digests for ``days`` that may be evicted from state by ``now_micros`` (epoch microseconds)."""
        return (
            self.digests.read_days(days)
            .filter(F.col("expires_at") < now_micros)
            .select("digest")
        )
