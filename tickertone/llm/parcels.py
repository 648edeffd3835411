"""Materialize rows as compressed bundles with stable IDs, for jobs that must reread exactly the same rows.

A bundle holds consecutive rows with a bounded amount of text, so no ID or text value can cause skew.
It is written once to the shared directory, so all later stages and retries read identical data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import iter_batch_slices
from tickertone.llm.texts import TEXT_BATCH_BYTES, iter_text_batches
from tickertone.session import get_job_dir

PARCEL_BYTES = 8 << 20
# Bundles are large and already compressed, so Parquet should buffer only a few at a time and not re-encode them.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def materialize_bundles(rows: DataFrame) -> DataFrame:
    """Materialize rows that have a ``text`` column as bundles with a ``parcel`` ID, ``n_bytes`` and serialized ``rows``.

    Texts are never split, so a very long text produces an oversized bundle. Empty input produces no bundles.
    """
    spark = rows.sparkSession
    target_bytes = PARCEL_BYTES
    packed = rows.mapInArrow(
        lambda batches: _pack_bundles(batches, target_bytes),
        "n_bytes long, rows binary",
    )
    bundles = packed.withColumn("parcel", F.monotonically_increasing_id())
    path = get_job_dir(spark, "parcels")
    bundles.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(bundles.schema).parquet(path)


def unpack_bundle(
    rows: pa.BinaryScalar,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield a bundle's rows in batches, each with its UTF-8 encoded texts. Null text is treated as empty."""
    for batch in pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ):
        for row_slice, texts in iter_text_batches(
            batch["text"].cast(pa.large_binary()).fill_null(b"")
        ):
            yield batch[row_slice], texts


def _pack_bundles(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_batch_slices(sizes, min(target_bytes, TEXT_BATCH_BYTES)):
            buffer.append(batch[row_slice])
            n_bytes += buffer[-1].nbytes
            if n_bytes >= target_bytes:
                yield _serialize_bundle(buffer, n_bytes)
                buffer, n_bytes = [], 0
    if buffer:
        yield _serialize_bundle(buffer, n_bytes)


def _serialize_bundle(batches: list[pa.RecordBatch], n_bytes: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return pa.record_batch(
        {"n_bytes": [n_bytes], "rows": [sink.getvalue().to_pybytes()]}
    )
