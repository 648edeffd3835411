"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

``tokenize_into_chunks`` splits only documents longer than a sequence, ``pack_chunks`` assigns each chunk a
sequence and offset, and ``build_padded_sequences`` concatenates the token IDs. Only the length histogram is
collected to the driver; the resulting packing plan is applied to chunks by their rank within each length class.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm.arrays import expand_ranges, iter_batch_slices
from tickertone.llm.cutting_stock import (
    MAX_PRICING_ROUNDS,
    MAX_PRICINGS,
    solve_cutting_stock,
    bucket_lengths,
)
from tickertone.llm.frames import (
    find_hot_keys,
    materialize_with_row_id,
    quoted,
    unique_column_name,
    utf8_bytes,
)
from tickertone.llm.tokenizing import ID_BYTES, make_id_encoder_loader

CAPACITY = 4096
TEXT_BYTES_PER_BATCH = 3 << 20
RANK_SALT_BUCKETS = 1024
CHUNK_SCHEMA = "start long, length long, ids binary, doc_tokens long"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it every ``capacity`` tokens.

    Each chunk has its document ID, its ``start`` and ``length`` within the document, its token ``ids`` as
    little-endian uint32 values, and the document's total ``doc_tokens``. A null or empty text yields only ``eos_id``.
    Rows are chunked independently, regardless of ID. ``tokenizer_path`` is the path to a ``tokenizers`` file.
    """
    load_encoder = make_id_encoder_loader(docs.sparkSession, tokenizer_path)
    eos_bytes = _token_id_to_bytes(eos_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch[1]).to_numpy(), TEXT_BYTES_PER_BATCH
            ):
                encoded = [
                    ids + eos_bytes
                    for ids in encoder.encode(batch[1][row_slice]).to_pylist()
                ]
                doc_lengths = np.array([len(ids) // ID_BYTES for ids in encoded])
                doc_idx, chunk_idx = expand_ranges(
                    np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
                )
                starts, chunk_bytes = chunk_idx * capacity, ID_BYTES * capacity
                chunks = [
                    ids[offset : offset + chunk_bytes]
                    for ids in encoded
                    for offset in range(0, len(ids), chunk_bytes)
                ]
                lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
                yield pa.record_batch(
                    [
                        batch[0][row_slice].take(doc_idx),
                        starts,
                        lengths,
                        chunks,
                        doc_lengths[doc_idx],
                    ],
                    names,
                )
                # Arrow would otherwise hold on to its peak memory in a worker that later stages reuse.
                pa.default_memory_pool().release_unused()

    texts = docs.select(id_col, utf8_bytes(text_col))
    schema = StructType([texts.schema[0], *StructType.fromDDL(CHUNK_SCHEMA)])
    names = schema.fieldNames()
    return texts.mapInArrow(tokenize_partition, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    max_classes: int = MAX_PRICING_ROUNDS,
    unhashed: Collection[str] = (),
    max_pricings: int | None = MAX_PRICINGS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Preserves all rows and columns; omit ``ids`` if only the assignments are needed. Raises ``ValueError`` if a
    ``length`` is null or outside 1 to ``capacity``. Chunks in a length class are ranked by row hash, so the packing
    is deterministic and adjacent chunks are unrelated. Duplicate rows each get their own assignment.
    Columns in ``unhashed`` do not affect the assignments and are only joined back at the end, so list large
    columns there. For ``max_pricings``, see ``solve_lp_relaxation``.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    row_id_col = unique_column_name(chunks, "piece_key")
    materialized = materialize_with_row_id(unassigned, row_id_col, "pieces")
    assignments = _assign_sequences(
        materialized.drop(*unhashed), capacity, max_classes, max_pricings, row_id_col
    )
    if not unhashed:
        return assignments.drop(row_id_col)
    return materialized.join(
        assignments.select(row_id_col, "sequence_id", "offset").hint("shuffle_hash"),
        row_id_col,
    ).drop(row_id_col)


def padded_length(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Return the padded sequence length: ``n_tokens`` if it is a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def build_padded_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Build one row per sequence with ``n_tokens``, the chunk ``offsets`` for attention masks, and padded ``ids``."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    n_bytes = (ID_BYTES * padded_length(F.col("n_tokens"), capacity)).cast("int")
    padded_ids = F.rpad(concatenated_ids, n_bytes, F.lit(_token_id_to_bytes(pad_id)))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _assign_sequences(
    chunks: DataFrame,
    capacity: int,
    max_classes: int,
    max_pricings: int | None,
    row_id_col: str,
) -> DataFrame:
    sizes, demand = bucket_lengths(_length_histogram(chunks, capacity), max_classes)
    lengths = np.arange(capacity + 1)
    length_to_class = pa.table(
        {"length": lengths, "class": np.searchsorted(sizes, lengths)}
    )
    slots = _build_slot_table(
        solve_cutting_stock(sizes, demand, capacity, max_pricings)
    )

    def broadcast_table(table: pa.Table) -> DataFrame:
        """Broadcast a lookup table. Both tables are bounded in size by the capacity and number of classes."""
        return F.broadcast(chunks.sparkSession.createDataFrame(table))

    hashable_cols = [
        quoted(name)
        for name, dtype in chunks.drop(row_id_col).dtypes
        if not re.search("map<|variant", dtype)
    ]
    hashed = chunks.select(
        "length", F.xxhash64(*hashable_cols).alias("draw"), F.struct("*").alias("piece")
    )
    ranked = _with_rank(
        hashed.join(broadcast_table(length_to_class), "length"),
        F.col("piece")[row_id_col],
        find_hot_keys(hashed, "draw"),
    )
    assigned = (
        ranked.join(broadcast_table(slots), "class")
        .filter(
            (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("stop_rank"))
        )
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    return assigned.select(
        "piece.*",
        "sequence_id",
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    """Count the chunks of each length from 0 to ``capacity``."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_slot_table(plan: list[tuple[np.ndarray, int]]) -> pa.Table:
    """Build one row per pattern and length class with its rank range, first sequence ID and chunks per sequence."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for class_id in np.flatnonzero(pattern):
            first_rank = next_rank.get(class_id, 0)
            next_rank[class_id] = first_rank + n_sequences * pattern[class_id]
            rows.append(
                (
                    class_id,
                    first_rank,
                    next_rank[class_id],
                    first_sequence,
                    pattern[class_id],
                )
            )
        first_sequence += n_sequences
    names = ["class", "first_rank", "stop_rank", "first_sequence", "per_sequence"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _with_rank(df: DataFrame, row_id: Column, hot_hashes: list[int]) -> DataFrame:
    """Add a zero-based ``rank`` within each class, salting the window so no task processes an entire class.

    Rows that share a hot hash are distributed by ``row_id`` over dedicated salt buckets, so together they
    occupy the same contiguous rank range regardless of their row IDs.
    """
    salt = F.pmod("draw", F.lit(RANK_SALT_BUCKETS))
    if hot_hashes:
        hot_idx = F.array_position(F.lit(hot_hashes), F.col("draw"))
        salt = F.when(
            hot_idx > 0,
            hot_idx * RANK_SALT_BUCKETS
            + F.pmod(F.xxhash64(row_id), F.lit(RANK_SALT_BUCKETS)),
        ).otherwise(salt)
    salted = df.withColumn("salt", salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("class").orderBy("salt")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("class", "salt")
        .count()
        .select("class", "salt", preceding_count.alias("base"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("class", "salt").orderBy("draw")
    )
    return salted.join(rank_offsets, ["class", "salt"]).withColumn(
        "rank", F.col("base") + local_rank - 1
    )
