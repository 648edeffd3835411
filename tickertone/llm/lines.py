"""Remove boilerplate lines shared by many documents, such as menus, licences and cookie notices.

Line text is never shuffled or joined. The 64-bit line hashes are counted once, and a sharded minimal perfect
hash over the distinct hashes indexes compact fingerprint and count arrays used for per-document lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickertone.llm.arrays import as_structs, sizes_to_offsets
from tickertone.llm.frames import unique_column_name
from tickertone.llm.perfect_hash import (
    SHARD_ARRAYS_SCHEMA,
    MAX_COUNT,
    build_shard,
    read_counts,
)
from tickertone.llm.probing import (
    MAX_BROADCAST_BYTES,
    LookupFn,
    TextLookup,
    ShardedArrays,
    distinct_keys,
    shard_for_key,
    with_lookup_column,
)
from tickertone.session import materialize, task_count

KEYS_PER_SHARD = 500_000


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of all lines that occur in at least ``min_documents`` documents."""

    arrays: ShardedArrays
    min_documents: int


def index_lines(
    docs: DataFrame, text_col: str = "text", min_documents: int = 2
) -> LineIndex:
    """Compute the document frequency of each distinct line and store it in a perfect hash index.

    Lines are keyed after stripping ASCII whitespace and lowercasing A-Z. Blank lines are not counted.
    Lines in fewer than ``min_documents`` documents are not stored, because a fingerprint mismatch
    already identifies them as rare. The index can be reused for any threshold of at least ``min_documents``.
    """
    # Use explode_outer so Spark does not hash each text a second time just to check for an empty array.
    keys = docs.select(
        F.explode_outer(distinct_keys(_line_keys, text_col)).alias("key")
    )
    all_counts = keys.groupBy("key").agg(F.count("key").alias("documents"))
    counts = materialize(
        all_counts.filter(F.col("documents") >= max(min_documents, 1)), "line-counts"
    )
    n_shards = max(task_count(docs.sparkSession), counts.count() // KEYS_PER_SHARD + 1)
    shards = (
        counts.withColumn("shard", shard_for_key("key", n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, f"shard long, n_bytes long, {SHARD_ARRAYS_SCHEMA}")
    )
    return LineIndex(
        ShardedArrays(materialize(shards, "line-index"), n_shards, read_counts),
        min_documents,
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Preserves all rows and columns, replaces the text with its remaining lines, and adds ``n_lines``
    (before removal) and ``n_dropped``. Lines are split on line feeds, and blank lines are always kept.
    A null or empty text counts as one blank line. Its output is empty, as is that of a text whose lines
    are all removed. Each row counts as one document, regardless of its ID or how often it repeats a
    line. If no ``index`` is given, one is built from ``docs``.
    """
    index = index or index_lines(docs, text_col, min(min_documents, 2))
    if not max(index.min_documents, 1) <= min_documents <= MAX_COUNT:
        raise ValueError(
            f"min_documents must lie between {max(index.min_documents, 1)} and {MAX_COUNT}"
        )

    def clean_batch(texts: list[bytes], lookup_fn: LookupFn) -> pa.Array:
        lines, keys, is_nonblank, n_lines = _split_and_hash_lines(texts)
        counts = np.zeros(len(keys), np.int64)
        counts[is_nonblank] = lookup_fn(keys[is_nonblank])
        is_common = (counts >= min_documents).tolist()
        offsets = sizes_to_offsets(n_lines).tolist()
        retained_lines = [
            [lines[i] for i in range(*span) if not is_common[i]]
            for span in zip(offsets, offsets[1:])
        ]
        return as_structs(
            text=pa.array(map(b"\n".join, retained_lines), pa.binary()),
            n_lines=n_lines,
            n_dropped=n_lines - [len(doc_lines) for doc_lines in retained_lines],
        )

    result_col = unique_column_name(docs, "cleaned")
    lookup = TextLookup(
        lambda texts: _line_keys(texts)[0],
        clean_batch,
        "text binary, n_lines long, n_dropped long",
    )
    cleaned = with_lookup_column(
        docs, result_col, index.arrays, lookup, text_col, max_broadcast_bytes
    )
    result = F.col(result_col)
    columns = {
        text_col: result.text.cast("string"),
        "n_lines": result.n_lines,
        "n_dropped": result.n_dropped,
    }
    return cleaned.withColumns(columns).drop(result_col)


def _split_and_hash_lines(
    texts: list[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return all lines, their key hashes, a mask of non-blank lines and the number of lines per text."""
    lines = b"\n".join(texts).split(b"\n")
    keys = [line.strip().lower() for line in lines]
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    is_nonblank = np.fromiter(map(bool, keys), bool, len(keys))
    return (
        lines,
        hashes,
        is_nonblank,
        np.array([text.count(b"\n") + 1 for text in texts]),
    )


def _line_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    _, keys, is_nonblank, n_lines = _split_and_hash_lines(texts)
    return keys[is_nonblank], np.repeat(np.arange(len(texts)), n_lines)[is_nonblank]


def _build_shard(counts: pa.Table) -> pa.Table:
    arrays = build_shard(
        counts["key"].to_numpy().view(np.uint64), counts["documents"].to_numpy()
    )
    row = {
        "shard": counts["shard"][0].as_py(),
        "n_bytes": sum(a.nbytes for a in arrays.values()),
        **arrays,
    }
    return pa.Table.from_pylist([row])
