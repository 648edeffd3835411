"""Group near-duplicate documents by their SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickertone.llm.components import connected_components
from tickertone.llm.frames import (
    find_hot_keys,
    salted_left_join,
    materialize_with_row_id,
    row_key,
    unique_column_name,
)
from tickertone.llm.pigeonhole import BITS, find_hamming_edges
from tickertone.llm.texts import map_texts, iter_word_batches
from tickertone.session import materialize

SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint: the bits that are set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms one shingle. Null texts and texts without words hash to 0.
    """

    def hash_texts(texts: list[bytes]) -> pa.Array:
        votes = np.zeros((len(texts), BITS), np.int64)
        for text_votes, text in zip(votes, texts):
            for hashes in _shingle_hashes(text.lower(), shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
                text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        return pa.array(np.packbits(votes > 0).view(np.int64))

    return map_texts(lambda: hash_texts, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Fingerprints are deduplicated before the search, so any number of copies costs one entry. All texts
    without words form one group, and duplicate rows get the same group. A row with a null id adds no
    edges and has a null group. Groups with the same smallest id are treated as one.
    """
    groups = _assign_components(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    return groups.select(
        F.col("row_key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id in each ``find_near_duplicate_groups`` group, preserving the schema.

    Rows with a null id are deduplicated by exact text. Hot keys (very frequent id and text pairs) are
    deduplicated within each task before the texts are shuffled.
    """
    join_keys = [
        unique_column_name(docs, "id_hash"),
        unique_column_name(docs, "text_hash"),
    ]
    doc_id = F.col("row_key.id")
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    representatives = (
        _assign_components(fingerprints, max_distance)
        .filter(doc_id.eqNullSafe(F.col("component_id")))
        .groupBy(
            doc_id.alias("id"), F.when(doc_id.isNull(), F.col("row_key.text_hash"))
        )
        .agg(F.min("row_key.text_hash").alias("text_hash"))
        .select(F.xxhash64("id"), "text_hash")
    )
    # Using plain columns as keys lets the join and the deduplication share one shuffle of the texts.
    keyed = docs.withColumns(
        dict(zip(join_keys, [F.xxhash64(id_col), F.xxhash64(text_col)]))
    )
    if hot_keys := find_hot_keys(
        fingerprints, F.xxhash64(F.xxhash64(doc_id), "row_key.text_hash")
    ):
        is_hot = F.xxhash64(*join_keys).isin(hot_keys)
        keyed = keyed.filter(~is_hot).union(
            keyed.filter(is_hot).dropDuplicates(join_keys)
        )
    return (
        keyed.join(representatives.toDF(*join_keys), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    hashed = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    return materialize_with_row_id(hashed, "serial", "fingerprints")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    doc_id = F.col("row_key.id").cast("long")
    distinct = (
        fingerprints.filter(doc_id.isNotNull())
        .groupBy("fingerprint")
        .agg(F.min(doc_id).alias("node"))
    )
    nodes = materialize(distinct, "distinct-fingerprints")
    components = connected_components(find_hamming_edges(nodes, max_distance))
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    labelled = salted_left_join(fingerprints, labels, "fingerprint", "serial")
    return labelled.withColumn(
        "component_id", F.when(doc_id.isNotNull(), F.col("component_id"))
    )


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    words, has_full_shingle = [], False
    for word_batch in iter_word_batches(text):
        words = words[max(0, len(words) - size + 1) :] + word_batch
        if len(words) >= size:
            shingles = map(b" ".join, zip(*(words[start:] for start in range(size))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)),
                np.uint64,
                len(words) - size + 1,
            )
            has_full_shingle = True
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
