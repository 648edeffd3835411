"""Detect evaluation benchmark contamination in training documents using Wu-Manber search.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased, so
matching ignores ASCII case, punctuation and whitespace. Each benchmark item is split into n-grams of
``window`` words; a shorter item is a single n-gram, and an item without words has none.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import as_lists, as_structs
from tickertone.llm.frames import ascii_lower, row_key, unique_column_name
from tickertone.llm.texts import map_texts
from tickertone.llm.wu_manber import SearchTables, NormalizedWords, build_tables, search
from tickertone.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TABLE_BYTES = 96 << 20
TABLE_BYTES_PER_WINDOW = 64
MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, stop: long>>, item_ids array<string>"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``), keeping all rows.

    Adds ``n_words``; ``hit_spans``, the merged word spans covered by matching n-grams, as zero-based
    ``start`` and exclusive ``stop``; ``n_hit``, the number of words in those spans; and ``item_ids``,
    the distinct ids of the matched items, as sorted strings.

    Null or empty text has no words. Duplicate items count once. Items with a null id are matched
    but omitted from ``item_ids``. Document ids may be null or duplicated.

    The search tables are broadcast to avoid shuffling the documents. If the tables exceed
    ``max_table_bytes``, the search runs in several passes of about that size and the results are joined.
    """
    ngrams = materialize(_extract_ngrams(benchmark, window), "benchmark-windows")
    row_bytes = (
        F.length("pattern")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + TABLE_BYTES_PER_WINDOW
    )
    n_passes = (ngrams.agg(F.sum(row_bytes)).first()[0] or 0) // max_table_bytes + 1
    pass_id = F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_passes))
    first_pass, *extra_passes = [
        _find_matches(ngrams.filter(pass_id == i), text_col) for i in range(n_passes)
    ]

    first_col, extra_col, key_col = (
        unique_column_name(docs, c) for c in ("findings", "later_findings", "row_key")
    )
    annotated = docs.withColumn(first_col, first_pass)
    matches = F.array(first_col)
    if extra_passes:
        dfs = [
            docs.select(row_key(id_col, text_col).alias(key_col), expr.alias(extra_col))
            for expr in extra_passes
        ]
        hits = reduce(DataFrame.union, [materialize(df, "findings") for df in dfs])
        hits = (
            hits.filter(F.size(F.col(extra_col).spans) > 0)
            .groupBy(key_col)
            .agg(F.collect_set(extra_col).alias(extra_col))
        )
        annotated = annotated.join(
            hits, row_key(id_col, text_col) == F.col(key_col), "left"
        )
        matches = F.concat(matches, F.coalesce(extra_col, F.array()))

    spans = _merge_spans(F.flatten(matches["spans"]))
    return (
        annotated.withColumns({"n_words": F.col(first_col).n_words, "hit_spans": spans})
        .withColumn(
            "n_hit",
            F.aggregate(
                "hit_spans",
                F.lit(0).cast("long"),
                lambda acc, s: acc + s.stop - s.start,
            ),
        )
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.flatten(matches["item_ids"])))
        )
        .drop(first_col, extra_col, key_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, leaving the columns unchanged."""
    wrapped = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    return (
        with_contamination(wrapped, benchmark, window)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _extract_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract the distinct n-grams of each item, as a ``pattern`` of ``length`` words."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    patterns = F.transform(
        starts,
        lambda start: F.array_join(F.slice("words", start, length), " ").cast("binary"),
    )
    return items.select(
        "item_id", length.alias("length"), F.explode(patterns).alias("pattern")
    ).distinct()


def _find_matches(ngrams: DataFrame, text_col: str) -> Column:
    """Build a column expression that searches each text for a bounded set of n-grams.

    Each pattern length gets its own tables; otherwise one short item would reduce the shifts for all patterns.
    """
    patterns = (
        ngrams.groupBy("length", "pattern")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .toArrow()
    )
    search_indexes = []
    for length in patterns["length"].unique().to_pylist():
        group = patterns.filter(pc.field("length") == length)
        tables = build_tables(group["pattern"].combine_chunks(), length)
        search_indexes.append((tuple(tables), group["item_ids"].combine_chunks()))
    indexes_bc = ngrams.sparkSession.sparkContext.broadcast(search_indexes)
    return map_texts(
        lambda: lambda texts: _search_texts(texts, indexes_bc.value),
        MATCH_SCHEMA,
        text_col,
    )


def _search_texts(
    texts: list[bytes], search_indexes: list[tuple[tuple, pa.Array]]
) -> pa.Array:
    words = NormalizedWords(texts)
    spans = [np.empty((2, 0), np.int64)]
    matched_items = [set() for _ in texts]
    for fields, item_ids in search_indexes:
        tables = SearchTables(*fields)
        starts, pattern_ids = search(words, tables)
        spans.append(np.stack([starts, starts + tables.length]))
        unique_pattern_ids = np.unique(pattern_ids)
        items_by_pattern = dict(
            zip(
                unique_pattern_ids.tolist(),
                item_ids.take(unique_pattern_ids).to_pylist(),
            )
        )
        for text_idx, pattern_id in set(
            zip(words.text_of(starts).tolist(), pattern_ids.tolist())
        ):
            matched_items[text_idx].update(items_by_pattern[pattern_id])

    spans = np.hstack(spans)
    starts, stops = spans[:, np.argsort(spans[0])]
    stops = np.maximum.accumulate(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= stops[:-1]
    text_indices = words.text_of(starts[is_new_span])
    offsets = words.first_of_text[text_indices]
    merged_spans = as_structs(
        start=starts[is_new_span] - offsets,
        stop=stops[np.roll(is_new_span, -1)] - offsets,
    )
    return as_structs(
        n_words=np.diff(words.first_of_text),
        spans=as_lists(merged_spans, text_indices, len(texts)),
        item_ids=pa.array(map(list, matched_items), pa.list_(pa.string())),
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""
    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    boundary_pairs = F.arrays_zip(
        starts.alias("start"), F.array_prepend(stops, -1).alias("stop")
    )
    gaps = F.filter(
        boundary_pairs, lambda pair: pair.start.isNull() | (pair.start > pair.stop)
    )
    n_spans = F.size(gaps) - 1
    return F.arrays_zip(
        F.slice(gaps["start"], 1, n_spans).alias("start"),
        F.slice(gaps["stop"], 2, n_spans).alias("stop"),
    )
