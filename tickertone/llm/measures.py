"""Compute the text metrics used by heuristic quality filters, as input for auditing those filters."""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import as_structs
from tickertone.llm.frames import salted_left_join, quoted, utf8_bytes
from tickertone.llm.texts import map_texts, iter_word_batches
from tickertone.session import materialize

CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"
# In UTF-8, every byte of a code point after the first falls in this range.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)


def measure_texts(
    docs: DataFrame,
    keep: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, the ``keep`` columns, the ``COUNT_COLUMNS`` of its full text and an ``is_repeat`` flag.

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty. A row is flagged as a
    duplicate if a row with a smaller ID has the same text, compared by SHA-256. Rows tied for the smallest ID and
    rows with a null ID are never flagged. Text is not shuffled, and the join is salted to handle heavy duplication.
    """
    counts = map_texts(
        lambda: _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        text_col,
    )
    projected = docs.select(
        F.struct(id_col, *map(quoted, keep)),
        counts,
        F.unhex(F.sha2(utf8_bytes(text_col), 256)),
    )
    metrics = materialize(projected.toDF("row", "counts", "digest"), "measures")
    doc_id = F.col("row")[id_col]
    id_ranges = metrics.groupBy("digest").agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    )
    joined = salted_left_join(
        metrics,
        id_ranges.filter(F.col("first") < F.col("last")).drop("last"),
        "digest",
        doc_id,
    )
    return joined.select(
        "row.*",
        "counts.*",
        F.coalesce(doc_id > F.col("first"), F.lit(False)).alias("is_repeat"),
    )


def _compute_text_counts(texts: list[bytes]) -> pa.Array:
    def compute_counts(text: bytes) -> tuple[int, ...]:
        n_words, distinct_words = 0, set()
        for words in iter_word_batches(text):
            n_words += len(words)
            distinct_words.update(words)
        n_capitals, n_symbols = (
            len(text) - len(text.translate(None, chars))
            for chars in (CAPITALS, SYMBOLS)
        )
        return (
            n_words,
            len(distinct_words),
            len(text.translate(None, UTF8_CONTINUATION_BYTES)),
            n_capitals,
            n_symbols,
        )

    return as_structs(
        **dict(zip(COUNT_COLUMNS, map(pa.array, zip(*map(compute_counts, texts)))))
    )
