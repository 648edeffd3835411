"""Count tokens per document section, tokenizing each document once as a whole.

Tokenizing sections separately would change the tokens at section boundaries, and the counts would
not add up. Instead, token character spans are interval-joined to the sections. Both sides are
sorted and belong to one row, so the join is a merge within the task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import as_lists, as_structs, expand_ranges, sizes_to_offsets
from tickertone.llm.frames import unique_column_name
from tickertone.llm.texts import map_texts
from tickertone.llm.tokenizing import make_span_encoder_loader

LARGEST_OVERLAP, FIRST_SECTION, LAST_SECTION = RULES = (
    "largest_overlap",
    "first_section",
    "last_section",
)
LAYOUT_SCHEMA = "array<struct<name: string, skip: long, length: long>>"
TOKEN_COUNTS_SCHEMA = (
    "n_tokens long, n_outside long, n_crossing long,"
    " sections array<struct<name: string, start: long, stop: long, n_tokens: long, n_crossing: long>>"
)


def prose_sections(text: Column | str) -> Column:
    """Build a layout with the first sentence as the ``lead`` and the rest of each line as a ``paragraph``.

    Each section includes its trailing spaces or line feed.
    """
    parts = F.regexp_extract_all(text, F.lit(r"\A[^\n]*?[.!?] ++|[^\n]*+\n|[^\n]++"), 0)
    return F.transform(
        parts,
        lambda part, i: _section_struct(
            F.when(i == 0, "lead").otherwise("paragraph"), 0, F.length(part)
        ),
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate named fields with ``separator`` and return the text and its layout. Nulls are treated as empty."""
    values = [F.coalesce(value, F.lit("")) for value in fields.values()]
    sections = [
        _section_struct(F.lit(name), len(separator) if i else 0, F.length(value))
        for i, (name, value) in enumerate(zip(fields, values))
    ]
    return F.concat_ws(separator, *values), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    vocab_path: str,
    layout: Column,
    text: Column | str = "text",
    rule: str = LARGEST_OVERLAP,
) -> DataFrame:
    """Add ``n_tokens``, ``n_outside``, ``n_crossing`` and ``sections``, keeping all rows and columns.

    ``layout`` lists a row's sections in order, each with its ``name``, the characters to ``skip`` after
    the previous section, and its ``length``. ``sections`` holds each section's ``start``, exclusive ``stop``,
    ``n_tokens`` and ``n_crossing``, the number of its tokens that cross its boundaries.

    Every token is counted once. A token that overlaps several sections is assigned according to ``rule``:
    to the first, the last, or the one with the largest overlap, with ties going to the earlier section.
    A token that overlaps no section is counted in ``n_outside``. Empty sections get no tokens.

    A null or empty text has no tokens, and a null layout has no sections. Null or negative skips and
    lengths are treated as 0, and sections are clipped to the text. Special tokens are encoded as ordinary text,
    and invalid UTF-8 is replaced. For supported ``vocab_path`` formats, see ``tokenizing.make_span_encoder_loader``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    load_encoder = make_span_encoder_loader(docs.sparkSession, vocab_path)

    def make_counter() -> Callable[[list[bytes], pa.Array], pa.Array]:
        encode_spans = load_encoder()

        def count_batch(texts: list[bytes], layouts: pa.Array) -> pa.Array:
            n_chars = np.array([len(text.decode()) for text in texts])
            return _count_tokens_by_section(
                [encode_spans(text) for text in texts], n_chars, layouts, rule
            )

        return count_batch

    temp_col = unique_column_name(docs, "token_counts")
    with_counts = docs.withColumn(
        temp_col,
        map_texts(
            make_counter,
            TOKEN_COUNTS_SCHEMA,
            F.make_valid_utf8(text),
            layout.cast(LAYOUT_SCHEMA),
        ),
    )
    fields = with_counts.schema[temp_col].dataType.fieldNames()
    return with_counts.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _section_struct(name: Column, skip: int, length: Column) -> Column:
    return F.struct(
        name.alias("name"), F.lit(skip).alias("skip"), length.alias("length")
    )


def _count_tokens_by_section(
    spans: list[tuple[np.ndarray, np.ndarray]],
    n_chars: np.ndarray,
    layouts: pa.Array,
    rule: str,
) -> pa.Array:
    """Count tokens per section for a batch of texts, using batch-wide offsets so that one join covers them all."""
    n_docs = len(spans)
    doc_offsets = sizes_to_offsets(n_chars)
    n_sections = pc.list_value_length(layouts).fill_null(0).to_numpy()
    doc_idx = np.repeat(np.arange(n_docs), n_sections)
    names, *sizes = layouts.flatten().flatten()
    skips, lengths = (
        np.clip(size.fill_null(0).to_numpy(), 0, n_chars[doc_idx]) for size in sizes
    )
    section_offsets = sizes_to_offsets(skips + lengths)
    ends = section_offsets[1:] - section_offsets[sizes_to_offsets(n_sections)[doc_idx]]
    starts = np.minimum(ends - lengths, n_chars[doc_idx])
    stops = np.minimum(ends, n_chars[doc_idx])

    token_spans = np.hstack(
        [np.add(span, offset) for span, offset in zip(spans, doc_offsets)]
    )
    non_empty = np.flatnonzero(starts < stops)
    section_idx, is_crossing = _interval_join(
        token_spans,
        (np.stack([starts, stops]) + doc_offsets[doc_idx])[:, non_empty],
        rule,
    )
    section_idx = non_empty[section_idx]
    n_tokens = np.array([len(span[0]) for span in spans])
    sections = as_structs(
        name=names,
        start=starts,
        stop=stops,
        n_tokens=np.bincount(section_idx, minlength=len(doc_idx)),
        n_crossing=np.bincount(section_idx[is_crossing], minlength=len(doc_idx)),
    )
    return as_structs(
        n_tokens=n_tokens,
        n_outside=n_tokens - np.bincount(doc_idx[section_idx], minlength=n_docs),
        n_crossing=np.bincount(doc_idx[section_idx[is_crossing]], minlength=n_docs),
        sections=as_lists(sections, doc_idx, n_docs),
    )


def _interval_join(
    token_spans: np.ndarray, section_spans: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned section index and a boundary-crossing flag for each token that overlaps a section."""
    starts, stops = section_spans
    lo = np.searchsorted(stops, token_spans[0], "right")
    hi = np.searchsorted(starts, token_spans[1])
    has_overlap = lo < hi
    (token_starts, token_stops), lo, hi = (
        token_spans[:, has_overlap],
        lo[has_overlap],
        hi[has_overlap],
    )
    assigned = hi - 1 if rule == LAST_SECTION else lo
    if rule == LARGEST_OVERLAP:
        ambiguous = np.flatnonzero(hi - lo > 1)
        range_idx, section_idx = expand_ranges(lo[ambiguous], hi[ambiguous])
        overlap = np.minimum(
            token_stops[ambiguous[range_idx]], stops[section_idx]
        ) - np.maximum(token_starts[ambiguous[range_idx]], starts[section_idx])
        assigned[ambiguous] = section_idx[np.lexsort((-overlap, range_idx))][
            np.searchsorted(range_idx, np.arange(len(ambiguous)))
        ]
    return assigned, (token_starts < starts[assigned]) | (token_stops > stops[assigned])
