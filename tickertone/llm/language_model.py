"""Score texts with an n-gram language model whose counts are stored in log-frequency Bloom filters.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated with an end token that also
serves as the context of the first word. Tokens and n-grams are represented as 64-bit hashes
throughout. Each shard stores exact token counts and a Bloom filter for higher-order n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    as_blobs,
    as_structs,
    flatten_blobs,
    flatten_lists,
    splitmix64,
    sizes_to_offsets,
    shard_ranges,
)
from tickertone.llm.bloom import build_filter, quantise, read_levels, dequantise
from tickertone.llm.frames import (
    materialize_with_shuffle_cleanup,
    unique_column_name,
    utf8_bytes,
)
from tickertone.llm.probing import (
    MAX_BROADCAST_BYTES,
    LookupFn,
    TextLookup,
    ShardedArrays,
    ShortKeyCodec,
    with_lookup_column,
)
from tickertone.llm.texts import WordSpans, iter_text_batches

TEXT_BYTES_PER_SHARD = 8 << 20
MIN_SHARDS = 256
KEYS_PER_BATCH = 2_000_000

# The lowest bit of a key marks it as a token (0) or a higher-order n-gram (1).
NGRAM_FLAG = np.uint64(1)
END_TOKEN_KEY = np.uint64(0)

# Lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes(
    32 if 9 <= code <= 13 else code for code in range(256)
).lower()

PARTIAL_COUNT_SCHEMA = (
    "shard long, tokens binary, token_counts binary, ngrams binary, ngram_counts binary"
)
# Token counts have low cardinality within a shard, so they are dictionary-encoded: `codes` indexes `counts`.
SHARD_SCHEMA = (
    "shard long, n_bytes long, n_tokens long,"
    " tokens array<long>, codes array<short>, counts array<long>, filter array<long>"
)
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Sharded n-gram counts for a training corpus with ``n_tokens`` total and ``n_distinct`` distinct tokens."""

    arrays: ShardedArrays
    order: int
    min_count: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating probability estimates across n-gram orders.

    The unigram probability is ``(c + added) / (N + added * (V + 1))``, where the 1 accounts for all
    out-of-vocabulary words. Each longer context seen h times is then interpolated with the lower-order
    estimate using the weight ``max_weight * h / (h + prior)``.
    """

    added: float = 0.1
    max_weight: float = 0.5
    prior: float = 200.0


def train_ngram_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 3,
    min_count: int = 1,
    bits_per_entry: int = 12,
) -> NgramModel:
    """Count all tokens and n-grams up to ``order`` and materialize the model's shards.

    An n-gram is added to its shard's filter if it occurs at least ``min_count`` times in the corpus. A value of
    2 or more makes the model much smaller and stops one-off n-grams from inflating a training text's own score.
    Each filter is sized for its entries, so the false positive rate stays near 1% at 12 bits for any corpus size.
    Counts are pre-aggregated before the shuffle, so frequent words do not cause skew. A null or empty text
    contributes only the end token.
    """
    texts = docs.select(utf8_bytes(text_col).alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(MIN_SHARDS, n_bytes // TEXT_BYTES_PER_SHARD)

    def build_shard(partials: pa.Table) -> pa.Table:
        return _build_shard(partials, min_count, bits_per_entry)

    partials = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order, n_shards), PARTIAL_COUNT_SCHEMA
    )
    shards = materialize_with_shuffle_cleanup(
        partials.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA), "ngram-model"
    )
    n_tokens, n_distinct = shards.agg(F.sum("n_tokens"), F.sum(F.size("codes"))).first()
    arrays = ShardedArrays(
        shards,
        n_shards,
        _read,
        ShortKeyCodec(_is_ngram, _to_shard_local_key, _from_shard_local_key),
    )
    return NgramModel(arrays, order, min_count, n_tokens or 0, n_distinct or 0)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each text's log10 probability under the model as ``score``, preserving all rows and columns.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the unigram log10
    probability). A null or empty text is scored as a single end token. A model trained on an empty
    corpus scores every text as 0. IDs may be null or duplicated.
    """
    order, min_count = model.order, model.min_count
    smoothed_total = model.n_tokens + smoothing.added * (model.n_distinct + 1)

    def extract_keys(texts: list[bytes]) -> np.ndarray:
        tokens, sizes = _hash_tokens(texts)
        return np.concatenate(
            [
                tokens,
                *(
                    keys[is_valid]
                    for keys, is_valid in _iter_ngram_keys(tokens, sizes, order)
                ),
            ]
        )

    def score_batch(texts: list[bytes], lookup_fn: LookupFn) -> pa.Array:
        tokens, sizes = _hash_tokens(texts)
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        counts = token_counts = lookup_fn(unique_tokens)[inverse]
        probs = unigram_probs = (token_counts + smoothing.added) / smoothed_total
        for keys, is_valid in _iter_ngram_keys(tokens, sizes, order):
            context_counts = np.roll(counts, 1) * is_valid
            # An n-gram is no more frequent than its prefix or suffix. This bound reduces lookups and false positives.
            upper_bound = np.minimum(context_counts, counts)
            is_candidate = upper_bound >= min_count
            counts = np.zeros(len(keys))
            counts[is_candidate] = np.minimum(
                dequantise(lookup_fn(keys[is_candidate]), min_count),
                upper_bound[is_candidate],
            )
            weight_per_count = smoothing.max_weight / (context_counts + smoothing.prior)
            probs = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs
            )
        starts = sizes_to_offsets(sizes)[:-1]
        return as_structs(
            n_tokens=sizes,
            n_known=np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            base_score=np.add.reduceat(np.log10(unigram_probs), starts),
            score=np.add.reduceat(np.log10(probs), starts),
        )

    result_col = unique_column_name(docs, "scores")
    lookup = TextLookup(extract_keys, score_batch, SCORE_SCHEMA)
    scored = with_lookup_column(
        docs, result_col, model.arrays, lookup, text_col, max_broadcast_bytes
    )
    fields = scored.schema[result_col].dataType.fieldNames()
    return scored.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all token keys in order and the number of tokens per text."""
    words = WordSpans(texts, NORMALIZATION_TABLE)
    return (
        np.insert(words.hashes() & ~NGRAM_FLAG, words.first_of_text[1:], END_TOKEN_KEY),
        np.diff(words.first_of_text) + 1,
    )


def _iter_ngram_keys(
    tokens: np.ndarray, sizes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 2 to ``order``, yield the n-gram keys ending at each token and a mask of those within one text."""
    position = np.arange(len(tokens)) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    keys = tokens
    for length in range(2, order + 1):
        keys = splitmix64(np.roll(keys, 1), length) + tokens | NGRAM_FLAG
        yield keys, position >= length - 2


def _is_ngram(keys: np.ndarray) -> np.ndarray:
    return keys & NGRAM_FLAG == 1


def _to_shard_local_key(ngrams: np.ndarray) -> np.ndarray:
    """Truncate keys to 32 bits, halving the shuffle. Collisions in a shard are far rarer than filter false positives."""
    return (ngrams >> 1).astype(np.int32)


def _from_shard_local_key(within_shard: np.ndarray) -> np.ndarray:
    """Expand 32-bit keys to 64-bit keys that resolve to the same n-grams within their shard."""
    return within_shard.astype(np.uint64) << 1 | NGRAM_FLAG


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    key_buffer = []
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            tokens, sizes = _hash_tokens(texts)
            key_buffer += [
                tokens,
                *(
                    keys[is_valid]
                    for keys, is_valid in _iter_ngram_keys(tokens, sizes, order)
                ),
            ]
            if sum(map(len, key_buffer)) >= KEYS_PER_BATCH:
                yield _partial_counts(key_buffer, n_shards)
                key_buffer = []
    if key_buffer:
        yield _partial_counts(key_buffer, n_shards)


def _partial_counts(key_buffer: list[np.ndarray], n_shards: int) -> pa.RecordBatch:
    """Aggregate the buffered keys into one row of partial counts per non-empty shard."""
    keys, counts = np.unique(np.concatenate(key_buffer), return_counts=True)
    is_ngram = _is_ngram(keys)
    counts = counts.astype(np.int32)
    shards, token_offsets, ngram_offsets = shard_ranges(keys, n_shards, is_ngram)
    return pa.record_batch(
        {
            "shard": shards,
            "tokens": as_blobs(keys[~is_ngram], token_offsets),
            "token_counts": as_blobs(counts[~is_ngram], token_offsets),
            "ngrams": as_blobs(_to_shard_local_key(keys[is_ngram]), ngram_offsets),
            "ngram_counts": as_blobs(counts[is_ngram], ngram_offsets),
        }
    )


def _build_shard(partials: pa.Table, min_count: int, bits_per_entry: int) -> pa.Table:
    def sum_by_key(
        keys: str, dtype: type, counts_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(
            flatten_blobs(partials[keys], dtype)[0], return_inverse=True
        )
        sums = np.bincount(inverse, flatten_blobs(partials[counts_col], np.int32)[0])
        return unique_keys.astype(np.uint64), sums.astype(np.int64)

    tokens, counts = sum_by_key("tokens", np.uint64, "token_counts")
    ngrams, ngram_counts = sum_by_key("ngrams", np.int32, "ngram_counts")
    filter_words = build_filter(
        ngrams, quantise(ngram_counts, min_count), bits_per_entry
    )
    distinct_counts, codes = np.unique(counts, return_inverse=True)
    codes = pa.array(codes).cast(pa.int16(), safe=True).to_numpy()
    row = {
        "shard": partials["shard"][0].as_py(),
        "n_bytes": tokens.nbytes
        + codes.nbytes
        + distinct_counts.nbytes
        + filter_words.nbytes,
        "n_tokens": int(counts.sum()),
        "tokens": tokens.view(np.int64),
        "codes": codes,
        "counts": distinct_counts,
        "filter": filter_words.view(np.int64),
    }
    return pa.Table.from_pylist([row])


def _read(shards: pa.Table, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the exact count of each token and the quantized count level of each n-gram."""
    values = np.zeros(len(keys), np.int64)
    is_ngram = _is_ngram(keys)
    filter_words, filter_offsets = flatten_lists(shards["filter"])
    row = rows[is_ngram]
    short_keys = _to_shard_local_key(keys[is_ngram]).astype(np.uint64)
    values[is_ngram] = read_levels(
        filter_words.view(np.uint64),
        filter_offsets[row],
        np.diff(filter_offsets)[row],
        short_keys,
    )
    # Shards are range-partitioned by key and arrive in order, so the concatenated tokens are sorted.
    tokens = flatten_lists(shards["tokens"])[0].view(np.uint64)
    codes = flatten_lists(shards["codes"])[0]
    if len(tokens):
        counts, count_offsets = flatten_lists(shards["counts"])
        query_idx = np.flatnonzero(~is_ngram)
        token_idx = np.searchsorted(tokens[:-1], keys[query_idx])
        is_known = tokens[token_idx] == keys[query_idx]
        values[query_idx[is_known]] = counts[
            count_offsets[rows[query_idx[is_known]]] + codes[token_idx[is_known]]
        ]
    return values
