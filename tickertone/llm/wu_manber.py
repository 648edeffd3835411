"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

Each cursor hashes the block of words ending at its position. The shift table gives the distance it can
advance without skipping the end of a match. When the shift is zero, the block's hash selects a bucket of
patterns, the prefix hash filters the bucket, and an exact comparison verifies each candidate. The scan is
vectorized with one cursor per segment, and skipped words are never hashed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.arrays import expand_ranges, splitmix64, iter_batch_slices, scale
from tickertone.llm.texts import WordSpans

MAX_BLOCK_WORDS = 3
SLOTS_PER_PATTERN = 32
SEGMENT_WORDS = 96
COMPARISONS_PER_BATCH = 100_000

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class NormalizedWords(WordSpans):
    """The words of a batch of texts, normalized for searching."""

    def __init__(self, texts: list[bytes]) -> None:
        super().__init__(texts, NORMALIZATION_TABLE)

    def block_hashes(self, end_indices: np.ndarray, block_size: int) -> np.ndarray:
        """Hash the ``block_size`` words ending at each index, using each word's length and first eight bytes."""
        hashes = np.zeros(len(end_indices), np.uint64)
        for offset in range(block_size):
            starts = self.starts[end_indices - offset]
            lengths = (self.ends[end_indices - offset] - starts).astype(np.uint64)
            hashes = splitmix64(hashes + lengths ^ self.heads(starts, lengths))
        return hashes

    def bucket_keys(self, end_indices: np.ndarray, length: int) -> np.ndarray:
        """Combine the suffix hash (high bits) and prefix hash (low bits) of the ``length`` words ending at each index."""
        block_size = choose_block_size(length)
        return (
            self.block_hashes(end_indices, block_size) << 32
            | self.block_hashes(end_indices - length + block_size, block_size) >> 32
        )

    def phrases(self, end_indices: np.ndarray, length: int) -> pa.Array:
        """Return the ``length`` words ending at each index, joined by single spaces."""
        spans = zip(
            self.starts[end_indices - length + 1].tolist(),
            self.ends[end_indices].tolist(),
        )
        return pa.array(
            [b" ".join(self.flat[start:end].split()) for start, end in spans],
            pa.binary(),
        )


class SearchTables(NamedTuple):
    """Lookup tables for patterns of ``length`` words. ``order`` holds the pattern indices sorted by bucket key."""

    length: int
    patterns: pa.Array
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray


def choose_block_size(length: int) -> int:
    """Return the block size for a pattern length. Longer blocks rule out more positions but reduce the maximum shift."""
    return min(MAX_BLOCK_WORDS, (length + 1) // 2)


def build_tables(patterns: pa.Array, length: int) -> SearchTables:
    """Build the search tables for normalized patterns of ``length`` words each, joined by single spaces."""
    block_size = choose_block_size(length)
    shifts = np.full(
        SLOTS_PER_PATTERN * (len(patterns) + length),
        min(length - block_size + 1, 255),
        np.uint8,
    )
    keys = []
    for start in range(0, len(patterns), COMPARISONS_PER_BATCH):
        words = NormalizedWords(
            patterns[start : start + COMPARISONS_PER_BATCH].to_pylist()
        )
        end_indices = words.first_of_text[1:] - 1
        for shift in range(min(length - block_size + 1, 255)):
            slots = scale(
                words.block_hashes(end_indices - shift, block_size), len(shifts)
            )
            shifts[slots] = np.minimum(shifts[slots], shift)
        keys.append(words.bucket_keys(end_indices, length))
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    return SearchTables(length, patterns, shifts, keys[order], order)


def search(
    words: NormalizedWords, tables: SearchTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and pattern indices of all matches. Matches may overlap but never span texts."""
    end_indices = find_candidate_ends(words, tables)
    end_indices = end_indices[
        words.text_of(end_indices) == words.text_of(end_indices - tables.length + 1)
    ]
    keys = words.bucket_keys(end_indices, tables.length)
    low = np.searchsorted(tables.keys, keys)
    high = np.searchsorted(tables.keys, keys, "right")
    end_indices, low, high = end_indices[low < high], low[low < high], high[low < high]

    matches = [np.empty((2, 0), np.int64)]
    for batch_slice in iter_batch_slices(high - low, COMPARISONS_PER_BATCH):
        candidate_indices, slots = expand_ranges(low[batch_slice], high[batch_slice])
        pattern_indices = tables.order[slots]
        phrases = words.phrases(end_indices[batch_slice], tables.length)
        is_match = pc.equal(
            phrases.take(candidate_indices), tables.patterns.take(pattern_indices)
        ).to_numpy(zero_copy_only=False)
        matches.append(
            np.stack(
                [
                    end_indices[batch_slice][candidate_indices[is_match]]
                    - tables.length
                    + 1,
                    pattern_indices[is_match],
                ]
            )
        )
    return tuple(np.hstack(matches))


def find_candidate_ends(words: NormalizedWords, tables: SearchTables) -> np.ndarray:
    """Return the word indices where a match may end, according to the shift table."""
    cursors = np.arange(tables.length - 1, len(words.starts), SEGMENT_WORDS)
    segment_ends = np.minimum(cursors + SEGMENT_WORDS, len(words.starts))
    candidates = [cursors[:0]]
    while len(cursors):
        hashes = words.block_hashes(cursors, choose_block_size(tables.length))
        shifts = tables.shifts[scale(hashes, len(tables.shifts))]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, segment_ends = (
            cursors[cursors < segment_ends],
            segment_ends[cursors < segment_ends],
        )
    return np.concatenate(candidates)
