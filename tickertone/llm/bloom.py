"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantised to a log2 level, and its key is inserted once for every level up to that one.
A lookup probes successive levels until the first miss, so false positives can overestimate a level but
it is never underestimated. All bits of a probe lie in one word, so each probe costs one memory access.
"""

from __future__ import annotations

import numpy as np

from tickertone.llm.arrays import splitmix64, scale

BITS_PER_PROBE = 5
MAX_LEVEL = 48


def quantise(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Convert counts to log2 levels: 0 below ``min_count``, 1 at ``min_count``, and one more per doubling."""
    return np.frexp(counts // min_count)[1]


def dequantise(levels: np.ndarray, min_count: int) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper bounds."""
    lower_bounds = min_count * 2.0 ** np.arange(MAX_LEVEL)
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def build_filter(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter as an array of 64-bit words, inserting each key at every level up to its own."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in its filter, stored at ``words[start : start + size]``."""
    levels = np.zeros(len(keys), np.int64)
    active_idx = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_idx, mask = _probe(keys[active_idx], level, sizes[active_idx])
        active_idx = active_idx[words[starts[active_idx] + word_idx] & mask == mask]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _probe(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key at the given level."""
    hashes = splitmix64(keys, level)
    mask = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_PROBE):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return scale(hashes, sizes), mask
