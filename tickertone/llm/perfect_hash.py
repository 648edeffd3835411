"""A minimal perfect hash (Limasset et al., SEA 2017) that indexes fingerprint and count arrays.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed at
the next level. A key's slot is its bit's rank (the number of set bits before it), so n keys fill slots 0
to n - 1. A fingerprint in each slot rejects absent keys with a false positive rate of 1 in 2**32.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickertone.llm.arrays import flatten_lists, splitmix64, sizes_to_offsets, scale

SHARD_ARRAYS_SCHEMA = "level_starts array<long>, bits array<long>, ranks array<int>, fingerprints array<int>, counts array<short>"
BITS_PER_KEY = 2
MAX_COUNT = 2**15 - 1


def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Build the shard arrays for distinct keys, using under 7 bytes per key. Counts saturate at ``MAX_COUNT``."""
    levels = []
    slot_order = []
    pending = np.arange(len(keys))
    while len(pending):
        size = 64 * (BITS_PER_KEY * len(pending) // 64 + 1)
        positions = scale(splitmix64(keys[pending], len(levels)), size)
        has_single_key = np.bincount(positions, minlength=size) == 1
        is_assigned = has_single_key[positions]
        levels.append(np.packbits(has_single_key, bitorder="little").view(np.uint64))
        slot_order.append(pending[is_assigned][np.argsort(positions[is_assigned])])
        pending = pending[~is_assigned]
    bits = np.concatenate(levels)
    order = np.concatenate(slot_order)
    return {
        "level_starts": 64 * sizes_to_offsets([len(level) for level in levels]),
        "bits": bits.view(np.int64),
        "ranks": sizes_to_offsets(np.bitwise_count(bits))[:-1].astype(np.int32),
        "fingerprints": keys[order].astype(np.int32),
        "counts": np.minimum(counts[order], MAX_COUNT).astype(np.int16),
    }


def read_counts(shards: pa.Table, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's count in the shard selected by ``rows``, returning 0 for missing keys."""
    level_starts, level_offsets = flatten_lists(shards["level_starts"])
    bits, word_offsets = flatten_lists(shards["bits"])
    ranks, _ = flatten_lists(shards["ranks"])
    fingerprints, slot_offsets = flatten_lists(shards["fingerprints"])
    counts, _ = flatten_lists(shards["counts"])
    n_levels = np.diff(level_offsets) - 1

    result = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    level = 0
    while len(pending):
        row, key = rows[pending], keys[pending]
        start = level_starts[level_offsets[row] + level]
        stop = level_starts[level_offsets[row] + level + 1]
        position = start + scale(splitmix64(key, level), stop - start)
        word_idx = word_offsets[row] + position // 64
        bit = np.uint64(1) << (position % 64).astype(np.uint64)
        word = bits[word_idx].view(np.uint64)
        hit = word & bit != 0
        slot = (
            slot_offsets[row] + ranks[word_idx] + np.bitwise_count(word & (bit - 1))
        )[hit]
        result[pending[hit]] = np.where(
            fingerprints[slot] == key[hit].astype(np.int32), counts[slot], 0
        )
        level += 1
        pending = pending[~hit & (level < n_levels[row])]
    return result
