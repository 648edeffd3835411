"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) for short strings.

Similarity is based on shared three-character subsequences. Each occurrence is down-weighted by a factor of
``decay`` per skipped character, so ``id-iot`` and ``idxiot`` stay close to ``idiot``. The start and end of a
string count as characters, and the kernel is normalized so that self-similarity is 1.

Characters are encoded in seven bits: a to z and the digits exactly, and all others by code point modulo 90,
which avoids collisions within an alphabet. Any combination of strings therefore fits in one fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

SYMBOL_BITS = 7
N_SUBSEQUENCES = 1 << 3 * SYMBOL_BITS
OCCURRENCES_PER_BATCH = 1 << 18

# Placeholder for any inserted character, encoded as a dedicated symbol.
FILLER = "_"
EXACT_SYMBOLS = f" abcdefghijklmnopqrstuvwxyz0123456789{FILLER}"


def subsequence_kernel(
    strings: Sequence[str], landmarks: Sequence[str], decay: float
) -> np.ndarray:
    """Compute the similarity, from 0 to 1, between each non-empty string and each landmark."""
    landmark_batches = list(_iter_occurrences(landmarks, decay))
    landmark_keys = np.unique(
        np.concatenate([keys for _, keys, _, _ in landmark_batches], axis=None)
    )
    key_to_row = np.zeros(N_SUBSEQUENCES, np.int32)
    key_to_row[landmark_keys] = np.arange(1, len(landmark_keys) + 1)
    landmark_features = np.zeros((len(landmark_keys) + 1, len(landmarks)), np.float32)
    for indices, keys, weights, norms in landmark_batches:
        np.add.at(
            landmark_features, (key_to_row[keys], indices), weights[:, None] / norms
        )

    similarities = np.zeros((len(strings), len(landmarks)))
    for indices, keys, weights, norms in _iter_occurrences(strings, decay):
        for index, rows, norm in zip(indices, key_to_row[keys.T], norms):
            similarities[index] = weights @ landmark_features[rows] / norm
    return similarities


def build_weight_table(
    landmarks: Sequence[str], coefficients: np.ndarray, decay: float
) -> np.ndarray:
    """Precompute a weighted sum of landmarks as one weight per subsequence, for ``weighted_similarity``."""
    weight_table = np.zeros(N_SUBSEQUENCES, np.float32)
    for indices, keys, weights, norms in _iter_occurrences(landmarks, decay):
        np.add.at(
            weight_table,
            keys,
            np.outer(weights, coefficients[indices] / norms).astype(np.float32),
        )
    return weight_table


def weighted_similarity(
    strings: Sequence[str], weight_table: np.ndarray, decay: float
) -> np.ndarray:
    """Compute ``kernel(strings, landmarks) @ coefficients`` at a cost independent of the number of landmarks."""
    scores = np.zeros(len(strings))
    for indices, keys, weights, norms in _iter_occurrences(strings, decay):
        scores[indices] = (
            np.einsum("t,tn->n", weights, weight_table.take(keys), dtype=float) / norms
        )
    return scores


def _iter_occurrences(
    strings: Sequence[str], decay: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices, subsequence keys (one column per string), weights and norms per batch of equal-length strings."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    for length in np.unique(lengths):
        first, middle, last = np.array(list(combinations(range(length + 2), 3))).T
        weights = (decay ** (last - first - 2)).astype(np.float32)
        group_indices = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            group_indices,
            len(group_indices) * len(weights) // OCCURRENCES_PER_BATCH + 1,
        ):
            symbols = _encode_symbols(
                "".join([f" {strings[index]} " for index in indices.tolist()])
            )
            symbol_matrix = symbols.reshape(-1, length + 2).T.copy()
            keys = (
                (symbol_matrix << 2 * SYMBOL_BITS)[first]
                | (symbol_matrix << SYMBOL_BITS)[middle]
                | symbol_matrix[last]
            )
            yield indices, keys, weights, _kernel_norms(symbol_matrix, decay)


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    n_exact = len(EXACT_SYMBOLS)
    exact_ids = np.array(
        [EXACT_SYMBOLS.find(chr(code)) for code in range(129)], np.int32
    ).take(code_points, mode="clip")
    return np.where(
        exact_ids >= 0,
        exact_ids,
        n_exact + code_points % ((1 << SYMBOL_BITS) - n_exact),
    )


def _kernel_norms(symbol_matrix: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``sqrt(K(s, s))`` per string by summing prefix times suffix matches over matching middle symbols."""
    gaps = (
        np.subtract.outer(np.arange(len(symbol_matrix)), np.arange(len(symbol_matrix)))
        - 1
    )
    gap_weights = np.where(gaps >= 0, decay ** np.abs(gaps), 0)
    matches = (symbol_matrix[:, None] == symbol_matrix).astype(float)
    prefix_scores, suffix_scores = (
        weights @ np.tensordot(weights, matches, 1)
        for weights in (gap_weights, gap_weights.T)
    )
    return np.sqrt(np.einsum("ijn,ijn,ijn->n", matches, prefix_scores, suffix_scores))
