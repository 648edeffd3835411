"""Partition the unit sphere into cells with spherical k-means, and estimate how many a search must probe."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.arrays import expand_ranges, flatten_lists, splitmix64, scale
from tickertone.llm.frames import hash_fraction, aggregate_to_array
from tickertone.session import materialize

CELLS_PER_ROOT = 2
SAMPLE_PER_CENTROID = 64
MIN_SAMPLE = 5000
MAX_CENTROID_VALUES = 2**24
# Fewer cells per region would add probes while saving very few comparisons.
MIN_OFFSETS = 4
ITERATIONS = 3
SIMILARITIES_PER_BATCH = 2**21
# Fixed-point sums are independent of row order, which makes the fitted cells deterministic.
FIXED_POINT_SCALE = 2**24
# Small enough that the first assignment depends only on the directions of the offsets.
INITIAL_OFFSET_NORM = 1e-3


class Centroids(NamedTuple):
    """Two-level centroids: each is a region's unit vector plus one of the offsets shared by all regions.

    R regions and K offsets define R * K cells (Babenko and Lempitsky, CVPR 2016). ``lengths`` holds the L2 norm
    of each sum. The first offset is zero, so that near-duplicates of a region's centre fall in the same cell.
    """

    regions: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, regions: np.ndarray, *extra_offsets: np.ndarray) -> Centroids:
        """Build centroids from unit-norm ``regions``, each with a cell at its centre and one per extra offset."""
        offsets = np.vstack([np.zeros(regions.shape[1]), *extra_offsets])
        squared_norms = 1 + 2 * regions @ offsets.T + (offsets**2).sum(axis=1)
        return cls(regions, offsets, np.sqrt(np.maximum(squared_norms, 1e-9)))

    @property
    def n_cells(self) -> int:
        """The total number of cells across all regions."""
        return self.lengths.size

    @property
    def width(self) -> int:
        """The dimensionality of the centroids."""
        return self.regions.shape[1]

    def cosines(self, points: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each unit vector to every cell centroid, ordered by region."""
        region_similarities = points @ self.regions.T
        if len(self.offsets) == 1:
            return region_similarities
        dot_products = (
            region_similarities[:, :, None] + (points @ self.offsets.T)[:, None]
        )
        return (dot_products / self.lengths).reshape(len(points), self.n_cells)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the arrays as a plain tuple, which executors can deserialize without this package."""
        return spark.sparkContext.broadcast(tuple(self))


class CellIndex(NamedTuple):
    """The fitted centroids, the mean cell size, and the number of nearest cells to probe per vector."""

    centroids: Centroids
    mean_size: int
    n_visits: int


def fit_cells(
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
    max_centroid_values: int = MAX_CENTROID_VALUES,
) -> CellIndex:
    """Fit cells to a materialized DataFrame of distinct, valid ``vector`` rows, each with a ``digest``.

    For n rows there are about 2 * sqrt(n) cells. Each is its own region until the region matrix reaches
    ``max_centroid_values`` elements. Once ``MIN_OFFSETS`` times as many cells are needed, offsets subdivide regions.
    No ``Centroids`` array exceeds that limit, which bounds the broadcast size. Centroids are fitted iteratively on
    a hash sample of about ``SAMPLE_PER_CENTROID`` rows per region and offset, with a minimum of ``MIN_SAMPLE``.
    Similar regions are deduplicated, so near-duplicate vectors are not scattered across many cells.

    Each sampled vector then yields a synthetic pair with similarity exactly at ``threshold``, the hardest
    match to find. The probe count is the smallest that achieves ``target_recall`` on these pairs.
    A target of 1 probes every cell, making the search exhaustive.
    """
    n_rows, dim = vectors.agg(
        F.count("*"), F.mode(F.size("vector"), deterministic=True)
    ).first()
    if not n_rows:
        return CellIndex(Centroids.of(np.ones((1, 1))), 0, 1)
    n_cells = CELLS_PER_ROOT * math.isqrt(n_rows)
    max_centroids = max(1, max_centroid_values // dim)
    n_regions = min(n_cells, max_centroids)
    n_offsets = min(
        n_cells // n_regions, max_centroids, max_centroid_values // n_regions
    )
    n_extra_offsets = n_offsets - 1 if n_offsets >= MIN_OFFSETS else 0
    sample_size = max(MIN_SAMPLE, SAMPLE_PER_CENTROID * (n_regions + n_extra_offsets))
    sampled_rows = vectors.filter(hash_fraction("digest") < sample_size / n_rows)
    sample = materialize(sampled_rows.select("digest", "vector"), "vector-sample")
    seeds = sample.orderBy("digest").limit(n_regions).toArrow()
    centroids = Centroids.of(to_unit_vectors(seeds["vector"], dim))
    for _ in range(ITERATIONS):
        centroids = _update_regions(sample, centroids)
    centroids = _deduplicate_regions(centroids, threshold)
    if n_extra_offsets:
        offsets = INITIAL_OFFSET_NORM * _l2_normalize(
            np.random.default_rng(0).normal(size=(n_extra_offsets, dim))
        )
        centroids = Centroids.of(centroids.regions, *offsets)
        for _ in range(ITERATIONS):
            centroids = _update_offsets(sample, centroids)
    n_probes = centroids.n_cells
    if target_recall < 1:
        cumulative_hits = np.cumsum(
            _probe_count_histogram(sample, centroids, threshold)
        )
        n_probes = (
            int(np.searchsorted(cumulative_hits, target_recall * cumulative_hits[-1]))
            + 1
        )
    return CellIndex(centroids, n_rows // centroids.n_cells, n_probes)


def nearest_cells(points: np.ndarray, centroids: Centroids, k: int) -> np.ndarray:
    """Return the ``k`` nearest cells of each unit vector, closest first."""
    results = []
    for batch in _split_into_batches(points, centroids):
        distances = -centroids.cosines(batch)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(results)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert to unit vectors of dimension ``dim``. Shorter vectors are zero-padded; longer ones wrap and sum."""
    values, offsets = flatten_lists(vectors)
    if (np.diff(offsets) == dim).all():
        return _l2_normalize(values.reshape(-1, dim).astype(float))
    rows, positions = expand_ranges(offsets[:-1], offsets[1:])
    points = np.zeros((len(vectors), dim))
    np.add.at(points, (rows, (positions - offsets[rows]) % dim), values)
    return _l2_normalize(points)


def rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 by a power of two (exact), so squaring does not overflow or underflow."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = rescale_rows(points)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)


def _split_into_batches(points: np.ndarray, centroids: Centroids) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * centroids.n_cells // SIMILARITIES_PER_BATCH + 1
    )


def _update_regions(sample: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration on regions that are not yet subdivided. An empty region keeps its centre."""
    centroids_bc = centroids.broadcast(sample.sparkSession)

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        points = to_unit_vectors(batch["vector"], totals.shape[1])
        region_ids = nearest_cells(points, Centroids(*centroids_bc.value), 1)[:, 0]
        np.add.at(totals, region_ids, (points * FIXED_POINT_SCALE).astype(np.int64))

    sums = aggregate_to_array(sample, accumulate, *centroids.regions.shape)
    centroids_bc.destroy()
    return Centroids.of(
        np.where(
            sums.any(axis=1, keepdims=True),
            _l2_normalize(sums.astype(float)),
            centroids.regions,
        )
    )


def _update_offsets(sample: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration: set each offset to sum(orthogonal residuals) / sum(projections onto regions)."""
    centroids_bc = centroids.broadcast(sample.sparkSession)
    dim = centroids.width

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        points = to_unit_vectors(batch["vector"], dim)
        model = Centroids(*centroids_bc.value)
        region_ids, offset_ids = np.divmod(
            nearest_cells(points, model, 1)[:, 0], len(model.offsets)
        )
        proj = (points * model.regions[region_ids]).sum(axis=1, keepdims=True)
        components = np.hstack([points - proj * model.regions[region_ids], proj])
        np.add.at(totals, offset_ids, (components * FIXED_POINT_SCALE).astype(np.int64))

    residuals, proj = np.split(
        aggregate_to_array(sample, accumulate, len(centroids.offsets), dim + 1),
        [dim],
        axis=1,
    )
    centroids_bc.destroy()
    return Centroids.of(
        centroids.regions,
        *np.where(proj > 0, residuals / np.maximum(proj, 1), centroids.offsets)[1:],
    )


def _deduplicate_regions(centroids: Centroids, threshold: float) -> Centroids:
    """Drop regions that are near-duplicates of an earlier one. The regions must not be subdivided yet."""
    batches = _split_into_batches(centroids.regions, centroids)
    first_match = [
        (centroids.cosines(batch) >= threshold - 1e-9).argmax(axis=1)
        for batch in batches
    ]
    return Centroids.of(
        centroids.regions[np.concatenate(first_match) == np.arange(centroids.n_cells)]
    )


def _probe_count_histogram(
    sample: DataFrame, centroids: Centroids, threshold: float
) -> np.ndarray:
    """Count synthetic pairs by the minimum number of probes needed to find them, starting at 1."""
    centroids_bc = centroids.broadcast(sample.sparkSession)
    dim = centroids.width

    def rank_target_cell(target_sims: np.ndarray, query_sims: np.ndarray) -> np.ndarray:
        return (
            query_sims
            > np.take_along_axis(query_sims, target_sims.argmax(axis=1)[:, None], 1)
        ).sum(axis=1)

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        points = to_unit_vectors(batch["vector"], dim)
        model = Centroids(*centroids_bc.value)
        digests = batch["digest"].to_numpy().view(np.uint64)
        noise = (
            splitmix64(digests[:, None] + np.arange(dim, dtype=np.uint64)) / 2.0**64
            - 0.5
        )
        # Real neighbours may differ only along directions in which the data vary, so half the pairs simulate that.
        left, right = (
            model.regions[scale(splitmix64(digests, seed), len(model.regions))]
            for seed in (1, 2)
        )
        noise = np.where(digests[:, None] & 1, noise, left - right)
        tangents = _l2_normalize(
            noise - (noise * points).sum(axis=1, keepdims=True) * points
        )
        # Perturb both sides of the pair: the sampled vector is training data, so it is unusually close to its centroid.
        midpoints = math.sqrt((1 + threshold) / 2) * points
        deltas = math.sqrt((1 - threshold) / 2) * tangents
        for pair in zip(
            _split_into_batches(midpoints + deltas, model),
            _split_into_batches(midpoints - deltas, model),
        ):
            left, right = map(model.cosines, pair)
            np.add.at(
                totals,
                np.minimum(
                    rank_target_cell(left, right), rank_target_cell(right, left)
                ),
                1,
            )

    histogram = aggregate_to_array(sample, accumulate, centroids.n_cells)
    centroids_bc.destroy()
    return histogram
