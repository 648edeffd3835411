"""Link 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Split the bits into m partitions and assign them thresholds, each at least -1, that sum to the distance
minus m plus 1. Any fingerprint within the distance is then within the threshold in some partition (Qin
et al., ICDE 2018). Thresholds can therefore be chosen per fingerprint to minimize estimated candidates,
skipping partitions where its value is a hot key. The estimates affect only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import expand_ranges, iter_batch_slices
from tickertone.llm.components import EDGE_SCHEMA, StarForest
from tickertone.llm.frames import aggregate_to_array
from tickertone.llm.tiles import cogroup_by_cell
from tickertone.session import materialize, task_count

BITS = 64
HISTOGRAM_BITS = 11
MEMBERS_PER_CELL = 4096
CELLS_PER_TASK = 8
CANDIDATES_PER_BATCH = 500_000


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, members_per_cell: int = MEMBERS_PER_CELL
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_distance``.

    ``nodes`` is a materialized table of distinct ``fingerprint`` values, each with a ``node`` ID. Pairs are
    verified and reduced to star graphs within their tile, so a dense cluster yields few rows.
    """
    n_nodes = nodes.count()
    partitions = partition_bits(
        bit_correlations(nodes, n_nodes), _partition_count(n_nodes, max_distance)
    )
    histograms = compute_distance_histograms(nodes, partitions, max_distance)
    n_cells = max(
        CELLS_PER_TASK * task_count(nodes.sparkSession),
        len(partitions) * n_nodes // members_per_cell,
    )

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = estimate_probe_costs(
                _unpack_bits(batch), partitions, histograms, n_nodes
            )
            yield from _generate_probes(batch, partitions, allocate_thresholds(costs))

    def verify(members: pa.Table, probes: pa.Table) -> pa.Table:
        return _verify_candidates(members, probes, max_distance)

    def assign_cells(df: DataFrame) -> DataFrame:
        bucket = F.xxhash64("partition", "value")
        return df.select(
            "node",
            "fingerprint",
            bucket.alias("bucket"),
            F.pmod(bucket, F.lit(n_cells)).alias("cell"),
            F.col("fingerprint").alias("spread"),
        )

    entries = [
        F.struct(
            F.lit(partition_id).alias("partition"),
            F.col("fingerprint").bitwiseAND(_bitmask(bits)).alias("value"),
        )
        for partition_id, bits in enumerate(partitions)
    ]
    members = nodes.select("node", "fingerprint", F.inline(F.array(*entries)))
    probes = nodes.select("node", "fingerprint").mapInArrow(
        generate_probe_batches, "node long, fingerprint long, partition int, value long"
    )
    probes = materialize(probes, "fingerprint-probes")
    return cogroup_by_cell(
        assign_cells(members),
        assign_cells(probes),
        verify,
        EDGE_SCHEMA,
        2 * members_per_cell,
        4 * members_per_cell,
    )


def bit_correlations(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    """Compute absolute pairwise bit correlations over all fingerprints. Constant bits have zero correlation."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _unpack_bits(batch).astype(float)
        totals += (bits.T @ bits).astype(np.int64)

    joint_probs = aggregate_to_array(
        nodes.select("fingerprint"), accumulate, BITS, BITS
    ) / max(n_nodes, 1)
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(bit_probs * (1 - bit_probs))
    return np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.maximum(
        np.outer(stddev, stddev), 1e-9
    )


def partition_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into evenly sized partitions, confining skew to a few of them."""
    off_diagonal = correlations - np.diag(correlations.diagonal())
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                int(off_diagonal[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(off_diagonal[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        partitions.append(group)
    return partitions


def compute_distance_histograms(
    nodes: DataFrame, partitions: list[list[int]], max_distance: int
) -> np.ndarray:
    """Count the fingerprints at each Hamming distance from each possible value of each subpartition."""
    subpartitions = [
        subpartition for bits in partitions for subpartition in _pieces(bits)
    ]
    values = np.arange(2**HISTOGRAM_BITS)

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = _unpack_bits(batch)
        totals += [
            np.bincount(_subpartition_values(bits, subpartition), minlength=len(values))
            for subpartition in subpartitions
        ]

    histograms = np.zeros((len(subpartitions), max_distance + 1, len(values)))
    histograms[:, 0] = aggregate_to_array(
        nodes.select("fingerprint"), accumulate, len(subpartitions), len(values)
    )
    for bit in range(HISTOGRAM_BITS):
        histograms[:, 1:] += histograms[:, :-1][:, :, values ^ 1 << bit]
    return histograms


def estimate_probe_costs(
    bits: np.ndarray, partitions: list[list[int]], histograms: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Estimate the cost (probes plus candidates), indexed by partition, threshold (from -1) and fingerprint.

    Subpartitions are assumed to be independent, so their distance distributions are convolved.
    """

    def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                (left[: total + 1] * right[total::-1]).sum(axis=0)
                for total in range(len(left))
            ]
        )

    costs = np.zeros((len(partitions), histograms.shape[1] + 1, len(bits)))
    histogram_iter = iter(histograms)
    for cost, partition in zip(costs, partitions):
        distributions = [
            next(histogram_iter)[:, _subpartition_values(bits, subpartition)] / n_nodes
            for subpartition in _pieces(partition)
        ]
        n_probes = [
            [math.comb(len(partition), n_flips)]
            for n_flips in range(histograms.shape[1])
        ]
        cost[1:] = np.cumsum(
            n_nodes * reduce(convolve, distributions) + n_probes, axis=0
        )
    return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint using dynamic programming.

    A threshold of t uses t + 1 units, and exactly ``max_distance + 1`` units must be allocated.
    """
    n_partitions, n_choices, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        splits = [
            cost[: units + 1] + min_costs[units::-1] for units in range(n_choices)
        ]
        min_costs = np.stack([split.min(axis=0) for split in splits])
        choices.append(np.stack([split.argmin(axis=0) for split in splits]))
    units = np.zeros((n_partitions, n_fingerprints), np.int64)
    units[0] = n_choices - 1
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = choices[partition - 1][units[0], np.arange(n_fingerprints)]
        units[0] -= units[partition]
    return units - 1


def _partition_count(n_nodes: int, max_distance: int) -> int:
    """Choose a count giving about log2(n_nodes) bits per partition, so random collisions stay rare at scale."""
    return min(max_distance + 1, max(2, round(BITS / math.log2(n_nodes + 2))))


def _pieces(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _subpartition_values(bits: np.ndarray, subpartition: np.ndarray) -> np.ndarray:
    return bits[:, subpartition] @ (1 << np.arange(len(subpartition)))


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _generate_probes(
    nodes: pa.RecordBatch, partitions: list[list[int]], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a probe for every partition value within each fingerprint's threshold."""
    fingerprints = nodes["fingerprint"].to_numpy()
    for partition_id, (bits, threshold) in enumerate(zip(partitions, thresholds)):
        for distance in range(threshold.max(initial=-1) + 1):
            flip_masks = np.array(
                [_bitmask(flipped) for flipped in combinations(bits, distance)]
            )
            query_rows = np.flatnonzero(threshold >= distance)
            for rows in np.array_split(
                query_rows,
                len(query_rows) * len(flip_masks) // CANDIDATES_PER_BATCH + 1,
            ):
                values = (
                    fingerprints[rows, None] & _bitmask(bits) ^ flip_masks
                ).ravel()
                probes = nodes.take(np.repeat(rows, len(flip_masks)))
                probes = probes.append_column(
                    "partition", pa.array(np.full(len(values), partition_id, np.int32))
                )
                yield probes.append_column("value", pa.array(values))


def _verify_candidates(
    members: pa.Table, probes: pa.Table, max_distance: int
) -> pa.Table:
    """Compare each probe with the members of its bucket and return the matches as star graph edges."""
    columns = ("bucket", "fingerprint", "node")
    members = members.sort_by("bucket")
    buckets, fingerprints, nodes = (members[name].to_numpy() for name in columns)
    probe_buckets, probe_fingerprints, probe_nodes = (
        probes[name].to_numpy() for name in columns
    )
    starts = np.searchsorted(buckets, probe_buckets)
    stops = np.searchsorted(buckets, probe_buckets, "right")
    forest = StarForest()
    for row_slice in iter_batch_slices(stops - starts, CANDIDATES_PER_BATCH):
        probe_idx, member_idx = expand_ranges(starts[row_slice], stops[row_slice])
        left = probe_fingerprints[row_slice][probe_idx]
        right = fingerprints[member_idx]
        # Each matching pair is found from both sides, so keeping one direction is enough.
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        forest.add(
            probe_nodes[row_slice][probe_idx[is_match]], nodes[member_idx[is_match]]
        )
    return pa.table(forest.batch())
