"""Deduplicate embeddings by clustering them, comparing within cells and keeping one row per near-duplicate group.

Follows Abbas et al. (SemDeDup, 2023). Each vector is a member of its nearest cell and also probes
a few neighbouring cells, so that pairs spanning a cell boundary are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import as_lists, flatten_lists
from tickertone.llm.cells import (
    MAX_CENTROID_VALUES,
    CellIndex,
    Centroids,
    to_unit_vectors,
    fit_cells,
    nearest_cells,
    rescale_rows,
)
from tickertone.llm.components import StarForest, connected_components
from tickertone.llm.frames import salted_left_join
from tickertone.llm.tiles import cogroup_by_cell
from tickertone.session import materialize

BLOCK_ROWS = 2048
MAX_BLOCK_VALUES = 2**23
DOT_PRODUCTS_PER_BATCH = 2**19
TILE_RESULT_SCHEMA = "node long, digest long, n_links long, root long"


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    max_centroid_values: int = MAX_CENTROID_VALUES,
) -> DataFrame:
    """Group near-duplicates and return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows compared in a cell are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives, and recall is about ``target_recall`` even for the weakest
    links; use ``link_recall`` to measure it. ``n_links`` counts a row's direct neighbours, ``component_id``
    is the smallest id in its connected component, and the row with that id is kept.

    Exact duplicates, including repeated rows, are merged before the search and always link to each other.
    Oversized cells are compared in blocks of twice the mean cell size, with a minimum of ``block_rows`` rows
    and a cap of ``MAX_BLOCK_VALUES`` values. For ``max_centroid_values``, see ``fit_cells``.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    lengths are never linked to each other. A row with a null id has no links, has a null component and is kept.
    """
    hashed_df = _fingerprint_vectors(embeddings, id_col, vector_col)
    grouped = hashed_df.filter(F.col("vector").isNotNull()).groupBy(
        "identity", "vector"
    )
    distinct_df = grouped.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    vectors_df = materialize(
        distinct_df.withColumn("digest", F.col("identity.digest")), "distinct-vectors"
    )
    index = fit_cells(vectors_df, threshold, target_recall, max_centroid_values)
    assigned_df = materialize(_with_probe_cells(vectors_df, index), "placed-vectors")

    def get_block_size(mean_rows: int, min_rows: int) -> int:
        return min(
            max(2 * mean_rows, min_rows), MAX_BLOCK_VALUES // index.centroids.width + 1
        )

    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _compare_tile(members, queries, threshold)

    def key_by_cell(probe: Column) -> DataFrame:
        cell = F.shiftleft(F.size("vector").cast("long"), 32) + F.col("visit")
        return assigned_df.withColumn("visit", probe).withColumns(
            {"cell": cell, "spread": F.col("digest")}
        )

    members_df = key_by_cell(F.col("visits")[0])
    queries_df = key_by_cell(F.explode("visits"))
    block_sizes = get_block_size(index.mean_size, block_rows), get_block_size(
        index.mean_size * index.n_visits, 2 * block_rows
    )
    links_df = materialize(
        cogroup_by_cell(
            members_df, queries_df, compare, TILE_RESULT_SCHEMA, *block_sizes
        ),
        "vector-links",
    )
    degrees_df = links_df.groupBy("node", "digest").agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = connected_components(
        links_df.filter(F.col("root") < F.col("node")).select("node", "root")
    )
    labels_df = (
        vectors_df.join(degrees_df, ["node", "digest"], "left")
        .join(components_df, "node", "left")
        .select(
            "identity",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return salted_left_join(
        hashed_df.drop("vector"), labels_df, "identity", "id"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    sample_modulus: int = 50,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Measure the link recall of ``groups`` on rows whose id is divisible by ``sample_modulus``.

    The ground truth comes from a blocked brute-force comparison with all rows. Returns 1 if there are no true links.
    """

    def count_links(members: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(
            {
                "n": [
                    sum(
                        int(mask.sum())
                        for _, mask in _iter_match_masks(members, queries, threshold)
                    )
                ]
            }
        )

    vectors_df = _fingerprint_vectors(embeddings, id_col, vector_col).filter(
        F.col("vector").isNotNull()
    )
    vectors_df = vectors_df.select(
        "id", "vector", F.size("vector").alias("cell"), F.col("id").alias("spread")
    )
    queries_df = vectors_df.filter(F.col("id") % sample_modulus == 0)
    pair_count_df = cogroup_by_cell(
        vectors_df, queries_df, count_links, "n long", BLOCK_ROWS, BLOCK_ROWS
    ).agg(F.sum("n"))
    n_true_links = (pair_count_df.first()[0] or 0) - queries_df.count()
    n_found_links = (
        groups.filter(F.col(id_col) % sample_modulus == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found_links / n_true_links if n_true_links > 0 else 1.0


def _fingerprint_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return each row's ``id``, ``vector`` (null for invalid rows) and a 128-bit vector hash as ``identity``."""
    has_invalid_value = F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    is_valid = (
        F.col(id_col).isNotNull()
        & ~has_invalid_value
        & F.exists(vector_col, lambda x: x != 0)
    )
    vectors_df = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(is_valid, F.col(vector_col)).alias("vector"),
    )
    hashes = F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias(
        "check"
    )
    return vectors_df.withColumn("identity", F.struct(*hashes))


def _with_probe_cells(vectors_df: DataFrame, index: CellIndex) -> DataFrame:
    """Add a ``visits`` column listing the cells each vector probes, starting with its assigned cell."""
    centroids_bc = index.centroids.broadcast(vectors_df.sparkSession)
    n_probes = index.n_visits

    @F.arrow_udf("array<long>")
    def find_probe_cells(batch: pa.Array) -> pa.Array:
        centroids = Centroids(*centroids_bc.value)
        nearest = nearest_cells(
            to_unit_vectors(batch, centroids.width), centroids, n_probes
        )
        return as_lists(
            nearest.ravel(), np.repeat(np.arange(len(batch)), n_probes), len(batch)
        )

    return vectors_df.select(
        "node", "digest", "copies", "vector", find_probe_cells("vector").alias("visits")
    )


def _iter_match_masks(
    members: pa.Table, queries: pa.Table, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and its query-by-member mask of cosine similarity >= ``threshold``."""
    if not len(members) or not len(queries):
        return
    member_vectors, query_vectors = (
        rescale_rows(
            flatten_lists(table["vector"])[0].reshape(len(table), -1).astype(float)
        )
        for table in (members, queries)
    )
    member_norms = np.linalg.norm(member_vectors, axis=1)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    batch_size = DOT_PRODUCTS_PER_BATCH // len(member_vectors) + 1
    for start in range(0, len(query_vectors), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, query_vectors[batch] @ member_vectors.T / np.outer(
            query_norms[batch], member_norms
        ) >= threshold


def _compare_tile(members: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and local component root for each vector with links in this tile."""
    combined = pa.concat_tables([members, queries], promote_options="default")
    query_offset = len(members)
    nodes, digests, copies = (
        combined[name].to_numpy() for name in ("node", "digest", "copies")
    )
    probe_cells = flatten_lists(combined["visits"])[0].reshape(len(combined), -1)
    n_links = np.zeros(len(combined), np.int64)
    forest = StarForest()
    for batch, mask in _iter_match_masks(members, queries, threshold):
        query_idx, member_idx = np.nonzero(mask)
        query_idx += query_offset + batch.start
        is_distinct = (nodes[query_idx] != nodes[member_idx]) | (
            digests[query_idx] != digests[member_idx]
        )
        query_idx = query_idx[is_distinct]
        member_idx = member_idx[is_distinct]
        # Avoid double counting: a member that also probes the query's cell counts the link there.
        is_one_way = np.ones(len(member_idx), bool)
        query_cells = probe_cells[query_idx, 0]
        for cells in probe_cells.T:
            is_one_way &= cells[member_idx] != query_cells
        np.add.at(n_links, query_idx, copies[member_idx])
        np.add.at(n_links, member_idx[is_one_way], copies[query_idx[is_one_way]])
        forest.add(nodes[query_idx], nodes[member_idx])
    roots = forest.root_of(nodes)
    result = pa.table(
        {"node": nodes, "digest": digests, "n_links": n_links, "root": roots}
    )
    return result.filter((n_links > 0) | (roots != nodes))
