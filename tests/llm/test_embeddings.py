import math

import numpy as np
import pytest

from tests.llm.corpus import reference_components, with_extra_columns, write_table
from tests.support import assert_results_equal, make_dataframe, to_sorted_rows
from tickertone.llm.cells import Centroids, fit_cells, nearest_cells
from tickertone.llm.embeddings import embedding_groups, link_recall
from tickertone.llm.queries import similar_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def reference_embedding_groups(points):
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.9
    components = reference_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(row.sum()) - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]


def test_exhaustive_probing_matches_brute_force_with_duplicates_and_dense_cluster(
    spark,
):
    rng = np.random.default_rng(0)
    random_points = rng.normal(size=(150, 6))
    dense_cluster = random_points[0] + 0.1 * rng.normal(size=(80, 6))
    points = np.vstack(
        [random_points, dense_cluster, random_points[[3] * 60], 4 * random_points[:5]]
    )
    actual = embedding_groups(
        make_dataframe(spark, enumerate(points), VECTOR_SCHEMA),
        target_recall=1,
        block_rows=16,
    )
    assert_results_equal(actual, reference_embedding_groups(points))


def test_similar_embeddings_matches_brute_force_on_clear_near_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(100, 64))[
        rng.integers(100, size=200)
    ] + 0.001 * rng.normal(size=(200, 64))
    actual = similar_embeddings(
        spark, write_table(tmp_path, "embeddings", enumerate(points), VECTOR_SCHEMA)
    )
    assert_results_equal(actual, reference_embedding_groups(points))


def test_finds_most_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    cosines = np.where(np.arange(3000) < 2500, 0.9001, 0.8999)[:, None]
    points = np.vstack(
        [points, cosines * points + np.sqrt(1 - cosines**2) * orthogonal]
    )
    vectors = make_dataframe(spark, enumerate(points), VECTOR_SCHEMA)
    groups = embedding_groups(vectors)
    degrees, components = np.array(
        [row[1:3] for row in sorted(to_sorted_rows(groups))]
    ).T
    assert (
        (degrees[:3000] == degrees[3000:]).all()
        and degrees.max() == 1
        and not degrees[2500:3000].any()
    )
    assert ((components[:3000] == components[3000:]) == degrees[:3000]).all()
    assert degrees[:2500].mean() >= 0.93
    assert link_recall(vectors, groups) == pytest.approx(degrees[:2500:50].mean())


@pytest.mark.parametrize("shape", ["tight crowd", "loose crowd", "few directions"])
def test_recall_on_dense_similarity_graphs(spark, shape):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 64))
    if shape == "few directions":
        points = points[:, :4] @ rng.normal(size=(4, 64))
    else:
        points[:1000] = points[-1] + points[:1000] * (
            0.05 if shape == "tight crowd" else 0.28
        )
    true_degrees = (l2_normalize(points) @ l2_normalize(points).T >= 0.9).sum(
        axis=1
    ) - 1
    degrees = np.array(
        [
            row[1]
            for row in sorted(
                to_sorted_rows(
                    embedding_groups(
                        make_dataframe(spark, enumerate(points), VECTOR_SCHEMA)
                    )
                )
            )
        ]
    )
    assert (degrees <= true_degrees).all()
    assert degrees.sum() > 0.97 * true_degrees.sum() > 50_000


def test_two_level_cosines_match_explicit_centroids():
    rng = np.random.default_rng(3)
    points = l2_normalize(rng.normal(size=(9, 5)))
    coarse_centroids = l2_normalize(rng.normal(size=(3, 5)))
    offsets = rng.normal(size=(2, 5))
    centroids = np.array(
        [coarse + offset for coarse in coarse_centroids for offset in (0, *offsets)]
    )
    assert Centroids.of(coarse_centroids, *offsets).cosines(points) == pytest.approx(
        points @ l2_normalize(centroids).T
    )


def test_cells_scale_and_stay_balanced_beyond_broadcast_limit(spark):
    points = np.random.default_rng(4).normal(size=(4096, 32))
    vectors = make_dataframe(spark, enumerate(points), VECTOR_SCHEMA).selectExpr(
        "xxhash64(vec_id) digest", "embedding vector"
    )
    cells = fit_cells(vectors, 0.9, 0.97, max_centroid_values=512)
    assert (
        cells.centroids.n_cells == 128
        and max(array.size for array in cells.centroids) <= 512
    )
    assert (
        np.bincount(nearest_cells(l2_normalize(points), cells.centroids, 1)[:, 0]).max()
        < 3 * cells.mean_size
    )
    assert cells.n_visits < 128 / 5


def test_two_level_recall_on_borderline_pairs_and_dense_cluster(spark):
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.normal(size=(2000, 32)))
    orthogonal = rng.normal(size=(2000, 32))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    dense_cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(100, 32))
    points = np.vstack(
        [points, 0.9001 * points + math.sqrt(1 - 0.9001**2) * orthogonal, dense_cluster]
    )
    true_degrees = (l2_normalize(points) @ l2_normalize(points).T >= 0.9).sum(
        axis=1
    ) - 1
    groups = embedding_groups(
        make_dataframe(spark, enumerate(points), VECTOR_SCHEMA), max_centroid_values=512
    )
    degrees = np.array([row[1] for row in sorted(to_sorted_rows(groups))])
    assert (degrees <= true_degrees).all()
    assert (
        degrees[:4000].sum() >= 0.93 * true_degrees[:4000].sum()
        and degrees[4000:].sum() >= 0.97 * true_degrees[4000:].sum()
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, -0.0]),
        (23, [-1.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
        (25, [1.0, 0.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    actual = embedding_groups(
        with_extra_columns(
            make_dataframe(spark, rows, VECTOR_SCHEMA), "id", "vector", "cell", "kept"
        ),
        target_recall=1,
    )
    expected_matches = [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (22, 3, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_results_equal(
        actual, [*((n, 0, n, True) for n in [*range(12), 23, None]), *expected_matches]
    )


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], []), ([(5, [2.0])], [(5, 0, 5, True)])]
)
def test_handles_empty_and_single_row_input(spark, rows, wanted):
    assert (
        to_sorted_rows(embedding_groups(make_dataframe(spark, rows, VECTOR_SCHEMA)))
        == wanted
    )
