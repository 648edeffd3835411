import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    extra_columns_preserved,
    get_physical_plan,
    with_extra_columns,
    write_table,
)
from tests.support import (
    assert_results_equal,
    make_dataframe,
    to_sorted_rows,
    sample_dir,
)
from tickertone.llm.gnat import Gnat
from tickertone.llm.queries import embedding_codes
from tickertone.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_vector_codes(rows):
    def find_nearest(subvector, centroids):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(centroids)
        )

    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    subvector_dim = len(valid_rows[0][1]) // 16
    codebook_values = []
    subspace_matches = []
    for start in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(256 * x) for x in vector[start : start + subvector_dim]]
            for _, vector, _ in valid_rows
        ]
        centroids = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest(subvector, centroids)[1] for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, index in zip(subvectors, assignments)
                    if index == cluster_id
                ]
                for cluster_id in range(len(centroids))
            ]
            centroids = [
                [sum(coords) // len(cluster) for coords in zip(*cluster)]
                or old_centroid
                for cluster, old_centroid in zip(clusters, centroids)
            ]
        codebook_values += [
            component for centroid in centroids for component in centroid
        ]
        subspace_matches.append(
            [find_nearest(subvector, centroids) for subvector in subvectors]
        )
    errors = [
        sum(squared_distance for squared_distance, _ in matches)
        for matches in zip(*subspace_matches)
    ]
    label_errors = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        label_errors[label] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for (vec_id, _, label), matches, error in zip(
        valid_rows, zip(*subspace_matches), errors
    ):
        yield vec_id, bytes(index for _, index in matches).hex(), error, label_errors[
            label
        ], digest


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.integers(1, 256),
    st.integers(1, 6),
    st.sampled_from([1, 3, 200, 600_000_000]),
)
def test_gnat_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    seed, n_entries, n_dims, max_abs_value
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_abs_value, max_abs_value + 1, (n_entries + 300, n_dims))
    points[::3] = np.sign(points[::3]) * (
        max_abs_value - rng.integers(0, 2, points[::3].shape)
    )
    entries = points[:n_entries]
    queries = points[n_entries // 2 :]
    squared_distances = ((queries[:, None] - entries) ** 2).sum(2)
    np.testing.assert_equal(
        Gnat(entries).nearest(queries),
        (squared_distances.argmin(1), squared_distances.min(1)),
    )


def test_gnat_prunes_most_entries():
    points = np.random.default_rng(0).normal(0, 32, (2_064, 4)).astype(np.int64)
    tree = Gnat(points[:64])
    tree.nearest(points[64:])
    assert tree.n_distances < 0.4 * 64 * 2_000


def test_sample_data_codes_match_brute_force(spark):
    rows = to_sorted_rows(pq.read_table(f"{sample_dir('sf0.001')}/embeddings.parquet"))
    assert_results_equal(
        embedding_codes(spark, sample_dir("sf0.001")), reference_vector_codes(rows)
    )


@pytest.mark.parametrize("n_rows", [3, 150])
def test_codes_match_brute_force_with_ties_duplicates_and_invalid_vectors(
    spark, tmp_path, n_rows
):
    coarse_vectors = np.random.default_rng(1).integers(-3, 3, (n_rows, 32)) / 384
    vectors = [
        None,
        *([edge_value] + [0.5] * 31 for edge_value in (None, math.nan, -math.inf, 1e6)),
        [-0.0] * 32,
        [-1e-9] * 32,
    ]
    vectors += [
        *coarse_vectors[:2].tolist(),
        *coarse_vectors.tolist(),
        *coarse_vectors[:1].tolist() * (n_rows // 2),
    ]
    rows = [(n - 5, vector, [0, 1, None][n % 3]) for n, vector in enumerate(vectors)]
    data_dir = write_table(
        tmp_path, "embeddings", [*rows[::-1], rows[-1]], EMBEDDING_SCHEMA
    )
    assert_results_equal(
        embedding_codes(spark, data_dir), reference_vector_codes([*rows, rows[-1]])
    )


def test_codebooks_are_partition_invariant_and_reconstruction_error_matches_reported_error(
    spark,
):
    vectors = np.random.default_rng(2).normal(0, 0.2, (400, 8))
    embeddings_df = make_dataframe(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    codebooks = train_codebooks(embeddings_df, n_parts=4, n_entries=200)
    np.testing.assert_equal(
        train_codebooks(embeddings_df.repartition(7), n_parts=4, n_entries=200).entries,
        codebooks.entries,
    )
    encoded_df = encode_vectors(
        with_extra_columns(embeddings_df, "id", "vector", "encoded", "code"), codebooks
    )
    assert extra_columns_preserved(
        encoded_df, "id", "vector", "encoded"
    ) and "Exchange" not in get_physical_plan(encoded_df)
    decoded_rows = (
        encoded_df.select(
            "vec_id", "error", decode_vectors("code", codebooks).alias("back")
        )
        .orderBy("vec_id")
        .collect()
    )
    quantized_vectors = np.floor(256 * np.array([row.back for row in decoded_rows]))
    assert ((quantized_vectors - np.floor(256 * vectors)) ** 2).sum(1).tolist() == [
        row.error for row in decoded_rows
    ]
    assert (
        spark.range(1)
        .select(decode_vectors(F.lit(None).cast("binary"), codebooks))
        .first()[0]
        is None
    )


def test_saved_codebooks_reproduce_codes_across_runs(spark, tmp_path):
    codebooks_dir = f"{tmp_path}/codebooks"
    columns = ["vec_id", "code", "error", "codebooks_sha256"]
    first_run_df = embedding_codes(
        spark, sample_dir("sf0.001"), codebooks_to=codebooks_dir
    )
    subset_rows = [
        row
        for row in to_sorted_rows(
            pq.read_table(f"{sample_dir('sf0.001')}/embeddings.parquet")
        )
        if row[0] % 7 == 0
    ]
    second_run_df = embedding_codes(
        spark,
        write_table(tmp_path, "embeddings", subset_rows, EMBEDDING_SCHEMA),
        codebooks_from=codebooks_dir,
    )
    assert_results_equal(
        second_run_df.select(*columns),
        first_run_df.filter("vec_id % 7 = 0").select(*columns),
    )


def test_empty_codebooks_can_be_saved_but_raise_on_encode(spark, tmp_path):
    train_codebooks(make_dataframe(spark, [], EMBEDDING_SCHEMA)).save(
        spark, str(tmp_path)
    )
    with pytest.raises(PythonException, match="trained on no vectors"):
        encode_vectors(
            make_dataframe(spark, [(1, [0.5], 0)], EMBEDDING_SCHEMA),
            Codebooks.load(spark, str(tmp_path)),
        ).collect()


def test_pads_short_vectors_sorts_null_ids_last_and_clips_large_components(spark):
    rows = [(None, [1e300] * 3, None), (2, [], None), (1, [-1e300] * 3, None)]
    embeddings_df = make_dataframe(spark, rows, EMBEDDING_SCHEMA)
    codebooks = train_codebooks(embeddings_df, n_parts=2, n_entries=1, n_rounds=0)
    clip_limit = 2**30 - 1
    assert codebooks.entries.tolist() == [
        [[-clip_limit, -clip_limit]],
        [[-clip_limit, 0]],
    ]
    errors_df = encode_vectors(embeddings_df, codebooks).select("vec_id", "error")
    assert_results_equal(errors_df, [(1, 0), (2, 3 * clip_limit**2), (None, None)])


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_input_without_valid_vectors_returns_no_rows(spark, tmp_path, rows):
    assert (
        embedding_codes(
            spark, write_table(tmp_path, "embeddings", rows, EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
