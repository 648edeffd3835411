import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    NO_BROADCAST_OR_AQE,
    max_partition_fraction,
    make_documents,
    get_physical_plan,
    generate_text,
    reference_components,
    with_extra_columns,
    write_table,
)
from tests.support import configured, make_dataframe, to_sorted_rows
from tickertone.llm.pigeonhole import (
    allocate_thresholds,
    bit_correlations,
    compute_distance_histograms,
    partition_bits,
    find_hamming_edges,
    estimate_probe_costs,
)
from tickertone.llm.queries import similar_documents
from tickertone.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)

NODE_SCHEMA = "node long, fingerprint long"


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint_of(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(range(len(fingerprints)), edges)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    comparison_df = make_documents(spark, ["Un  DEUX\tÉté"]).select(
        simhash("text") == F.xxhash64(F.lit("un deux Été"))
    )
    assert comparison_df.first()[0]


def test_job_formats_fingerprints_as_16_digit_unsigned_hex(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed % 50, 9) for seed in range(60))]
    fingerprints = list(map(fingerprint_of, texts))
    assert max(fingerprints) >> 63 and any(
        0 < value < 1 << 60 for value in fingerprints
    )
    result_df = similar_documents(
        spark, write_table(tmp_path, "documents", enumerate(texts), TEXT_SCHEMA)
    )
    assert sorted(to_sorted_rows(result_df)) == [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in reference_simhash_groups(fingerprints, 2).items()
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = generate_text(0, 1500).split()
    edited_texts = [
        " ".join(base_words[:i] + ["changed"] * 2 + base_words[i + 2 :])
        for i in range(0, 1500, 40)
    ]
    long_text = generate_text(5, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *[generate_text(1, 50)] * 30,
        long_text,
        long_text + " end",
        "a" + " " * 2_200_000 + "b",
    ]
    fingerprints = list(map(fingerprint_of, texts))
    expected_groups = reference_simhash_groups(fingerprints, 2)
    assert len(set(expected_groups.values())) < len(set(fingerprints))
    actual = sorted(
        to_sorted_rows(find_near_duplicate_groups(make_documents(spark, texts)))
    )
    assert actual == [
        (n, signed(fingerprints[n]), expected_groups[n]) for n in range(len(texts))
    ]


@pytest.mark.parametrize("distance", [2, 4])
def test_hamming_edges_preserve_connectivity_in_dense_clusters_and_skewed_buckets(
    spark, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    cluster_centre = rng.getrandbits(64)
    random_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *random_fingerprints,
        *(
            flip_random_bits(value, rng.randint(1, distance + 1))
            for value in random_fingerprints
        ),
    }
    fingerprints |= {
        flip_random_bits(cluster_centre, rng.randint(2, 5)) for _ in range(300)
    } | {rng.getrandbits(20) << 44 for _ in range(400)}
    fingerprints = sorted(fingerprints)
    nodes_df = make_dataframe(spark, enumerate(map(signed, fingerprints)), NODE_SCHEMA)
    edges = to_sorted_rows(find_hamming_edges(nodes_df, distance, members_per_cell=40))
    assert reference_components(
        range(len(fingerprints)), edges
    ) == reference_simhash_groups(fingerprints, distance)


def test_threshold_allocation_is_valid_and_has_minimum_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1)
    costs[:, 0] = 0
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and thresholds.min() == -1
    min_costs = np.min(
        [
            costs[[0, 1, 2], allocation].sum(0)
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ],
        0,
    )
    assert np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(0)
    correlated_bits = range(0, 63, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(500)
    ]
    nodes_df = make_dataframe(spark, enumerate(map(signed, fingerprints)), NODE_SCHEMA)
    partitions = partition_bits(bit_correlations(nodes_df, 500), 3)
    assert sorted(partitions[0]) == list(correlated_bits)
    assert sorted(sum(partitions, [])) == list(range(64))
    bits = np.array([[value >> bit & 1 for bit in range(64)] for value in fingerprints])
    thresholds = allocate_thresholds(
        estimate_probe_costs(
            bits, partitions, compute_distance_histograms(nodes_df, partitions, 2), 500
        )
    )
    assert (thresholds[0] == -1).all()


def test_deduplication_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (4, text_a),
        (4, text_a),
        (9, text_a.upper()),
        (7, text_b),
        (None, text_b),
        (None, text_b),
        (2, None),
        (1, ""),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, rows, TEXT_SCHEMA),
        "row_key",
        "fingerprint",
        "component_id",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        assert (
            "Exchange"
            not in get_physical_plan(deduplicated_df).partition("LeftSemi")[0]
        )
    extra_values = ("row_key", "fingerprint", "component_id", "a.b")
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df) == [
        (*row, *extra_values)
        for row in [(1, ""), (4, text_a), (7, text_b), (None, text_b)]
    ]


def test_heavily_duplicated_rows_avoid_partition_skew_and_are_deduplicated(spark):
    text_a = generate_text(1, 10)
    text_b = generate_text(2, 10)
    docs = with_extra_columns(
        make_dataframe(
            spark,
            [(4, text_a), (9, text_a)] * 1100 + [(7, text_b), (8, text_b)],
            TEXT_SCHEMA,
        ),
        "serial",
    )
    with configured(spark, NO_BROADCAST_OR_AQE):
        assert max_partition_fraction(find_near_duplicate_groups(docs)) < 1 / 3
    assert to_sorted_rows(drop_near_duplicates(docs)) == [
        (4, text_a, "serial", "a.b"),
        (7, text_b, "serial", "a.b"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
