import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components
from tests.support import configured, make_dataframe, to_sorted_rows
from tickertone.llm import tiles
from tickertone.llm.components import EDGE_SCHEMA, StarForest, connected_components
from tickertone.llm.frames import find_hot_keys, salted_left_join


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=60))
def test_star_forest_root_is_smallest_node_in_component(edges):
    forest, nodes = StarForest(), np.arange(-9, 31)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 3):
        forest.add(*batch.T)
    assert dict(zip(nodes, forest.root_of(nodes))) == reference_components(nodes, edges)


def test_connected_components_of_chain_and_hub_across_partitions_and_batches(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        (-5, -5),
        (-2, -3),
        (-3, -2),
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, small_batch_conf):
        actual = dict(
            to_sorted_rows(
                connected_components(
                    make_dataframe(spark, edges, EDGE_SCHEMA), links_at_once=100
                )
            )
        )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {node: actual.get(node, node) for node in expected} == expected


def test_salted_left_join_handles_hot_unmatched_and_null_keys(spark):
    rows = [(n, key, "mine") for n, key in enumerate([1] * 200 + [2, 3, None])]
    lookup_df = make_dataframe(
        spark, [(1, "hot"), (2, "cold"), (4, "unused")], "key long, value string"
    )
    actual = salted_left_join(
        make_dataframe(spark, rows, "n long, key long, salt string"),
        lookup_df,
        "key",
        "n",
    )
    expected = [(n, salt, {1: "hot", 2: "cold"}.get(key)) for n, key, salt in rows]
    assert sorted(to_sorted_rows(actual.select("n", "salt", "value"))) == expected


def test_find_hot_keys_returns_only_high_frequency_keys(spark):
    df = spark.range(6000).selectExpr(
        "case when id < 1500 then 7 when id < 3000 then -7 else id div 900 end code"
    )
    assert find_hot_keys(df, "code") == [-7, 7]
    assert find_hot_keys(df.limit(0), "code") == []


def test_cogroup_tiles_skewed_cell_and_covers_each_pair_once(spark, monkeypatch):
    def collect_tile_ids(members, probes):
        return pa.table(
            {
                "members": [members["id"].to_numpy()],
                "visitors": [probes["id"].to_numpy()],
            }
        )

    df = spark.range(90).withColumns(
        {"cell": F.greatest("id", F.lit(79)), "spread": F.col("id")}
    )
    expected = Counter(
        (a, b) for a in range(90) for b in range(90) if max(a, 79) == max(b, 79)
    )
    for broadcast_cells in (1, 0):
        monkeypatch.setattr(tiles, "MAX_BROADCAST_CELLS", broadcast_cells)
        tile_rows = to_sorted_rows(
            tiles.cogroup_by_cell(
                df,
                df,
                collect_tile_ids,
                "members array<long>, visitors array<long>",
                16,
                20,
            )
        )
        assert (
            Counter(
                (a, b) for members, probes in tile_rows for a in members for b in probes
            )
            == expected
        )
        assert max(len(side) for tile in tile_rows for side in tile) < 40
