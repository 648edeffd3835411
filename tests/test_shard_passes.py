"""Tests that shard aggregation processes each shard in full and shuffles one result per task."""

import numpy as np

from tests.test_movement import shuffles
from tickertone.models.shards import Shards
from tickertone.session import task_count


def test_shards_are_aggregated_per_task_before_shuffle(spark):
    n_shards = 6 * task_count(spark)
    n_rows = 50 * n_shards
    samples_df = spark.range(n_rows).selectExpr(
        "string(id) ticker",
        "date'2025-01-01' trade_date",
        "array(double(id)) inputs",
        "int(id % 2) target",
    )
    sharded = Shards.deal(samples_df, n_rows, 50)
    with shuffles(spark) as record_counts:
        totals = sharded.total(
            lambda inputs, target, _: np.array(
                [inputs.sum(dtype=float), target.sum(), 1]
            ),
            3,
        )
    assert totals.tolist() == [n_rows * (n_rows - 1) / 2, n_rows / 2, n_shards]
    assert sum(record_counts) <= 2 * n_shards
