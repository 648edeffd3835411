"""Random search over boosting hyperparameters with expanding-window cross-validation."""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.series import unbounded_window
from tickertone.models.settings import BOOSTING_SHARD_ROWS, SEED, Boosting
from tickertone.models.shared import SharedModel
from tickertone.models.validation import MAX_FOLD_ROWS, cross_validate
from tickertone.operators.relational import collect_distinct_dates
from tickertone.operators.splits import expanding_folds
from tickertone.sources.tables import VersionedTable

Grid = Mapping[str, Sequence[float]]

# Hyperparameter grids for the two boosting families.
GBT_GRID: Grid = {
    "n_trees": (100, 200, 400),
    "max_depth": (3, 5, 7, 9),
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "row_share": (0.6, 0.8, 1.0),
    "feature_share": (0.6, 0.8, 1.0),
}
GBT_LEAF_GRID: Grid = {
    "n_trees": (100, 200, 400),
    "max_leaves": (31, 50, 100),
    "learning_rate": (0.01, 0.05, 0.1),
    "min_leaf_rows": (5, 10, 20),
}
GRIDS = {"gbt": GBT_GRID, "gbt_leaf": GBT_LEAF_GRID}

N_SETTINGS = 25
# Maximum depth of trees with a leaf limit, unless the grid overrides it.
LEAF_WISE_DEPTH = 10


@dataclass(frozen=True)
class SearchResult:
    """Per-fold results, the best parameters and an optional refitted model. The last two are None without folds."""

    folds: DataFrame
    best: dict | None = None
    model: SharedModel | None = None


def sample_settings(
    grid: Grid, n_settings: int = N_SETTINGS, seed: int = SEED
) -> list[dict]:
    """Sample parameter combinations without replacement, deterministically for a given seed."""
    candidates = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    return random.Random(seed).sample(candidates, min(n_settings, len(candidates)))


def to_boosting_settings(params: Mapping, seed: int = SEED) -> Boosting:
    """Convert grid parameters to settings. Boosting runs in rounds so that a refit grows the kind of trees that were validated."""
    defaults = {"max_depth": LEAF_WISE_DEPTH} if "max_leaves" in params else {}
    return Boosting(
        **{**defaults, **params}, seed=seed, rows_per_shard=BOOSTING_SHARD_ROWS
    )


def random_search(
    features: DataFrame,
    grid: Grid,
    folder: str,
    n_settings: int = N_SETTINGS,
    seed: int = SEED,
    max_training_rows: int = MAX_FOLD_ROWS,
) -> SearchResult:
    """Run ``compare_settings``, then refit the best candidate on all rows and save it in ``folder`` as ``best_model``."""
    result = compare_settings(
        features, grid, folder, n_settings, seed, max_training_rows
    )
    if result.best is None:
        return result
    model = SharedModel.fit(
        to_boosting_settings(result.best, seed), features, scale=False
    )
    model.save(features.sparkSession, f"{folder}/best_model")
    return replace(result, model=model)


def compare_settings(
    features: DataFrame,
    grid: Grid,
    folder: str,
    n_settings: int = N_SETTINGS,
    seed: int = SEED,
    max_training_rows: int = MAX_FOLD_ROWS,
) -> SearchResult:
    """Sample and cross-validate settings, and write their ``fold_results`` to ``folder``."""
    if n_settings < 1:
        raise ValueError("A search needs at least one setting")
    spark = features.sparkSession
    candidates = sample_settings(grid, n_settings, seed)
    settings = [to_boosting_settings(params, seed) for params in candidates]
    scores = cross_validate(
        features,
        settings,
        expanding_folds(collect_distinct_dates(features)),
        folder,
        max_training_rows,
    )

    fields = ", ".join(
        f"{name}: {'int' if type(grid[name][0]) is int else 'double'}" for name in grid
    )
    params = F.from_json(F.lit(json.dumps(candidates)), f"array<struct<{fields}>>")[
        F.col("setting_no") - 1
    ]
    setting_window = unbounded_window(Window.partitionBy("setting_no").orderBy("fold"))
    results = VersionedTable(
        spark, f"{folder}/fold_results", ["setting_no", "fold"]
    ).replace(
        scores.withColumn("point", params)
        .select("setting_no", "fold", "point.*", "n_train", "n_test", "accuracy")
        .withColumn("mean_accuracy", F.avg("accuracy").over(setting_window))
    )

    best_row = results.orderBy(F.desc("mean_accuracy"), "setting_no").first()
    if best_row is None:
        return SearchResult(results.withColumn("is_best", F.lit(False)))
    flagged_results = results.withColumn(
        "is_best", F.col("setting_no") == best_row.setting_no
    )
    return SearchResult(flagged_results, candidates[best_row.setting_no - 1])
