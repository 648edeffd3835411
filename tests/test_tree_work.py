"""Tree learners skip ineligible splits and avoid redundant binning."""

import numpy as np
import pytest

from tickertone.models import learners
from tickertone.models.settings import Boosting, Forest

INPUTS = np.random.default_rng(0).normal(size=(165, 19)).astype(np.float32)
SERIES = [(INPUTS, (INPUTS[:, 0] > INPUTS[::-1, 1]).astype(int))]


@pytest.fixture
def rated(monkeypatch):
    """Capture the left-child weights, by node and candidate split, for each evaluated tree level."""
    levels = []
    original_best_splits = learners._best_splits

    def spy_best_splits(left, *args):
        levels.append(left.copy())
        return original_best_splits(left, *args)

    monkeypatch.setattr(learners, "_best_splits", spy_best_splits)
    return levels


def test_forest_evaluates_only_sampled_features_of_impure_nodes(rated):
    learners.fit(Forest(n_trees=20), SERIES)
    assert {left.shape[1] for left in rated} == {5 * learners.N_BINS}
    totals = np.concatenate([left[:, -1] for left in rated])
    n_up = (totals - np.rint(totals)) * 2 * learners.MAX_ROWS
    assert ((n_up > 0) & (n_up < np.rint(totals))).all()


def test_boosting_evaluates_only_sampled_features_of_nodes_large_enough_to_split(rated):
    learners.fit(
        Boosting(n_trees=5, max_depth=8, min_leaf_rows=20, feature_share=0.6), SERIES
    )
    assert {left.shape[1] for left in rated} == {12 * learners.N_BINS}
    assert min(np.rint(left[:, -1]).min() for left in rated) >= 40


def test_binning_matches_searchsorted_without_calling_it(monkeypatch):
    inputs = np.tile(np.round(INPUTS, 1), (60, 1))
    inputs[::3, 0], inputs[::4, 1], inputs[::5, 2], inputs[7] = (
        np.nan,
        np.inf,
        -np.inf,
        np.nan,
    )
    bin_edges, _ = learners.bin_features(inputs)
    expected_bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, inputs.T)]
    )
    monkeypatch.delattr(np, "searchsorted")
    assert np.array_equal(
        learners.cells_of(inputs, bin_edges),
        expected_bins + np.arange(19) * learners.N_BINS,
    )


def test_models_with_same_bin_edges_reuse_binned_inputs(monkeypatch):
    [(inputs, target)], binning_calls, original_cells_of = SERIES, [], learners.cells_of
    fit_configs = [(2, 165), (9, 165), (5, 165), (5, 100)]
    models = [
        learners.fit(Boosting(20, depth), [(inputs[:n], target[:n])])[0]
        for depth, n in fit_configs
    ]
    expected = [learners.probability(Boosting(), weights, inputs) for weights in models]
    monkeypatch.setattr(
        learners,
        "cells_of",
        lambda *args: binning_calls.append(args) or original_cells_of(*args),
    )
    assert np.array_equal(
        list(learners.predict_boosted_probabilities(models, inputs)), expected
    )
    assert len(binning_calls) == 2
