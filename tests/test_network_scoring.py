"""Tests that scoring a window uses no more memory than a single time step needs."""

import tracemalloc

import numpy as np

from tickertone.models import network
from tickertone.models.settings import Network


def test_scoring_uses_bounded_memory_and_matches_training_forward_pass():
    settings = Network(lookback=40, recurrent=True)
    windows = np.random.default_rng(0).normal(size=(250, 40 * 19)).astype(np.float32)
    weights = network.initial_state(settings, windows.shape[1])[0]
    tracemalloc.start()
    try:
        probabilities = network.probability(settings, weights, windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 << 20
    layers = network._layer_views(settings, weights.astype(float), windows.shape[1])
    assert np.array_equal(probabilities, network._forward(settings, layers, windows)[0])
