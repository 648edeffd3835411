"""The four model families and their settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import ClassVar

SEED = 42
AUTO = "auto"

# Fallback probability for a model with no training rows.
NEUTRAL_PROBABILITY = 0.5

BOOSTING_SHARD_ROWS = 50_000


@dataclass(frozen=True)
class Boosting:
    """Settings for gradient-boosted trees that minimise log loss.

    With ``max_leaves``, trees grow leaf-wise, splitting the highest-gain leaf up to that limit, within ``max_depth``.

    The shared model for all tickers uses MLlib, which scans the rows for every level of every tree and has no
    leaf limit. With ``rows_per_shard`` it is instead boosted in a few rounds: each round's splits are chosen on
    about that many rows, and its leaf values are fitted on all rows.
    """

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = SEED
    max_leaves: int | None = None
    rows_per_shard: int | None = None
    lookback: ClassVar[int] = 0


@dataclass(frozen=True)
class Forest:
    """Settings for a random forest that samples ``sqrt(n_features)`` features at each split."""

    n_trees: int = 200
    max_depth: int = 6
    min_leaf_rows: int = 1
    seed: int = SEED
    lookback: ClassVar[int] = 0


@dataclass(frozen=True)
class ShardedForest(Forest):
    """Settings for a forest on large tables, trained on counts summed over shards of about ``rows_per_shard`` rows.

    As in MLlib, every split is learned from all rows. The random sampling differs, so the trees do not match MLlib's.
    """

    rows_per_shard: int = 50_000


@dataclass(frozen=True)
class Network:
    """Settings for a network over the preceding ``lookback`` bars: a first layer, dropout, a ReLU layer and a sigmoid unit.

    The first layer is an LSTM if ``recurrent``, otherwise a ReLU layer over the flattened window. If ``recurrent``
    is None, the shared network is recurrent and per-series networks are not, as they get only a few dozen updates.

    Adam updates the weights after every ``batch_size`` samples. The shared network trains each epoch in parallel
    on shards of about ``rows_per_shard`` samples, then continues from their average.
    """

    lookback: int = 10
    epochs: int = 10
    batch_size: int = 16
    rows_per_shard: int = 5_000
    first_layer: int = 64
    second_layer: int = 32
    recurrent: bool | None = None
    seed: int = SEED


ModelSettings = Boosting | Forest | Network

MODEL_FAMILIES: Mapping[str, ModelSettings] = {
    "gbt": Boosting(),
    "gbt_leaf": Boosting(
        max_depth=8, min_leaf_rows=20, max_leaves=31, rows_per_shard=BOOSTING_SHARD_ROWS
    ),
    "forest": Forest(),
    "sequence": Network(),
}


def get_candidate_families(
    model_type: str, families: Mapping[str, ModelSettings] = MODEL_FAMILIES
) -> dict[str, ModelSettings]:
    """Return the named model family, or all families for ``auto``."""
    if model_type == AUTO:
        return dict(families)
    if model_type not in families:
        raise ValueError(
            f"Unknown model type {model_type!r}; use {', '.join(families)} or {AUTO}"
        )
    return {model_type: families[model_type]}


def settings_to_dict(settings: ModelSettings) -> dict:
    """Convert settings to a JSON-serializable dict."""
    return {"kind": type(settings).__name__, **asdict(settings)}


def settings_from_dict(settings_dict: Mapping) -> ModelSettings:
    """Reconstruct settings from the output of ``settings_to_dict``."""
    classes_by_name = {
        cls.__name__: cls for cls in (Boosting, Forest, ShardedForest, Network)
    }
    kwargs = dict(settings_dict)
    return classes_by_name[kwargs.pop("kind")](**kwargs)
