from __future__ import annotations

import pytest

from tests import awkward, market
from tests.support import LEXICON, make_dataframe, write_landing_tables
from tickertone.operators.scoring import SentimentScorer
from tickertone.plans.inputs import load_or_materialize_features
from tickertone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset, since no result may depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scorer(spark):
    return SentimentScorer(make_dataframe(spark, LEXICON, "lexicon"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("market"), **market.TABLES)


@pytest.fixture(scope="session")
def features(spark, market_dir):
    """Return the feature table for the synthetic market data."""
    return load_or_materialize_features(spark, market_dir)
