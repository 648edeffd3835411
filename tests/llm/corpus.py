"""Synthetic test data and reference implementations for the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_dataframe

TEXT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "É é\u00a0ß İ \u2028 😀\x00 x\x1fy",
    "a\r\nb\n\nc\n",
]

# Disable broadcast joins and AQE so that only an operator's own salting can mitigate key skew.
NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_dataframe(spark, enumerate(texts), TEXT_SCHEMA).repartition(3)


def write_table(data_dir: Path, name: str, rows: Iterable[tuple], schema: str) -> str:
    """Write a Parquet table under ``data_dir`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one whose name requires quoting."""
    return docs.withColumns({name: F.lit(name) for name in (*names, "a.b")})


def extra_columns_preserved(df: DataFrame, *names: str) -> bool:
    """Return whether the columns added by ``with_extra_columns`` are unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in (*names, "a.b"))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
