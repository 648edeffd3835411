"""Read published word lists into the lexicon table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_valence_file(
    spark: SparkSession, path: str, modifiers: DataFrame
) -> DataFrame:
    """Build a lexicon from the tab-separated ``token, valence`` file at ``path``, ignoring extra columns.

    These files have no boosters or negators, so those come from the ``modifiers`` lexicon. Duplicate
    tokens get the mean of their valences.
    """
    entries = spark.read.csv(
        path, schema="token string, weight double", sep="\t", quote=""
    ).dropna()
    valences = entries.groupBy(F.lower("token").alias("token")).agg(
        F.lit("valence").alias("kind"), F.avg("weight").alias("weight")
    )
    modifier_entries = modifiers.filter(F.col("kind") != "valence").join(
        valences, "token", "left_anti"
    )
    return valences.unionByName(modifier_entries)
