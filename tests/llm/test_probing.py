from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import make_dataframe, to_sorted_rows
from tickertone.llm import parcels, probing
from tickertone.llm.arrays import as_blobs, flatten_blobs
from tickertone.llm.language_model import score_texts, train_ngram_model

TRAINING_TEXTS = [generate_text(seed % 20, 200, 300) for seed in range(40)]


@pytest.fixture(scope="module")
def model(spark):
    """Train an n-gram model with few enough bits per entry that false positives are common."""
    return train_ngram_model(make_documents(spark, TRAINING_TEXTS), bits_per_entry=4)


def test_blob_round_trip_preserves_values_and_offsets():
    values = np.array([-1, 0, 2**31 - 1], np.int32)
    offsets = np.array([0, 0, 2, 3, 3])
    decoded_values, decoded_offsets = flatten_blobs(as_blobs(values, offsets), np.int32)
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_duplicate_rows_are_split_across_bundles(spark, monkeypatch):
    monkeypatch.setattr(parcels, "PARCEL_BYTES", 5000)
    bundles = parcels.materialize_bundles(
        make_dataframe(spark, [(1, "x" * 100)] * 1000, TEXT_SCHEMA).coalesce(1)
    ).toArrow()
    row_counts = [
        sum(len(texts) for _, texts in parcels.unpack_bundle(rows))
        for rows in bundles["rows"]
    ]
    assert sum(row_counts) == 1000 and max(row_counts) <= 100
    assert len(bundles["parcel"].unique()) == len(row_counts)


def test_shuffle_lookup_matches_broadcast_across_multiple_bundle_groups(
    spark, model, monkeypatch
):
    monkeypatch.setattr(parcels, "PARCEL_BYTES", 2000)
    monkeypatch.setattr(probing, "PARCELS_PER_LANE", 12)
    texts = [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, generate_text(99, 5000)]
    docs = make_dataframe(
        spark, [*enumerate(texts), *[(None, TRAINING_TEXTS[0])] * 30], TEXT_SCHEMA
    )
    scored_df = score_texts(docs, model, max_broadcast_bytes=0)
    assert Counter(to_sorted_rows(scored_df)) == Counter(
        to_sorted_rows(score_texts(docs, model))
    )


def test_bundling_preserves_columns_of_any_name_and_type(spark, model):
    docs = make_documents(spark, [None, "w1 w2"]).select(
        F.col("doc_id").alias("text"),
        F.col("text").alias("body"),
        F.timestamp_micros(F.lit(123456789)).alias("row"),
        F.create_map(F.lit("k"), F.array(F.lit(1.5))).alias("result"),
        F.lit("1.25").cast("decimal(9,2)").alias("parcel"),
        F.lit(None).alias("rows"),
    )
    scored_df = score_texts(docs, model, text_col="body", max_broadcast_bytes=0)
    assert scored_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert (
        scored_df.select(docs.columns).orderBy("text").collect()
        == docs.orderBy("text").collect()
    )


def test_shuffle_lookup_handles_empty_input(spark, model):
    assert (
        score_texts(make_documents(spark, []), model, max_broadcast_bytes=0).collect()
        == []
    )


def test_model_moderately_above_broadcast_threshold_avoids_shuffle(
    spark, model, monkeypatch
):
    n_bytes = model.arrays.n_bytes()
    docs = make_documents(
        spark, [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, generate_text(99, 5000)]
    )
    repartitioned_model = replace(
        model, arrays=replace(model.arrays, shards=model.arrays.shards.repartition(3))
    )
    monkeypatch.setattr(probing, "BYTES_PER_MAPPED_FILE", n_bytes // 3, raising=False)
    scored_df = score_texts(docs, repartitioned_model, max_broadcast_bytes=n_bytes // 2)
    assert get_physical_plan(scored_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert Counter(to_sorted_rows(scored_df)) == Counter(
        to_sorted_rows(score_texts(docs, model))
    )


def test_falls_back_to_shuffle_lookup_when_shared_dir_is_not_mounted(
    spark, model, monkeypatch
):
    monkeypatch.setattr(probing, "absolute_uri", lambda *_: "s3a://bucket/shared")
    docs = make_documents(spark, TRAINING_TEXTS[:2])
    scored_df = score_texts(
        docs, model, max_broadcast_bytes=model.arrays.n_bytes() // 2
    )
    assert "Join" in get_physical_plan(scored_df)
    assert Counter(to_sorted_rows(scored_df)) == Counter(
        to_sorted_rows(score_texts(docs, model))
    )
