import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, write_table
from tests.support import make_arrow_table, make_dataframe, to_sorted_rows
from tickertone.llm.language import train_profiles
from tickertone.llm.packing import build_padded_sequences
from tickertone.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_VOCABULARY,
    build_packing_manifest,
)
from tickertone.llm.tokenizing import vocabulary_path
from tickertone.sources.files import latest_version_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, rest string"
BENCHMARK_TEXT = generate_text(1000, 30)
BOILERPLATE_LINE = "All rights reserved"


def write_input_tables(input_dir, rows):
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), input_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_TEXT)], "item_id long, text string"),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean_texts = {n: generate_text(n, 60) for n in range(12)} | {
        20: generate_text(20, 300_000)
    }
    texts = {
        **{n: f"{text}\n{BOILERPLATE_LINE}" for n, text in clean_texts.items()},
        30: None,
        31: "12345 !!!",
        40: clean_texts[3].upper(),
        41: clean_texts[20] + " w1",
        50: f"{generate_text(50, 40)} {BENCHMARK_TEXT} {generate_text(51, 40)}",
    }
    rows = [
        (
            n,
            text,
            "en" if n != 5 else None,
            "web" if n != 6 else None,
            None,
            "mine",
            "too",
        )
        for n, text in texts.items()
    ]
    data_dir = write_input_tables(tmp_path / "in", [*rows, rows[0]])
    out_dir = str(tmp_path / "out")
    packed_df = corpus_pipeline.run(spark, data_dir, out_dir)

    stage_dfs = [
        spark.read.parquet(latest_version_path(spark, f"{out_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    assert ids_by_stage == [
        [0, *clean_texts, 40, 41, 50],
        [0, *clean_texts, 40, 41, 50],
        [*clean_texts, 50],
        [*clean_texts],
    ]
    final_rows = sorted(to_sorted_rows(stage_dfs[-1].drop("lang", "source")))
    assert final_rows == [
        (n, text, len(text), "mine", "too") for n, text in clean_texts.items()
    ]
    assert {row.doc_id for row in packed_df.collect()} == set(clean_texts)

    failing_stages = [
        (name, lambda *_: pytest.fail("a finished stage ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert to_sorted_rows(
        corpus_pipeline.run(spark, data_dir, out_dir)
    ) == to_sorted_rows(packed_df)


def test_input_or_config_change_rebuilds_affected_and_downstream_stages(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    stub_stages = [
        (name, lambda _, docs, __, name=name: executed_stages.append(name) or docs)
        for name in stage_names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    rows = [(n, generate_text(n, 20), "en", "web", None, "", "") for n in range(5)]
    data_dir = write_input_tables(tmp_path / "in", rows[:2])

    def run_pipeline():
        executed_stages.clear()
        return (
            corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).count(),
            executed_stages,
        )

    assert run_pipeline() == (2, stage_names) and run_pipeline() == (2, [])
    write_table(tmp_path / "in", "documents", rows, DOCUMENT_SCHEMA)
    assert run_pipeline() == (5, stage_names)
    write_table(tmp_path / "in", "benchmark", [], "item_id long, text string")
    assert run_pipeline() == (5, stage_names[3:])
    monkeypatch.setitem(
        corpus_pipeline.SETTINGS["simhash_near_dedup"], "max_distance", 3
    )
    assert run_pipeline() == (5, stage_names[2:]) and run_pipeline() == (5, [])


def test_unlabelled_corpus_is_not_dropped_and_uses_saved_profiles(
    spark, tmp_path, monkeypatch, caplog
):
    texts = ["the town and the day", "город и день", "12345", None]
    docs = make_dataframe(
        spark,
        [(n, text, None, None, None, "", "") for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )

    def get_retained_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.identify_language(
                spark, docs, str(tmp_path)
            ).collect()
        )

    assert get_retained_ids() == [0, 1] and "cannot be told apart" in caplog.text
    monkeypatch.setitem(
        corpus_pipeline.SETTINGS["language_id"], "require_profiles", True
    )
    with pytest.raises(ValueError, match="cannot be told apart"):
        get_retained_ids()
    train_df = make_dataframe(
        spark,
        [("en", "a day in the town and back " * 2_000)],
        "lang string, text string",
    )
    train_profiles(train_df).save(spark, f"{tmp_path}/language_profiles.parquet")
    assert get_retained_ids() == [0]


def test_packed_sequences_preserve_all_tokens(spark, tmp_path):
    texts = [generate_text(0, 60), generate_text(1, 90), generate_text(2, 5000)]
    data_dir = write_input_tables(
        tmp_path / "in",
        [(n, text, "en", "web", None, "", "") for n, text in enumerate(texts)],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_padded_sequences(packed_df, 0).collect()
    }
    unpacked_tokens = [[] for _ in texts]
    for chunk in packed_df.orderBy("start").collect():
        unpacked_tokens[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    encodings = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY)).encode_batch(
        texts, add_special_tokens=False
    )
    assert unpacked_tokens == [[*encoding.ids, EOS_TOKEN_ID] for encoding in encodings]
    manifest_df = build_packing_manifest(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert to_sorted_rows(packed_df.drop("ids")) == to_sorted_rows(manifest_df)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path / "in", [])).collect()
        == []
    )
