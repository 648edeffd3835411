import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    extra_columns_preserved,
    make_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)
from tests.support import make_dataframe, to_sorted_rows
from tickertone.llm.lines import drop_common_lines, index_lines
from tickertone.llm.perfect_hash import MAX_COUNT, build_shard, read_counts


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        k for _, lines in doc_lines for k in set(map(normalize, lines)) if k
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_frequencies[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_perfect_hash_is_minimal_compact_and_rejects_unknown_keys():
    rng = np.random.default_rng(0)
    keys = [rng.integers(2**64, size=size, dtype=np.uint64) for size in (1, 50_000, 64)]
    counts = [np.arange(1, len(shard_keys) + 1) for shard_keys in keys]
    shards = [build_shard(*pair) for pair in zip(keys, counts)]
    assert [len(shard["counts"]) for shard in shards] == [1, 50_000, 64]
    assert sum(array.nbytes for array in shards[1].values()) < 7 * 50_000
    table = pa.Table.from_pylist(shards)
    shard_indices = np.repeat([0, 1, 2], [1, 50_000, 64])
    assert (
        read_counts(table, shard_indices, np.concatenate(keys))
        == np.minimum(np.concatenate(counts), MAX_COUNT)
    ).all()
    assert not read_counts(
        table,
        shard_indices,
        rng.integers(2**64, size=len(shard_indices), dtype=np.uint64),
    ).any()


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_line_dedup_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    line_pool = [
        "Menu",
        " menu\t",
        "MENU\r",
        "É",
        "é",
        "\u00a0menu",
        "",
        "  ",
        *(generate_text(n, 4) for n in range(90)),
    ]
    texts = [
        *("\n".join(rng.choices(line_pool, k=4)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "again\n" * 20,
    ]
    rows = [
        *enumerate(texts),
        (900, generate_text(1, 300_000) + "\nmenu"),
        (None, "menu\nx"),
        *[(7, "thrice")] * 3,
    ]
    docs = with_extra_columns(
        make_dataframe(spark, rows, TEXT_SCHEMA),
        "ticket",
        "answers",
        "cleaned",
        "key",
        "n_lines",
    )
    cleaned_df = drop_common_lines(docs, 3, max_broadcast_bytes=max_broadcast_bytes)
    actual = to_sorted_rows(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert Counter(actual) == Counter(reference_line_dedup(rows, 3))
    assert extra_columns_preserved(cleaned_df, "ticket", "answers", "cleaned", "key")
    assert ("Join" in get_physical_plan(cleaned_df)) == (max_broadcast_bytes == 0)


def test_index_is_reusable_for_new_documents_and_higher_thresholds(spark):
    index = index_lines(make_documents(spark, ["ten\nnine"] * 9 + ["ten"]))
    new_docs = make_documents(spark, ["Ten\nnine\nnew"])
    assert to_sorted_rows(drop_common_lines(new_docs, 10, index)) == [
        (0, "nine\nnew", 3, 1)
    ]
    assert to_sorted_rows(drop_common_lines(new_docs, 9, index)) == [(0, "new", 3, 2)]
    with pytest.raises(ValueError, match="between 2 and"):
        drop_common_lines(new_docs, 1, index)


@pytest.mark.parametrize(("texts", "wanted"), [([], []), ([None], [(0, "", 1, 0)])])
def test_handles_empty_input_and_null_text(spark, texts, wanted):
    assert to_sorted_rows(drop_common_lines(make_documents(spark, texts))) == wanted
