import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    extra_columns_preserved,
    make_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
    write_table,
)
from tests.support import make_dataframe, to_sorted_rows
from tickertone.llm.queries import section_token_counts
from tickertone.llm.token_counts import (
    LAYOUT_SCHEMA,
    RULES,
    count_tokens,
    concat_fields,
    prose_sections,
)
from tickertone.llm.tokenizing import vocabulary_path

RANKS = "byte_bpe_50k.tiktoken"
SETTINGS = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary with Hugging Face tokenizers, which reports character offsets natively."""
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(SETTINGS))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_counts(tokenizer, text, layout, rule):
    sections, offset = [], 0
    for name, skip, length in layout:
        start = offset + skip
        offset = offset + skip + length
        sections.append(
            {
                "name": name,
                "start": min(start, len(text)),
                "stop": min(offset, len(text)),
            }
        )
        sections[-1] |= {"n_tokens": 0, "n_crossing": 0}
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    for begin, end in spans:
        overlaps = [
            (min(end, section["stop"]) - max(begin, section["start"]), section)
            for section in sections
        ]
        if candidates := [pair for pair in overlaps if pair[0] > 0]:
            match_by_rule = (
                max(candidates, key=lambda pair: pair[0]),
                candidates[0],
                candidates[-1],
            )
            overlap, section = match_by_rule[RULES.index(rule)]
            section["n_tokens"] += 1
            section["n_crossing"] += overlap < end - begin
    n_assigned, n_crossing = (
        sum(section[name] for section in sections)
        for name in ("n_tokens", "n_crossing")
    )
    return len(spans), len(spans) - n_assigned, n_crossing, sections


@pytest.mark.parametrize(
    ("vocabulary", "rule"), [*((RANKS, rule) for rule in RULES), (SETTINGS, RULES[0])]
)
def test_token_attribution_matches_brute_force(spark, tokenizer, vocabulary, rule):
    rng = random.Random(0)
    words = [
        "international",
        "the",
        "Größe",
        "😀",
        "日本語",
        "  ",
        "\n\n",
        "it's",
        "<|endoftext|>",
        " " * 700,
    ]
    texts = [*EDGE_CASE_TEXTS, *(" ".join(rng.choices(words, k=12)) for _ in range(60))]
    rows = [
        (
            n,
            text,
            [
                (f"s{k}", rng.choice([0, 0, 0, 3]), rng.randint(0, 9))
                for k in range(rng.randint(0, 20))
            ],
        )
        for n, text in enumerate(texts)
    ]
    docs = make_dataframe(spark, rows, f"{TEXT_SCHEMA}, layout {LAYOUT_SCHEMA}")
    counts_df = count_tokens(
        docs, vocabulary_path(vocabulary), F.col("layout"), rule=rule
    )
    actual = sorted(to_sorted_rows(counts_df.drop("text", "layout")))
    assert actual == [
        (n, *reference_token_counts(tokenizer, text or "", layout, rule))
        for n, text, layout in rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sections_cover_all_tokens_in_long_and_edge_case_texts(spark, tokenizer):
    long_text = "\n".join(generate_text(seed, 2500) for seed in range(100))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "twice\n\n"),
        (None, "twice\n\n"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, rows, TEXT_SCHEMA), "token_counts", "sections"
    )
    counts_df = count_tokens(docs, vocabulary_path(RANKS), prose_sections("text"))
    results = counts_df.collect()
    assert len(results) == len(rows) and extra_columns_preserved(
        counts_df, "token_counts"
    )
    for row in results:
        text = row.text or ""
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == len(tokenizer.encode(text))
        )
        assert (
            "".join(text[section.start : section.stop] for section in row.sections)
            == text
        )


def test_space_after_lead_is_tokenized_with_next_word(spark):
    docs = make_documents(spark, ["One two. Three. Four\nFive"])
    row = count_tokens(docs, vocabulary_path(RANKS), prose_sections("text")).first()
    expected = [
        ("lead", 0, 9, 3, 0),
        ("paragraph", 9, 21, 4, 1),
        ("paragraph", 21, 25, 1, 0),
    ]
    assert list(map(tuple, row.sections)) == expected


def test_counts_tokens_in_long_whitespace_runs_and_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    docs = make_dataframe(
        spark, [(0, b" " * 1_500_000 + b"a"), (1, b"\xff")], "doc_id long, bytes binary"
    )
    counts_df = count_tokens(
        docs, vocabulary_path(RANKS), F.lit(None), F.col("bytes").cast("string")
    )
    assert to_sorted_rows(counts_df.drop("bytes")) == [
        (0, 1_500_000, 1_500_000, 0, []),
        (1, 1, 1, 0, []),
    ]


def test_token_can_span_field_boundary(spark):
    docs = make_dataframe(
        spark,
        [("inter", None, "national news")],
        "title string, note string, body string",
    )
    text, layout = concat_fields(
        {name: F.col(name) for name in docs.columns}, separator=""
    )
    row = count_tokens(docs, vocabulary_path(RANKS), layout, text).first()
    assert list(map(tuple, row.sections)) == [
        ("title", 0, 5, 0, 0),
        ("note", 5, 5, 0, 0),
        ("body", 5, 18, 2, 1),
    ]


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert (
        count_tokens(
            make_documents(spark, []), vocabulary_path(RANKS), prose_sections("text")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule must be"):
        count_tokens(
            make_documents(spark, []),
            vocabulary_path(RANKS),
            prose_sections("text"),
            rule="split",
        )


def test_job_assigns_each_token_to_exactly_one_section(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "A lead. More of it!\n\nGröße 😀 follows.\nLast line",
        generate_text(0, 3_000),
    ]
    for row in section_token_counts(
        spark, write_table(tmp_path, "documents", enumerate(texts), TEXT_SCHEMA)
    ).collect():
        layout = [
            (section.name, 0, section.stop - section.start) for section in row.sections
        ]
        actual = (
            row.n_tokens,
            0,
            row.n_crossing,
            [section.asDict() for section in row.sections],
        )
        assert actual == reference_token_counts(
            tokenizer, texts[row.doc_id] or "", layout, RULES[0]
        )
