import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TEXT_SCHEMA,
    NO_BROADCAST_OR_AQE,
    max_partition_fraction,
    make_documents,
    with_extra_columns,
)
from tests.support import configured, make_dataframe, to_sorted_rows, sample_dir
from tickertone.llm.addresses import host_domain, host_name, host_suffix
from tickertone.llm.language import (
    TextProfiles,
    identify_languages,
    keep_languages,
    train_profiles,
)
from tickertone.llm.markup import declared_language, extract_page_text
from tickertone.llm.queries import corpus_languages, read_corpus


@pytest.fixture(scope="module")
def documents(spark):
    return read_corpus(spark, sample_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def profiles(documents):
    return train_profiles(documents.where("doc_id % 2 = 0"), rows_per_language=40)


def test_identifies_language_of_held_out_documents(documents, profiles):
    held_out = documents.where("doc_id % 2 = 1")
    predictions = identify_languages(held_out, profiles, host="source").join(
        held_out, "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_duplicate_rows_do_not_skew_partitions(spark, profiles):
    docs = spark.range(2000).selectExpr(
        "1 doc_id", "'the same' text", "'example.com' host"
    )
    with configured(spark, NO_BROADCAST_OR_AQE):
        assert (
            max_partition_fraction(identify_languages(docs, profiles, host="host"))
            < 1 / 3
        )


def test_detected_language_matches_declared_language_on_sample_pages(spark):
    predictions = corpus_languages(spark, sample_dir("sf0.001")).toPandas()
    pages = predictions[predictions.page_id.notna()]
    assert (
        predictions.doc_id.nunique()
        == read_corpus(spark, sample_dir("sf0.001"), "documents").count()
    )
    assert len(pages) == read_corpus(spark, sample_dir("sf0.001"), "pages").count()
    assert (pages.text_language == pages.declared_language).mean() > 0.9
    assert (pages.language == pages.declared_language).mean() > 0.9


def test_text_likelihoods_match_reference_after_save_and_load(spark, tmp_path):
    def hash_trigrams(text):
        letters = b" %b " % re.sub(rb"[^a-z\x80-\xff]", b" ", text.encode().lower())
        trigrams = [
            letters[i - 1 : i + 2]
            for i in range(len(letters))
            if letters[i] != ord(" ")
        ]
        return [
            max(int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 16, 1)
            for trigram in trigrams
        ]

    # Synthetic examples. The first language has no training text, so its trigram distribution is uniform.
    examples = {
        "und": "",
        "de": "Die Größe der Stadt, 12 Tage. " * 9,
        "en": "The size of the town; then a day. " * 7,
    }
    train_profiles(
        make_dataframe(spark, examples.items(), "lang string, text string")
    ).save(spark, f"{tmp_path}/saved")
    profiles = TextProfiles.load(spark, f"{tmp_path}/saved")
    for text in ["The Tag", "größe of", "xq"]:
        likelihoods = {}
        for language, example in examples.items():
            counts = Counter(hash_trigrams(example))
            probabilities = [
                (counts[bucket] + 0.05) / (counts.total() + 0.05 * (2**16 - 1))
                for bucket in hash_trigrams(text)
            ]
            likelihoods[language] = math.prod(probabilities) ** (1 / 3)
        actual = identify_languages(make_documents(spark, [text]), profiles).first()
        assert actual.language == max(likelihoods, key=likelihoods.get)
        assert actual.confidence == pytest.approx(
            likelihoods[actual.language] / sum(likelihoods.values()), rel=1e-5
        )


def test_posterior_is_product_of_hints_and_smoothed_prior(spark):
    # Use uniform profiles so that every text is equally likely in every language.
    languages = ["und", "de", "fr"]
    rows = [
        *[("de", "a.shop.example")] * 12,
        *[("fr", "a.blog.example")] * 20,
        (None, "a.shop.example"),
        (None, "new.shop.example"),
        ("fr", "a.shop.example"),
        ("xx", "other.example"),
        (None, "example.de"),
        (None, None),
        ("de", None),
    ]
    docs = make_dataframe(
        spark,
        [(n, "word", *row) for n, row in enumerate(rows)],
        f"{TEXT_SCHEMA}, markup string, site string",
    )
    profiles = TextProfiles(tuple(languages), np.zeros((3, 2**16), np.float32))
    actual = sorted(
        to_sorted_rows(
            identify_languages(docs, profiles, declared="markup", host="site")
        )
    )

    def count_common_suffix_labels(host_a, host_b):
        return max(
            n
            for n in range(4)
            if not n
            or host_a
            and host_b
            and host_a.split(".")[-n:] == host_b.split(".")[-n:]
        )

    def compute_hint_odds(declared, host):
        return [
            18 ** (declared == language)
            * (14 / 3) ** f"{host}".endswith(f".{language}")
            for language in languages
        ]

    hint_probs = np.array([compute_hint_odds(*row) for row in rows])
    hint_probs /= hint_probs.sum(axis=1, keepdims=True)
    for n, (_, host) in enumerate(rows):
        prior = np.full(3, 1 / 3)
        for level in range(4):
            peer_indices = [
                m
                for m, (_, other_host) in enumerate(rows)
                if m != n and count_common_suffix_labels(host, other_host) == level
            ]
            prior = (hint_probs[peer_indices].sum(axis=0) + 5 * prior) / (
                len(peer_indices) + 5
            )
        posterior = hint_probs[n] * prior / (hint_probs[n] @ prior)
        assert actual[n][1:3] == (
            languages[posterior.argmax()],
            pytest.approx(posterior.max()),
        )
    assert [row[1] for row in actual[-7:]] == ["de", "de", "fr", "fr", "de", "fr", "de"]


def test_keeps_only_high_confidence_texts_in_target_languages(
    spark, documents, profiles
):
    german, french = (
        documents.where(f"lang = '{code}' and n_chars > 2000").first().text
        for code in ("de", "fr")
    )
    accepted_rows = [(1, german), (1, german), (2, german * 600), (None, german)]
    rejected_rows = [
        (3, french),
        (4, None),
        (5, ""),
        (6, "12 + 34 = 46"),
        (1, "Это выдуманный текст"),
        (None, "???"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, accepted_rows + rejected_rows, TEXT_SCHEMA),
        "row_key",
        "host",
        "language",
    )
    actual = keep_languages(docs, profiles, wanted=["de"], host="host")
    assert to_sorted_rows(actual) == [
        (*row, "row_key", "host", "language", "a.b") for row in accepted_rows
    ]


def test_language_is_undetermined_without_labels(spark):
    docs = make_documents(spark, ["some words", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    actual = identify_languages(docs, train_profiles(docs)).select(
        "doc_id", "language", "confidence"
    )
    assert to_sorted_rows(actual) == [(0, "und", 1.0), (1, "und", 0.0)]


def test_extracts_declared_language_and_text_from_html(spark):
    pages = {
        '<HTML data-lang="xx" Lang = "DE-at"><nav>x</nav>eins&amp;zwei<script>"</p>"</script>': (
            "de",
            "eins zwei",
        ),
        "<html><meta content='fr, en' http-equiv=Content-Language>un <!-- <b> --> 1 < 2": (
            "fr",
            "un 1 < 2",
        ),
        '<html><p lang="es">uno<style>never closed': (None, "uno"),
    }
    extracted_df = make_documents(spark, [*pages, None]).select(
        "doc_id", declared_language("text"), extract_page_text("text")
    )
    actual = [
        (code, text and " ".join(text.split()))
        for _, code, text in to_sorted_rows(extracted_df)
    ]
    assert actual == [*pages.values(), (None, None)]


def test_unclosed_boilerplate_tags_do_not_drop_text(spark):
    # These malformed pages are synthetic test data.
    pages = {
        **{
            f"<div><{tag} id=a>eins</div><p>zwei": "eins zwei"
            for tag in ("nav", "ASIDE", "footer")
        },
        "<div><nav>eins</div>zwei<nav>x</nav>drei": "eins zwei drei",
        "<div><nav>eins</div>zwei<script>'</nav>'</script><!-- x": "eins zwei",
        "<aside>x<aside>x</aside>x</ASIDE >eins": "eins",
        "<nav>" + "<a>x</a>" * 50_000 + "</nav>eins": "eins",
        "<nav>" * 100_000 + "eins": "eins",
    }
    extracted_df = make_documents(spark, pages).select(
        "doc_id", extract_page_text("text")
    )
    assert [" ".join(text.split()) for _, text in to_sorted_rows(extracted_df)] == list(
        pages.values()
    )


def test_parses_host_domain_and_suffix_from_url(spark):
    urls = make_documents(
        spark,
        [
            "https://me@WWW.Example.co.uk.:8080/a@b",
            "http://a.b.example.de?x",
            "no scheme",
        ],
    )
    host = host_name("text")
    assert to_sorted_rows(
        urls.select("doc_id", host, host_domain(host), host_suffix(host))
    ) == [
        (0, "www.example.co.uk", "example.co.uk", "uk"),
        (1, "a.b.example.de", "example.de", "de"),
        (2, None, None, None),
    ]
