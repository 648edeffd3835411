import math

import pytest

from tests.awkward import TEXTS
from tests.support import (
    LEXICON,
    assert_results_equal,
    utc_timestamp,
    day,
    run_sql_definition,
    make_dataframe,
    write_landing_tables,
    to_sorted_rows,
    sample_dir,
)
from tickertone import jobs
from tickertone.functions.informal import informal_rules
from tickertone.functions.sentiment import CORE_RULES
from tickertone.operators.scoring import SentimentScorer
from tickertone.plans.sentiment.classifier import classify_headlines
from tickertone.sources.lexicons import read_valence_file

# Synthetic headlines mapped to their expected valence sums.
VALENCE_SUMS = {
    "Results are good": 2.0,
    "Results are not good": -1.48,
    "Results are very good": 2.293,
    "Results are barely bad": -2.207,
    "Results are GOOD!!": 2.0 + 0.733 + 2 * 0.292,
    "RESULTS ARE GOOD": 2.0,
    "very much more good": 2.0 + 0.293 * 0.9,
    "very much more than good": 2.0,
    "not very good": 2.293 * -0.74,
    "very not good": -1.48 - 0.293 * 0.95,
    "Sales good but outlook bad": 1.0 - 3.75,
    "bad!!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2.0,
    "good???": 2.54,
    "good????": 2.96,
    "good poor!": 0.0,
    "Board meets Tuesday!": 0.0,
    "filler " * 50_000 + "good": 2.0,
    "": 0.0,
}

INFORMAL_VALENCE_SUMS = {
    "shares :) today": 1.3,
    "shares\U0001f525\U0001f525": -2.8,
    "isn't good": -1.48,
    "never so good": 2.5,
    "without doubt good": 2.0,
    "least good": -1.48,
    "at least good": 2.0,
    "kind of good": 2.0 - 0.293,
    "kind people": 2.4,
    "no good": -1.48,
    "no news": -1.2,
    "this deal is the bomb": 3.0,
    "the kiss of death": -1.5,
    "it is VERY good": 2.0 + 0.293 + 0.733,
    "good good": 4.0,
}
INFORMAL_VALENCES = {
    ":)": 1.3,
    "fire": -1.4,
    "kind": 2.4,
    "no": -1.2,
    "bomb": -2.2,
    "death": -2.9,
}


def check_valence_sums(spark, scorer, valence_sums):
    texts_df = make_dataframe(
        spark, [(text,) for text in valence_sums], "headline string"
    )
    expected = [
        (text, round(total / math.sqrt(total**2 + 15), 4))
        for text, total in valence_sums.items()
    ]
    assert_results_equal(scorer.score(texts_df), expected)


@pytest.mark.parametrize(
    "rules", [CORE_RULES, informal_rules()], ids=["core", "informal"]
)
def test_scores_match_hand_computed_values(spark, rules):
    check_valence_sums(
        spark,
        SentimentScorer(make_dataframe(spark, LEXICON, "lexicon"), rules),
        VALENCE_SUMS,
    )


def test_informal_text_special_cases(spark):
    lexicon = LEXICON + [
        (token, "valence", value) for token, value in INFORMAL_VALENCES.items()
    ]
    check_valence_sums(
        spark,
        SentimentScorer(make_dataframe(spark, lexicon, "lexicon"), informal_rules()),
        INFORMAL_VALENCE_SUMS,
    )


@pytest.mark.parametrize("max_inline_tokens", [100, 3])
def test_custom_emoji_phrases_and_negation_factors(spark, max_inline_tokens):
    valences = {
        "fire": -1.0,
        "on fire": 2.0,
        "fire sale": -2.0,
        "dead cat": -0.5,
        "dead cat bounce": -1.5,
    }
    modifiers = [
        ("hardly", "negator", -0.5),
        ("not only", "negator", 1.0),
        ("least", "negator", -0.74),
    ]
    lexicon = [
        *LEXICON,
        *modifiers,
        *((token, "valence", value) for token, value in valences.items()),
    ]
    emoji_names = {"❤": "good", "❤\u200d🔥": "on fire", "#\u20e3": "very", "🚫": "not"}
    valence_sums = {
        "shares❤": 2.0,
        "🚫❤\u200d🔥": -1.48,
        "#\u20e3❤ #1": 2.293,
        "🔥 is not listed": 0.0,
        "a Dead cat bounce": -1.5,
        "a dead cat": -0.5,
        "on fire sale": 2.0,
        "fire sale, fire": -3.0,
        "it is ON FIRE": 2.733,
        "hardly good": -1.0,
        "not only good": 2.0,
        "least good": -1.48,
    }
    check_valence_sums(
        spark,
        SentimentScorer(
            make_dataframe(spark, lexicon, "lexicon"),
            informal_rules(emoji_names),
            max_inline_tokens,
        ),
        valence_sums,
    )


def test_forum_titles_are_scored_with_informal_lexicon_and_emoji(spark, tmp_path):
    noon = utc_timestamp("2025-01-01 12:00")
    titles = [
        (n, "AAA", noon, title, noon)
        for n, title in enumerate(["up🚀", "up🚀", "meeting", None])
    ]
    tables = {
        "informal_lexicon": [("good", "valence", 1.0)],
        "emoji_names": [("🚀", "good start")],
    }
    data_dir = write_landing_tables(
        tmp_path, lexicon=LEXICON, forum_headlines=titles, **tables
    )
    assert_results_equal(
        jobs.forum_sentiment(spark, data_dir), [("AAA", day(0), 2, 0.125, 1, 0)]
    )


def test_full_rules_prefer_base_lexicon_and_ignore_phrase_entries(spark, tmp_path):
    noon = utc_timestamp("2025-01-01 12:00")
    valence_sums = {
        "good": 2.0,
        "fine :)": 1.3,
        "🚀": 2.0,
        "red cat": 0.0,
        "not a b c good": 2.0,
    }
    informal_lexicon = [
        ("good", "valence", 1.0),
        (":)", "valence", 1.3),
        ("red cat", "valence", -1.0),
        ("a b", "booster", 1.0),
    ]
    headlines = [
        (n, "AAA", "yahoo", noon, text, noon) for n, text in enumerate(valence_sums)
    ]
    data_dir = write_landing_tables(
        tmp_path,
        lexicon=LEXICON,
        headlines=headlines,
        informal_lexicon=informal_lexicon,
        emoji_names=[("🚀", "good")],
    )
    expected = [
        (n, round(total / math.sqrt(total**2 + 15), 4))
        for n, total in enumerate(valence_sums.values())
    ]
    assert_results_equal(jobs.sentiment_full_rules(spark, data_dir), expected)


def test_both_scorers_are_evaluated_against_most_frequent_label(spark, tmp_path):
    # Synthetic annotations. The second is delivered three times, and the last six are excluded from evaluation.
    annotations = [
        *[
            ("good", "positive"),
            ("good", "negative"),
            ("good", "positive"),
            ("up :)", "positive"),
        ],
        *[("no good", "negative"), ("bad", "negative"), (" ", "neutral")],
        *[
            ("poor", "negative"),
            ("poor", "neutral"),
            ("", "neutral"),
            (None, "neutral"),
            ("x", "Neutral"),
            ("y", None),
        ],
    ]
    rows = [
        (n, *annotation, utc_timestamp("2025-01-01"))
        for n, annotation in enumerate(annotations)
    ]
    tables = {
        "labelled_headlines": rows + rows[1:2] * 2,
        "informal_lexicon": [(":)", "valence", 1.3)],
    }
    assert_results_equal(
        jobs.scorer_evaluation(
            spark, write_landing_tables(tmp_path, lexicon=LEXICON, **tables)
        ),
        [
            ("plain", "negative", 2, 1, 0, 1, 0.5, 1.0, 0.6),
            ("plain", "neutral", 1, 0, 1, 0, 1.0, 0.5, 0.6),
            ("plain", "positive", 2, 0, 1, 1, 0.5, 0.5, 0.6),
            ("full", "negative", 2, 2, 0, 0, 1.0, 1.0, 1.0),
            ("full", "neutral", 1, 0, 1, 0, 1.0, 1.0, 1.0),
            ("full", "positive", 2, 0, 0, 2, 1.0, 1.0, 1.0),
        ],
    )


def test_plain_scorer_evaluation_matches_sql_definition(spark):
    report_df = jobs.scorer_evaluation(spark, sample_dir("sf0.01"))
    assert_results_equal(
        report_df.where("scorer = 'plain'"),
        run_sql_definition(sample_dir("sf0.01"), "plain_scorer_evaluation"),
    )


def test_classifier_beats_majority_baseline_on_holdout_and_reloads(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    predictions = (
        jobs.train_headline_classifier(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    annotations = (
        spark.read.parquet(f"{data_dir}/labelled_headlines.parquet")
        .toArrow()
        .to_pandas()
        .dropna()
    )
    examples = annotations[
        annotations.label.isin(["negative", "neutral", "positive"])
        & (annotations.headline != "")
    ]
    train_examples = examples[examples.labelled_at < utc_timestamp("2025-07-01")]
    test_predictions = predictions[predictions.source == "test"]
    assert sorted(test_predictions.item_id) == sorted(
        set(examples.label_id[~examples.headline.isin(train_examples.headline)])
    )
    assert (predictions.source == "news").sum() == run_sql_definition(
        data_dir, "sentiment_score"
    ).num_rows
    assert (
        predictions.p_negative + predictions.p_neutral + predictions.p_positive - 1
    ).abs().max() < 1e-9

    accuracy = (test_predictions.prediction == test_predictions.label).mean()
    assert (
        accuracy
        > (test_predictions.label == train_examples.label.mode()[0]).mean() + 0.2
    )
    report_df = spark.read.parquet(f"{tmp_path}/test_accuracy").where("label = 'all'")
    assert_results_equal(
        report_df.select("n_test", "accuracy"), [(len(test_predictions), accuracy)]
    )

    first_row = test_predictions.iloc[0]
    texts = [
        (0, examples.headline[examples.label_id == first_row.item_id].iloc[0]),
        (1, None),
        (2, ""),
    ]
    reclassified_df = classify_headlines(
        make_dataframe(spark, texts, "n int, headline string"),
        f"{tmp_path}/headline_classifier",
    )
    expected = [
        (0, first_row.prediction, first_row.p_neutral),
        (1, "neutral", 1.0),
        (2, "neutral", 1.0),
    ]
    assert_results_equal(
        reclassified_df.select("n", "prediction", "p_neutral"), expected
    )


def test_informal_rules_score_every_item_and_mostly_match_core_rules(spark):
    data_dir = sample_dir("sf0.001")
    informal_scores = dict(to_sorted_rows(jobs.sentiment_full_rules(spark, data_dir)))
    core_scores = dict(to_sorted_rows(run_sql_definition(data_dir, "sentiment_score")))
    assert informal_scores.keys() == core_scores.keys()
    assert all(-1 <= score <= 1 for score in informal_scores.values())
    assert sum(
        informal_scores[item_id] == core_scores[item_id] for item_id in core_scores
    ) > 0.95 * len(core_scores)


def test_null_text_scores_zero_only_when_fill_is_enabled(spark, scorer):
    texts_df = make_dataframe(spark, [(None,)], "headline string")
    assert_results_equal(scorer.score(texts_df), [(None, 0.0)])
    assert_results_equal(scorer.score(texts_df, fill=False), [(None, None)])


@pytest.mark.parametrize("fill", [True, False])
def test_joined_and_inlined_lexicons_give_same_scores(spark, scorer, fill):
    texts_df = make_dataframe(
        spark, enumerate(TEXTS * 2), "item_id int, headline string"
    )
    join_scorer = SentimentScorer(
        make_dataframe(spark, LEXICON, "lexicon"), max_inline_tokens=3
    )
    assert_results_equal(
        join_scorer.score(texts_df, fill=fill), scorer.score(texts_df, fill=fill)
    )


def test_empty_lexicon_scores_zero(spark):
    check_valence_sums(
        spark, SentimentScorer(make_dataframe(spark, [], "lexicon")), {"good!": 0.0}
    )


def test_read_valence_file(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text(
        'Fine\t1.0\t0.4\t[1, 1]\nfine\t2.0\n:"(\t-2\nbroken line\nnot\t-0.5\n'
    )
    modifiers_df = make_dataframe(
        spark, [row for row in LEXICON if row[0] in ("good", "very", "not")], "lexicon"
    )
    assert_results_equal(
        read_valence_file(spark, str(path), modifiers_df),
        [
            ("fine", "valence", 1.5),
            (':"(', "valence", -2.0),
            ("not", "valence", -0.5),
            ("very", "booster", 0.293),
        ],
    )
