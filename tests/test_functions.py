import re
import string
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import utc_timestamp, make_dataframe
from tickertone.functions.text import ascii_upper, cashtags, split_words, symbol_words
from tickertone.functions.times import from_epoch_seconds, parse_time, utc_day
from tickertone.functions.values import parse_number, parse_whole_number


def check_cases(spark, column_fn, cases, input_type="string"):
    input_df = make_dataframe(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    results = (
        input_df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )
    assert dict(zip(cases, results)) == cases


def test_parse_time_accepts_supported_formats(spark):
    expected = utc_timestamp("2025-01-03 01:30")
    equivalent_inputs = [
        "Thu, 02 Jan 2025 21:30:00 -0400",
        "3 Jan 2025 01:30:00 GMT",
        "2025-01-03T01:30:00Z",
        "2025-01-03T01:30:00",
        "2025-01-03 01:30",
        "2025-01-03T01:30Z",
        "2025-01-03T07:00:00.000+05:30",
        "2025-01-02T21:30-04",
        "20250103T023000+0100",
    ]
    other_cases = {
        "2025-01-03": utc_timestamp("2025-01-03"),
        "2025-01-03T01:30:00,25Z": utc_timestamp("2025-01-03 01:30:00.25"),
    }
    check_cases(
        spark, parse_time, dict.fromkeys(equivalent_inputs, expected) | other_cases
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "2025",
        "2025-01",
        "now",
        "T10:00",
        "2025-02-30T10:00:00Z",
        "2025-01-02T25:00:00",
        "",
        None,
    ]
    check_cases(
        spark,
        parse_time,
        dict.fromkeys(
            [*invalid_inputs, "Sun, 30 Feb 2025 10:00:00 -0400", "1735826400"]
        ),
    )


def test_out_of_range_epochs_do_not_overflow(spark):
    max_timestamp = utc_timestamp("9999-12-31 23:59:59")
    cases = {
        1_735_826_400: utc_timestamp("2025-01-02 14:00"),
        2**63 - 1: max_timestamp,
        None: None,
    }
    check_cases(spark, from_epoch_seconds, cases, "bigint")


def test_utc_day_uses_utc_date_boundaries(spark):
    cases = {
        utc_timestamp("2025-01-02 23:59:59.999999"): date(2025, 1, 2),
        utc_timestamp("2025-01-03"): date(2025, 1, 3),
        utc_timestamp("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check_cases(spark, utc_day, cases, "timestamp")


def test_number_parsing(spark):
    invalid_cases = dict.fromkeys(["", "-", "NaN", "inf", "1e999", "1d", "0x10", None])
    check_cases(
        spark, parse_number, {"1.5": 1.5, "-.5e1": -5.0, "7.": 7.0, **invalid_cases}
    )
    boundary_cases = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    check_cases(
        spark,
        parse_whole_number,
        {"1200.9": 1200, "-3.7": -3, "1e3": 1000, **boundary_cases, **invalid_cases},
    )


def test_symbol_extraction_and_normalization(spark):
    check_cases(
        spark, cashtags, {"$ab. ($C.D), US$E $$F $1.5 $": ["ab", "C.D", "F", "1.5"]}
    )
    check_cases(spark, symbol_words, {"(AB) ..c.d.. é9": ["AB", "c.d", "9"]})
    check_cases(spark, ascii_upper, {"ab.c": "AB.C", "ıdle ß": "ıDLE ß"})


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("ab É ’\U0001f525\t\n\x0b\f\r!'-.\\[]^&~", max_size=25), min_size=40
    )
)
def test_split_words_matches_python_reference(spark, texts):
    def tokenize(text):
        tokens = [
            token.strip(string.punctuation)
            for token in re.split(r"\s", text, flags=re.ASCII)
        ]
        return [token for token in tokens if token]

    check_cases(spark, split_words, {text: tokenize(text) for text in texts})


def test_long_punctuation_runs_are_tokenized_in_linear_time(spark):
    dots = "." * 500_000
    check_cases(
        spark, lambda text: F.size(split_words(text)), {f"a{dots}b {dots} c{dots}": 2}
    )
    check_cases(spark, lambda text: F.size(symbol_words(text)), {f"a{dots} {dots}": 1})
