"""Test edge cases of column expressions and row-level features."""

import math
from datetime import date

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from reviewlens.defaults import LENGTH_BINS
from reviewlens.functions.dates import date_of_millis
from reviewlens.functions.fields import is_probability, photo_label, price_number
from reviewlens.functions.numeric import bucketize
from reviewlens.functions.text import bare_words, extract_keywords, tokens, word_count
from reviewlens.operators.cleaning import (
    clean_reviews,
    filter_training_rows,
    with_text_length,
)
from tests.odd_tables import NEW_YEAR_2024_MS
from tests.support import assert_same_rows, create_df, settings


def assert_expression_results(spark, expression, column_type, cases):
    """Assert that ``expression`` returns the expected value for each ``(input, expected)`` case."""
    inputs, expected = zip(*cases)
    rows = (
        create_df(spark, zip(inputs), f"value {column_type}")
        .select(expression(col("value")))
        .collect()
    )
    assert [row[0] for row in rows] == list(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_prices_are_parsed_without_errors(spark, ansi):
    numeric_cases = {
        "$1,299.00": 1299.0,
        "18.": 18.0,
        ".99": 0.99,
        "-5": 5.0,
        "10 - 20": 1020.0,
        "12,50": 1250.0,
    }
    null_cases = dict.fromkeys(["", "None", ".", "1.5 - 2.5", "１２.５０", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, price_number, "string", {**numeric_cases, **null_cases}.items()
        )


def test_bucketize_assigns_edge_values_to_upper_bin(spark):
    cases = {
        0: "very_short",
        49: "very_short",
        50: "short",
        150: "medium",
        499: "long",
        500: "very_long",
    }
    edge_cases = {1000: "extremely_long", -1: None, None: None}
    assert_expression_results(
        spark,
        lambda length: bucketize(length, LENGTH_BINS),
        "int",
        {**cases, **edge_cases}.items(),
    )


def test_dates_default_to_utc_regardless_of_session_time_zone(spark):
    cases = {
        NEW_YEAR_2024_MS - 1: date(2023, 12, 31),
        NEW_YEAR_2024_MS: date(2024, 1, 1),
        -1: date(1969, 12, 31),
    }
    assert_expression_results(
        spark, date_of_millis, "long", {**cases, None: None, 2**63 - 1: None}.items()
    )


def test_dates_use_explicit_time_zone(spark):
    midnight_in_new_york = NEW_YEAR_2024_MS + 5 * 3_600_000
    cases = {
        midnight_in_new_york - 1: date(2023, 12, 31),
        midnight_in_new_york: date(2024, 1, 1),
        None: None,
    }
    assert_expression_results(
        spark,
        lambda millis: date_of_millis(millis, "America/New_York"),
        "long",
        cases.items(),
    )


def test_word_count_splits_on_ascii_whitespace_runs(spark):
    cases = {
        "": 1,
        "one": 1,
        " a b ": 4,
        "a \t\r\n b": 2,
        "a\xa0b": 1,
        "a\x0bb": 2,
        None: None,
    }
    assert_expression_results(spark, word_count, "string", cases.items())


def test_tokens_preserve_leading_and_interior_empty_strings(spark):
    cases = {
        " A  b, c  ": ["", "a", "", "b,", "c"],
        "": [""],
        " \n": [],
        "ΟΔΟΣ İ": ["οδος", "i̇"],
        None: None,
    }
    assert_expression_results(spark, tokens, "string", cases.items())


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("aBÉЖ.😍 \t\n\x0b\f\r\xa0\x85 \x1f"), min_size=30, max_size=60
    )
)
def test_tokens_match_mllib_tokenizer(spark, texts):
    tokens_df = Tokenizer(inputCol="text", outputCol="expected").transform(
        create_df(spark, zip(texts), "text string")
    )
    for row in tokens_df.select(
        "expected", tokens(col("text")).alias("found")
    ).collect():
        assert row.found == row.expected


def test_tokens_ignore_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_expression_results(spark, tokens, "string", [("FIT É", ["fit", "é"])])
    finally:
        locale.setDefault(original_locale)


def test_extract_keywords_matches_whole_ascii_words(spark):
    cases = {
        "Fit! FITS": ["fit", "fits"],
        "outfit fitted": [],
        "éfit_2": ["fit"],
        "fıt fitſ": ["fit"],
        "": [],
    }
    assert_expression_results(
        spark,
        lambda text: extract_keywords(text, ["fit", "fits"]),
        "string",
        cases.items(),
    )


def test_bare_words_drop_punctuation_and_markup(spark):
    assert_expression_results(
        spark,
        bare_words,
        "string",
        [("It’s a FIT.<br />Été, 2x", ["it's", "a", "fit", "été", "x"])],
    )


def test_photo_label_counts_any_array_element_as_a_photo(spark):
    cases = [
        (None, "Text Only"),
        ([], "Text Only"),
        ([None], "With Photos"),
        (["a"], "With Photos"),
    ]
    assert_expression_results(spark, photo_label, "array<string>", cases)


def test_is_probability_rejects_invalid_scores(spark):
    cases = [
        (0.0, True),
        (1.0, True),
        (-1.0, False),
        (1.01, False),
        (math.nan, False),
        (None, False),
    ]
    assert_expression_results(spark, is_probability, "double", cases)


def test_cleaning_drops_only_rows_with_null_text_or_rating(spark):
    rows = [
        ("😍 ", 5.0, 3),
        ("", math.nan, None),
        (" ", 0.0, -1),
        (None, 5.0, 1),
        ("ok", None, 1),
    ]
    clean_df = with_text_length(
        clean_reviews(
            create_df(spark, rows, "text string, rating double, helpful_vote long")
        )
    )
    assert_same_rows(
        clean_df, [("😍 ", 5.0, 3, 1, 2), ("", math.nan, 0, 0, 0), (" ", 0.0, -1, 0, 1)]
    )
    assert_same_rows(filter_training_rows(clean_df).select("text"), [("😍 ",), (" ",)])
