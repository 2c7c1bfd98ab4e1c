"""Test that approximate results stay within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, desc, lit, nullif, rand

from reviewlens.operators import estimates as operators
from reviewlens.operators.evaluation import curve_areas
from reviewlens.plans import estimates, evaluation_sql, inputs, reports_sql
from reviewlens.plans.inputs_sql import CLEAN
from tests import brute_force
from tests.support import assert_same_rows, create_df, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_length_report(data_dir):
    rows = run_sql(data_dir, reports_sql.HELPFULNESS_BY_TEXT_LENGTH).to_pylist()
    return {
        row["text_length_bin"]: (row["review_count"], row["helpful_rate"])
        for row in rows
    }


def test_full_sample_matches_exact_report_and_includes_all_bins(spark, data_dir):
    exact = exact_length_report(data_dir)
    report = estimates.sampled_helpfulness_report(spark, data_dir).collect()
    assert len(report) == 6
    for row in report:
        count, rate = exact.get(row.text_length_bin, (0, None))
        std_error = math.sqrt(rate * (1 - rate) / count) if count else None
        assert row[1:] == pytest.approx((count, count, rate, std_error))


def test_partial_sample_estimates_population_rates_and_counts(spark, medium_dir):
    exact = exact_length_report(medium_dir)
    for row in estimates.sampled_helpfulness_report(
        spark, medium_dir, size=4000
    ).collect():
        count, rate = exact[row.text_length_bin]
        assert row.helpful_rate == pytest.approx(
            rate, abs=2 / math.sqrt(row.sample_count)
        )
        assert row.estimated_count == pytest.approx(
            count, rel=4 / math.sqrt(row.sample_count)
        )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    query = f"WITH {CLEAN} SELECT rating, is_helpful, list(text_length) AS lengths FROM clean GROUP BY ALL"
    sql_rows = run_sql(data_dir, query).to_pylist()
    lengths_by_group = {
        (str(row["rating"]), row["is_helpful"]): np.array(row["lengths"])
        for row in sql_rows
    }
    report = estimates.approx_length_percentiles(spark, data_dir).collect()
    assert len(report) == len(lengths_by_group)
    for row in report:
        lengths = lengths_by_group[str(row.rating), row.is_helpful]
        assert row.review_count == len(lengths)
        for quantile, length in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert length in lengths
            assert (lengths < length).mean() <= quantile + 0.001 and (
                lengths <= length
            ).mean() >= quantile - 0.001


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    query = f"""WITH {CLEAN}
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT parent_asin)
        FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM clean WHERE timestamp IS NOT NULL)
        GROUP BY period"""
    exact = {
        period: counts
        for period, *counts in (
            row.values() for row in run_sql(data_dir, query).to_pylist()
        )
    }
    report = estimates.approx_review_reach(spark, data_dir).collect()
    assert {row.period: row.review_count for row in report} == {
        period: counts[0] for period, counts in exact.items()
    }
    for row in report:
        assert [row.reviewers, row.reviewed_products] == pytest.approx(
            exact[row.period][1:], rel=0.03
        )


def test_approx_reach_is_independent_of_duplicates_and_partitioning(spark):
    id_str = col("id").cast("string")
    reviews_df = spark.range(0, 60_000, 1, 1).withColumns(
        {
            "review_year": lit(2024),
            "review_month": lit(1),
            "user_id": id_str,
            "parent_asin": id_str[1:4],
        }
    )
    duplicated_df = (
        reviews_df.union(reviews_df).repartition(7).sortWithinPartitions(desc("id"))
    )
    expected, actual = (
        operators.approx_review_reach(df).drop("review_count")
        for df in (reviews_df, duplicated_df)
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("share", [0.0002, 0.005])
def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir, share):
    stop_words = frozenset(
        row.word for row in inputs.stop_words(spark, data_dir).collect()
    )
    text_rows = inputs.read_clean_reviews(spark, data_dir).select("text").collect()
    exact = Counter(
        term
        for row in text_rows
        for term in brute_force.extract_terms(row.text, stop_words)
    )
    min_count = share * exact.total()
    actual = estimates.approx_frequent_terms(spark, data_dir, min_share=share).collect()
    assert {term for term, count in exact.items() if count >= min_count} <= {
        row.term for row in actual
    }
    for row in actual:
        assert row.total_terms == exact.total()
        assert (
            exact[row.term]
            >= min_count / 2
            >= abs(row.estimated_count - exact[row.term])
        )


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact = run_sql(data_dir, evaluation_sql.CURVE_AREAS)
    assert_same_rows(estimates.approx_curve_areas(spark, data_dir), exact, 0.002)


def test_approx_auc_handles_class_imbalance_narrow_score_range_and_ties(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(90_000) < 0.02).astype(int)
    scores = np.where(
        rng.random(90_000) < 0.33, 0.5, 0.5 + 1e-9 * rng.normal(2.0 * labels)
    )
    scored_df = create_df(
        spark,
        zip(labels.tolist(), scores.tolist()),
        "is_helpful int, probability double",
    )
    exact = curve_areas(scored_df).collect()
    assert_same_rows(operators.approx_curve_areas(scored_df), exact, 0.002)


def test_quantize_scores_uses_1000_cut_points_per_model(spark):
    model = nullif(col("id") % 100, lit(0))
    label = (rand(1) < 0.3).cast("int")
    scored_df = spark.range(0, 300_000, 1, 8).withColumns(
        {"model": model, "is_helpful": label}
    )
    scored_df = scored_df.withColumn(
        "probability", (col("id") % 100 + rand(2) ** (2 - col("is_helpful"))) / 100
    )
    quantized_df = operators.quantize_scores(scored_df, ["model"])
    bin_counts = [
        count
        for _, count in quantized_df.groupBy("model")
        .agg(count_distinct("probability"))
        .collect()
    ]
    assert (
        len(bin_counts) == 100 and 1000 <= min(bin_counts) and max(bin_counts) <= 2003
    )
    assert_same_rows(
        curve_areas(quantized_df, ["model"]), curve_areas(scored_df, ["model"]), 0.002
    )
