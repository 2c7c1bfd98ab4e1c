"""Tests that compare job output on a few synthetic reviews with hand-computed results."""

import math

from reviewlens.plans import factors, models, products, reports
from tests.odd_tables import MS_PER_DAY, NEW_YEAR_2024_MS, make_review, write_all_tables
from tests.support import assert_same_rows

LAST_OF_2023 = NEW_YEAR_2024_MS - 1
IN_2021 = NEW_YEAR_2024_MS - 900 * MS_PER_DAY
WEIGHTS = {
    "INTERCEPT": -1.0,
    "soft": 0.5,
    "warm": 0.25,
    "cosy": 0.25,
    "airy": 0.25,
    "torn": -1.0,
    "scarf": 0.0,
}
MODEL = {
    "saved_model": [
        {"feature": term, "idf": 2.0, "coefficient": weight}
        for term, weight in WEIGHTS.items()
    ],
    "stop_words": [{"word": "the"}],
}


def write_data_dir(tmp_path, *overrides: dict) -> str:
    return write_all_tables(
        tmp_path,
        {
            "reviews": [make_review(n, **fields) for n, fields in enumerate(overrides)],
            **MODEL,
        },
    )


def test_monthly_trends_skip_empty_months(spark, tmp_path):
    day_votes = [(-1, 1), (0, 1), (30, 0), (95, 0), (96, 0), (97, 0), (125, 3)]
    overrides = [
        {"timestamp": NEW_YEAR_2024_MS + day * MS_PER_DAY, "helpful_vote": votes}
        for day, votes in day_votes
    ]
    data_dir = write_data_dir(tmp_path, *overrides)
    assert_same_rows(
        reports.temporal_trends(spark, data_dir),
        [
            ("2023-12", 1, 1.0, None, 1.0),
            ("2024-01", 2, 0.5, 1, 1.5),
            ("2024-04", 3, 0.0, 2, 2.0),
            ("2024-05", 1, 1.0, 3, 2.0),
        ],
    )
    trend = reports.monthly_running_trend(spark, data_dir).select(
        "year_month", "prev_month_count", "running_avg"
    )
    assert_same_rows(
        trend,
        [
            ("2023-12", None, 1.0),
            ("2024-01", 1, 1.5),
            ("2024-04", 2, 2.0),
            ("2024-05", 3, 1.75),
        ],
    )


def test_null_and_unverified_purchases_are_separate_groups_with_same_label(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path, *({"verified_purchase": flag} for flag in (True, False, False, None))
    )
    counts = reports.rating_by_purchase_type(spark, data_dir).select(
        "purchase_type", "rating", "review_count"
    )
    assert_same_rows(
        counts, [("Verified", 5.0, 1), ("Unverified", 5.0, 2), ("Unverified", 5.0, 1)]
    )


def test_rating_drift_compares_consecutive_years_with_enough_reviews(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        {"timestamp": IN_2021},
        *[{"timestamp": LAST_OF_2023}, {"rating": 4.5}] * 10
    )
    assert_same_rows(
        products.product_rating_drift(spark, data_dir).drop("parent_asin"),
        [
            (2021, 1, 5.0, 0, None, False),
            (2023, 10, 5.0, 0, None, False),
            (2024, 10, 4.5, 10, 5.0, True),
        ],
    )


def test_satisfaction_breakdown_separates_rating_effect_from_product_mix_effect(
    spark, tmp_path
):
    before = [
        ("A", 5.0),
        ("A", 5.0),
        ("A", 5.0),
        ("B", 1.0),
        ("gone", 2.0),
        (None, 3.0),
    ]
    after = [("A", 4.0), ("B", 2.0), ("B", 2.0), ("B", 2.0), ("new", 5.0), (None, 3.0)]
    rows = (
        [(*row, LAST_OF_2023) for row in before]
        + [(*row, NEW_YEAR_2024_MS) for row in after]
        + [("A", 1.0, IN_2021)]
    )
    data_dir = write_data_dir(
        tmp_path,
        *(dict(zip(("parent_asin", "rating", "timestamp"), row)) for row in rows)
    )
    assert_same_rows(
        products.satisfaction_change_breakdown(spark, data_dir),
        [(2024, 2, 3.5, 4.0, 3.5, 2.5, 3.0)],
    )


def test_reviewer_experience_ranks_reviews_per_user_by_timestamp(spark, tmp_path):
    overrides = [
        {"timestamp": NEW_YEAR_2024_MS - n, "helpful_vote": votes}
        for n, votes in enumerate((6, 0, 0, 1, 3, 0))
    ]
    bands = factors.reviewer_experience(
        spark,
        write_data_dir(tmp_path, *overrides, {"user_id": "U2", "helpful_vote": 2}),
    )
    result = bands.select(
        "position_band", "review_count", "helpful_rate", "avg_helpful_votes"
    )
    assert_same_rows(
        result, [("1", 2, 0.5, 1.0), ("2-5", 4, 0.5, 1.0), ("6-20", 1, 1.0, 6.0)]
    )


def test_term_coverage_counts_in_vocabulary_terms_regardless_of_weight(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {"text": "The soft soft scarf itches"}, {"text": "meh"}
    )
    assert_same_rows(
        models.model_term_coverage(spark, data_dir), [(2024, 2, 5, 0.6, 0.5)]
    )


def test_explain_scores_lists_top_contributing_terms_with_overall_score(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path, {"text": "warm cosy airy Soft soft scarf torn"}, {"text": "scarf"}
    )
    positive_terms = [
        ("raises", 1, "soft", 2, 2.0),
        ("raises", 2, "airy", 1, 0.5),
        ("raises", 3, "cosy", 1, 0.5),
    ]
    expected = [
        (0, *row, 1 / (1 + math.exp(-0.5)))
        for row in [*positive_terms, ("lowers", 1, "torn", 1, -2.0)]
    ]
    assert_same_rows(models.explain_scores(spark, data_dir), expected)
