"""DuckDB SQL equivalents of the ``studies`` jobs."""

from reviewlens.plans.inputs_sql import CLEAN
from reviewlens.plans.reports_sql import (
    HELPFULNESS_BY_PRICE_TIER,
    HELPFULNESS_BY_RATING,
    HELPFULNESS_BY_TEXT_LENGTH,
    PHOTO_IMPACT,
    RATING_BY_PURCHASE_TYPE,
    RATING_BY_VERIFIED,
    TEMPORAL_TRENDS,
    YEARLY_SATISFACTION,
)
from reviewlens.plans.text_sql import KEYWORD_ANALYSIS

REPORT_BUNDLE = f"""
WITH stacked AS (
    SELECT *, 'rating_by_verified' AS report,
        row_number() OVER (ORDER BY verified_purchase NULLS FIRST, rating) AS row_no
    FROM ({RATING_BY_VERIFIED})
    UNION ALL BY NAME
    SELECT *, 'helpfulness_by_price_tier' AS report, row_number() OVER (ORDER BY price_quartile) AS row_no
    FROM ({HELPFULNESS_BY_PRICE_TIER})
    UNION ALL BY NAME
    SELECT *, 'temporal_trends' AS report, row_number() OVER (ORDER BY year_month NULLS FIRST) AS row_no
    FROM ({TEMPORAL_TRENDS})
    UNION ALL BY NAME
    SELECT *, 'helpfulness_by_text_length' AS report, row_number() OVER (ORDER BY avg_text_length) AS row_no
    FROM ({HELPFULNESS_BY_TEXT_LENGTH})
    UNION ALL BY NAME
    SELECT *, 'helpfulness_by_rating' AS report, row_number() OVER (ORDER BY rating) AS row_no
    FROM ({HELPFULNESS_BY_RATING})
    UNION ALL BY NAME
    SELECT * EXCLUDE (avg_text_length), 'photo_impact' AS report,
        row_number() OVER (ORDER BY has_images) AS row_no
    FROM ({PHOTO_IMPACT})
    UNION ALL BY NAME
    SELECT * EXCLUDE (helpful_rate), 'yearly_satisfaction' AS report,
        row_number() OVER (ORDER BY review_year) AS row_no
    FROM ({YEARLY_SATISFACTION})
)
SELECT report, row_no::INT AS row_no, verified_purchase, rating, price_quartile, year_month, text_length_bin,
    has_images, review_year, review_count, helpful_rate, avg_helpful_votes, avg_text_length, avg_rating,
    monthly_count, monthly_helpful_rate, prev_month_count, rolling_3mo_avg
FROM stacked
"""

_COVERAGE_AGGREGATES = "count(*), coalesce(sum(review_count), 0)::BIGINT"

HELPFULNESS_STUDY = f"""
SELECT 'keyword_analysis' AS output_name, count(*) AS row_count, NULL::BIGINT AS reviews_covered
FROM ({KEYWORD_ANALYSIS})
UNION ALL SELECT 'rating_by_verified', {_COVERAGE_AGGREGATES} FROM ({RATING_BY_VERIFIED})
UNION ALL SELECT 'rating_by_purchase_type', {_COVERAGE_AGGREGATES} FROM ({RATING_BY_PURCHASE_TYPE})
UNION ALL SELECT 'helpfulness_by_price_tier', {_COVERAGE_AGGREGATES} FROM ({HELPFULNESS_BY_PRICE_TIER})
UNION ALL SELECT 'helpfulness_by_text_length', {_COVERAGE_AGGREGATES} FROM ({HELPFULNESS_BY_TEXT_LENGTH})
UNION ALL SELECT 'helpfulness_by_rating', {_COVERAGE_AGGREGATES} FROM ({HELPFULNESS_BY_RATING})
UNION ALL SELECT 'photo_impact', {_COVERAGE_AGGREGATES} FROM ({PHOTO_IMPACT})
UNION ALL SELECT 'yearly_satisfaction', {_COVERAGE_AGGREGATES} FROM ({YEARLY_SATISFACTION})
UNION ALL SELECT 'temporal_trends', count(*), coalesce(sum(monthly_count), 0)::BIGINT FROM ({TEMPORAL_TRENDS})
UNION ALL SELECT 'train_and_evaluate', 1, count(*) FROM (WITH {CLEAN} FROM clean WHERE text <> '')
"""
