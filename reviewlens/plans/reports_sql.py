"""DuckDB SQL reference queries for the ``reports`` jobs."""

from reviewlens.plans.inputs_sql import CLEAN, HELPFULNESS_AGGREGATES, PRICED_PAIRS

RATING_BY_VERIFIED = f"""
WITH {CLEAN}
SELECT verified_purchase, rating, count(*) AS review_count FROM clean GROUP BY ALL
"""

RATING_BY_PURCHASE_TYPE = f"""
WITH {CLEAN}
SELECT purchase_type, rating, count(*) AS review_count
FROM clean GROUP BY verified_purchase, purchase_type, rating
"""

HELPFULNESS_BY_PRICE_TIER = f"""
WITH {PRICED_PAIRS}
SELECT price_quartile, {HELPFULNESS_AGGREGATES}, count(*) AS review_count
FROM (SELECT *, (ntile(4) OVER (ORDER BY price_numeric, review_id))::INT AS price_quartile FROM pairs)
GROUP BY ALL
"""

HELPFULNESS_BY_TEXT_LENGTH = f"""
WITH {CLEAN}
SELECT text_length_bin, {HELPFULNESS_AGGREGATES}, avg(text_length) AS avg_text_length, count(*) AS review_count
FROM clean GROUP BY ALL
"""

HELPFULNESS_BY_RATING = f"""
WITH {CLEAN}
SELECT rating, {HELPFULNESS_AGGREGATES}, count(*) AS review_count FROM clean GROUP BY ALL
"""

PHOTO_IMPACT = f"""
WITH {CLEAN}
SELECT has_images, {HELPFULNESS_AGGREGATES}, avg(text_length) AS avg_text_length, count(*) AS review_count
FROM clean GROUP BY ALL
"""

YEARLY_SATISFACTION = f"""
WITH {CLEAN}
SELECT review_year, avg(rating) AS avg_rating, count(*) AS review_count, avg(is_helpful) AS helpful_rate
FROM clean WHERE review_year >= 2013 GROUP BY ALL
"""

TEMPORAL_TRENDS = f"""
WITH {CLEAN}
SELECT year_month, count(*) AS monthly_count, avg(is_helpful) AS monthly_helpful_rate,
    lag(count(*)) OVER (ORDER BY year_month NULLS FIRST) AS prev_month_count,
    avg(count(*)) OVER (ORDER BY year_month NULLS FIRST ROWS 2 PRECEDING) AS rolling_3mo_avg
FROM clean GROUP BY year_month
"""

MONTHLY_RUNNING_TREND = f"""
WITH {CLEAN},
months AS (
    SELECT review_year, review_month, count(*) AS monthly_count, coalesce(year_month, '') AS year_month
    FROM clean GROUP BY ALL
)
SELECT *, lag(monthly_count) OVER (ORDER BY year_month) AS prev_month_count,
    avg(monthly_count) OVER (ORDER BY year_month) AS running_avg
FROM months
"""

EXPORT_CSV = f"SELECT *, (row_number() OVER (ORDER BY year_month))::INT AS row_no FROM ({MONTHLY_RUNNING_TREND})"
