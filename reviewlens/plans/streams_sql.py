"""DuckDB SQL equivalents of the ``streams`` jobs after all input has been processed.

The monthly trend and upsert jobs produce the same final rows as their batch versions and reuse those queries.
"""

from reviewlens.plans.ingest_sql import PARSED_REVIEWS
from reviewlens.plans.inputs_sql import (
    CATALOGUE,
    CLEAN,
    CONFUSION_AGGREGATES,
    HELPFULNESS_AGGREGATES,
    LENGTH_BIN,
    IS_VALID_RATING,
)
from reviewlens.plans.models_sql import SCORE_WITH_SAVED_MODEL

STREAM_LAND_REVIEWS = f"""
WITH {PARSED_REVIEWS},
kept AS (
    SELECT line_id, parent_asin, rating, coalesce(helpful_vote, 0) AS helpful_vote,
        (coalesce(helpful_vote, 0) >= 1)::INT AS is_helpful, epoch_ms(timestamp)::DATE AS review_date,
        {LENGTH_BIN} AS text_length_bin
    FROM parsed WHERE text IS NOT NULL AND rating IS NOT NULL
)
SELECT line_id,
    CASE WHEN kept.line_id IS NOT NULL THEN 'clean'
        WHEN line_id IN (SELECT line_id FROM parsed) THEN 'dropped' ELSE 'rejected' END AS status,
    kept.* EXCLUDE (line_id)
FROM review_lines LEFT JOIN kept USING (line_id)
"""

STREAM_SCORE_REVIEWS = f"SELECT DISTINCT review_id, probability, prediction FROM ({SCORE_WITH_SAVED_MODEL})"

STREAM_HELPFULNESS_REPORTS = f"""
WITH {CLEAN}
SELECT CASE WHEN grouping(rating) = 0 THEN 'rating' WHEN grouping(has_images) = 0 THEN 'photos' ELSE 'length' END
        AS dimension,
    rating, coalesce(text_length_bin, has_images) AS segment, {HELPFULNESS_AGGREGATES}, count(*) AS review_count
FROM clean GROUP BY GROUPING SETS (rating, text_length_bin, has_images)
"""

STREAM_CATEGORY_REPORT = f"""
WITH {CLEAN}, {CATALOGUE}
SELECT main_category, count(*) AS review_count, avg(is_helpful) AS helpful_rate,
    count(price_numeric) AS priced_count, avg(price_numeric) AS avg_price
FROM clean LEFT JOIN catalogue USING (parent_asin) GROUP BY main_category
"""

STREAM_RATING_ALERTS = f"""
WITH {CLEAN},
windowed AS (
    SELECT *, date_trunc('week', review_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM clean WHERE {IS_VALID_RATING} AND parent_asin IS NOT NULL AND timestamp IS NOT NULL
)
SELECT parent_asin, window_start, count(*) AS review_count, avg(rating) AS avg_rating
FROM windowed GROUP BY ALL HAVING count(*) >= 3 AND avg(rating) < 3
"""

STREAM_MODEL_MONITOR = f"""
WITH attempts AS (
    SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
        CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability) THEN probability END AS probability,
        (coalesce(audit_votes, 0) >= 1)::INT AS label
    FROM score_log
)
SELECT model_name, score_date, count(*) - count(probability) AS failed_count, {CONFUSION_AGGREGATES},
    (tp + tn) / nullif(count(probability), 0) AS accuracy
FROM attempts GROUP BY model_name, score_date
"""
