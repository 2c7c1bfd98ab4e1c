"""DuckDB reference queries for the ``factors`` jobs."""

from reviewlens.plans.inputs_sql import CLEAN, HELPFULNESS_AGGREGATES, IS_VALID_RATING

HELPFULNESS_SUBTOTALS = f"""
WITH {CLEAN}
SELECT rating, text_length_bin, has_images, purchase_type, {HELPFULNESS_AGGREGATES}, count(*) AS review_count
FROM clean GROUP BY CUBE (rating, text_length_bin, has_images, purchase_type) HAVING count(*) > 0
"""

FEATURE_CORRELATIONS = f"""
WITH {CLEAN},
names AS (SELECT unnest(['text_length', 'word_count', 'rating', 'image_count', 'verified']) AS feature),
observations AS (
    FROM (
        SELECT is_helpful, helpful_vote, text_length, word_count, rating,
            coalesce(len(images), 0) AS image_count, (verified_purchase IS TRUE)::INT AS verified
        FROM clean WHERE {IS_VALID_RATING}
    ) UNPIVOT (value FOR feature IN (text_length, word_count, rating, image_count, verified))
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY feature ORDER BY helpful_vote)
            + (count(*) OVER (PARTITION BY feature, helpful_vote) - 1) / 2 AS vote_rank
    FROM observations
)
SELECT feature, nullif(corr(value, is_helpful), 'NaN') AS label_correlation,
    nullif(corr(value_rank, vote_rank), 'NaN') AS vote_rank_correlation
FROM names LEFT JOIN ranked USING (feature) GROUP BY feature
"""

PHOTO_LIFT_BY_LENGTH = f"""
WITH {CLEAN}
SELECT text_length_bin,
    count(*) FILTER (has_images = 'With Photos') AS photo_count,
    avg(is_helpful) FILTER (has_images = 'With Photos') AS photo_rate,
    count(*) FILTER (has_images = 'Text Only') AS plain_count,
    avg(is_helpful) FILTER (has_images = 'Text Only') AS plain_rate,
    photo_rate - plain_rate AS rate_gap,
    sqrt(photo_rate * (1 - photo_rate) / photo_count + plain_rate * (1 - plain_rate) / plain_count) AS std_error
FROM clean GROUP BY text_length_bin
"""

ASPECT_HELPFULNESS = f"""
WITH {CLEAN},
worded AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z]+')] AS words FROM clean
),
flagged AS (
    SELECT is_helpful, helpful_vote, rating,
        list_has_any(words, ['fit', 'fits']) AS fit,
        list_has_any(words, ['material', 'fabric']) AS material,
        list_has_any(words, ['size', 'sizing']) AS sizing,
        list_has_any(words, ['color', 'colour']) AS color
    FROM worded
)
SELECT aspect, mentioned, {HELPFULNESS_AGGREGATES}, avg(rating) AS avg_rating, count(*) AS review_count
FROM flagged UNPIVOT (mentioned FOR aspect IN (fit, material, sizing, color)) GROUP BY ALL
"""

_BY_POSITION_TEMPLATE = f"""
WITH {CLEAN},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {{owner}} ORDER BY timestamp, review_id) AS place
    FROM (SELECT DISTINCT * FROM clean WHERE {{owner}} IS NOT NULL AND timestamp IS NOT NULL)
)
SELECT CASE WHEN place = 1 THEN '1' WHEN place <= 5 THEN '2-5' WHEN place <= 20 THEN '6-20'
        WHEN place <= 100 THEN '21-100' WHEN place <= 1000 THEN '101-1000' ELSE '1001+' END AS position_band,
    {HELPFULNESS_AGGREGATES}, count(*) AS review_count
FROM numbered GROUP BY ALL
"""

EARLY_REVIEW_ADVANTAGE = _BY_POSITION_TEMPLATE.format(owner="parent_asin")

REVIEWER_EXPERIENCE = _BY_POSITION_TEMPLATE.format(owner="user_id")
