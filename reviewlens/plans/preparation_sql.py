"""DuckDB SQL reference queries for the ``preparation`` jobs."""

from reviewlens.plans.inputs_sql import CATALOGUE, CLEAN, PRICED_PAIRS

CLEAN_REVIEWS = (
    f"WITH {CLEAN} SELECT review_id, rating, text, helpful_vote, is_helpful FROM clean"
)

REVIEW_CALENDAR = (
    f"WITH {CLEAN} SELECT review_id, review_date, review_year, review_month FROM clean"
)

TEXT_LENGTH = f"WITH {CLEAN} SELECT review_id, text_length FROM clean"

TEXT_LENGTH_BIN = (
    f"WITH {CLEAN} SELECT review_id, text_length, text_length_bin FROM clean"
)

WORD_COUNT = f"WITH {CLEAN} SELECT review_id, word_count FROM clean"

PHOTO_FLAG = f"WITH {CLEAN} SELECT review_id, has_images FROM clean"

LABEL_COHORTS = f"""
WITH {CLEAN}
SELECT review_id, CASE WHEN helpful_vote >= 1 THEN 'helpful' ELSE 'unhelpful' END AS cohort FROM clean
"""

TRAINING_ROWS = f"""
WITH {CLEAN}
SELECT review_id, text, is_helpful::DOUBLE AS is_helpful FROM clean WHERE text <> ''
"""

ENRICHED_REVIEWS = f"""
WITH {CLEAN}
SELECT review_id, parent_asin, rating, helpful_vote, is_helpful, review_date, review_year, review_month,
    text_length, text_length_bin, word_count, has_images
FROM clean
"""

PARSE_PRICE = (
    f"WITH {CATALOGUE} SELECT parent_asin, price, price_numeric FROM catalogue"
)

ATTACH_PRODUCTS = f"""
WITH {CLEAN}, {CATALOGUE}
SELECT review_id, parent_asin, rating, clean.title, catalogue.title AS product_title, main_category, store,
    price_numeric
FROM clean LEFT JOIN catalogue USING (parent_asin)
"""

PRICED_REVIEWS = f"""
WITH {PRICED_PAIRS}
SELECT review_id, parent_asin, price_numeric,
    (ntile(4) OVER (ORDER BY price_numeric, review_id))::INT AS price_quartile
FROM pairs
"""
