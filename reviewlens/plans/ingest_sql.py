"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from reviewlens.plans.inputs_sql import CATALOGUE, IS_VALID_RATING

SCAN_REVIEWS = """
SELECT review_id, rating, title, text, len(images)::INT AS image_count, asin, parent_asin, user_id, timestamp,
    helpful_vote, verified_purchase
FROM reviews
"""

SCAN_PRODUCTS = "SELECT * FROM products"

VALIDATE_INPUTS = f"""
WITH {CATALOGUE},
review_checks AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(text) AS null_text,
        count(*) - count(rating) AS null_rating,
        count(*) - count(timestamp) AS null_timestamp,
        count(*) - count(helpful_vote) AS null_votes,
        count(*) FILTER (helpful_vote < 0) AS negative_votes,
        count(*) FILTER (NOT {IS_VALID_RATING}) AS odd_rating,
        count(*) - count(DISTINCT review_id) AS repeated_review,
        count(*) FILTER ((parent_asin IN (SELECT parent_asin FROM products)) IS NOT TRUE) AS unknown_product
    FROM reviews
),
product_checks AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(parent_asin) AS null_product_key,
        count(parent_asin) - count(DISTINCT parent_asin) AS repeated_product_key,
        count(*) - count(price_numeric) AS no_valid_price
    FROM catalogue
)
SELECT check_name, failed_rows, checked_rows
FROM (FROM review_checks UNION ALL BY NAME FROM product_checks)
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE checked_rows)))
"""

PARSED_REVIEWS = """objects AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM review_lines
),
readable AS MATERIALIZED (
    FROM objects
    WHERE json_type(doc) = 'OBJECT'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['title', 'text', 'asin', 'parent_asin', 'user_id']))
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, ['timestamp', 'helpful_vote']))
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, ['rating']))
        AND list_has_all(['BOOLEAN', 'NULL'], json_type(doc, ['verified_purchase']))
        AND list_has_all(['ARRAY', 'NULL'], json_type(doc, ['images']))
        AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.images[*]'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.images[*].image_url'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.images[*].attachment_type'))
),
parsed AS (
    SELECT line_id, (doc ->> 'rating')::DOUBLE AS rating, doc ->> 'title' AS title, doc ->> 'text' AS text,
        CASE WHEN json_type(doc, 'images') = 'ARRAY' THEN json_array_length(doc, 'images')::INT END AS image_count,
        doc ->> 'asin' AS asin, doc ->> 'parent_asin' AS parent_asin, doc ->> 'user_id' AS user_id,
        (doc ->> 'timestamp')::BIGINT AS timestamp, (doc ->> 'helpful_vote')::BIGINT AS helpful_vote,
        (doc ->> 'verified_purchase')::BOOLEAN AS verified_purchase
    FROM readable
)"""

LAND_REVIEWS = f"""
WITH {PARSED_REVIEWS}
SELECT line_id, CASE WHEN parsed.line_id IS NULL THEN 'rejected' ELSE 'landed' END AS status,
    parsed.* EXCLUDE (line_id)
FROM review_lines LEFT JOIN parsed USING (line_id)
"""

LAND_PRODUCTS = """
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM product_lines
),
readable AS (
    FROM objects
    WHERE json_type(doc) = 'OBJECT' AND list_has_all(
        ['VARCHAR', 'NULL'], json_type(doc, ['parent_asin', 'title', 'price', 'main_category', 'store']))
)
SELECT line_id, CASE WHEN doc IS NULL THEN 'rejected' ELSE 'landed' END AS status,
    doc ->> 'parent_asin' AS parent_asin, doc ->> 'title' AS title, doc ->> 'price' AS price,
    doc ->> 'main_category' AS main_category, doc ->> 'store' AS store
FROM product_lines LEFT JOIN readable USING (line_id)
"""

LAND_PARQUET = """
SELECT 'reviews' AS table_name, count(*) AS row_count FROM reviews
UNION ALL SELECT 'products', count(*) FROM products
"""

_MERGED_REVIEWS = """winners AS (
    FROM review_updates
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT DISTINCT * FROM reviews WHERE review_id NOT IN (SELECT review_id FROM winners)
    UNION ALL BY NAME FROM winners WHERE NOT is_deleted
)"""

MERGE_REVIEW_UPDATES = f"""
WITH {_MERGED_REVIEWS}
SELECT review_id, rating, title, text, len(images)::INT AS image_count, parent_asin, user_id, timestamp,
    helpful_vote, verified_purchase, update_id AS last_update_id
FROM merged
"""

REFRESH_MONTHLY_REPORT = f"""
WITH {_MERGED_REVIEWS},
states AS (
    SELECT DISTINCT *, false AS is_new FROM reviews UNION ALL BY NAME SELECT *, true AS is_new FROM merged
)
SELECT strftime(epoch_ms(timestamp), '%Y-%m') AS year_month,
    count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (NOT is_new AND helpful_vote >= 1) AS old_helpful,
    count(*) FILTER (is_new) AS new_count,
    count(*) FILTER (is_new AND helpful_vote >= 1) AS new_helpful,
    new_helpful / nullif(new_count, 0) AS new_helpful_rate
FROM states WHERE text IS NOT NULL AND rating IS NOT NULL GROUP BY 1
"""
