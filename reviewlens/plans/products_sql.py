"""DuckDB SQL reference queries for the ``products`` jobs."""

from reviewlens.plans.inputs_sql import CATALOGUE, CLEAN, PRICED_PAIRS, IS_VALID_RATING

_IS_PRICED = (
    "parent_asin IN (SELECT parent_asin FROM catalogue WHERE price_numeric IS NOT NULL)"
)

KPI_SCORECARD = f"""
WITH {CLEAN}, {CATALOGUE}
SELECT count(*) AS review_count, count(DISTINCT parent_asin) AS product_count,
    coalesce(sum(helpful_vote), 0)::BIGINT AS total_votes, avg(rating) AS avg_rating,
    avg(is_helpful) AS helpful_rate, avg((verified_purchase IS TRUE)::INT) AS verified_share,
    avg((has_images = 'With Photos')::INT) AS photo_share, avg((({_IS_PRICED}) IS TRUE)::INT) AS priced_share
FROM clean
"""

PRODUCT_SCORECARD = f"""
WITH {CLEAN}, {CATALOGUE}
SELECT parent_asin, count(*) AS review_count, avg(rating) AS avg_rating,
    avg((rating = 1)::INT) AS one_star_share, avg(is_helpful) AS helpful_rate,
    min(review_date) AS first_date, max(review_date) AS last_date,
    (SELECT min(price_numeric) FROM catalogue WHERE catalogue.parent_asin = clean.parent_asin) AS price_numeric
FROM clean WHERE parent_asin IS NOT NULL GROUP BY parent_asin
"""

PRICE_COVERAGE = f"""
WITH {CLEAN}, {CATALOGUE},
covered AS (
    SELECT *, CASE WHEN {_IS_PRICED} THEN 'priced'
        WHEN parent_asin IN (SELECT parent_asin FROM catalogue) THEN 'no_price'
        ELSE 'no_product' END AS price_status
    FROM clean
)
SELECT review_year, price_status, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY review_year) AS year_share, avg(is_helpful) AS helpful_rate
FROM covered GROUP BY review_year, price_status
"""

CATEGORY_PRICE_TIERS = f"""
WITH {PRICED_PAIRS},
tiered AS (
    SELECT *, ntile(4) OVER (PARTITION BY main_category ORDER BY price_numeric, review_id) AS tier FROM pairs
)
SELECT main_category, tier::INT AS price_quartile, min(price_numeric) AS min_price,
    max(price_numeric) AS max_price, count(*) AS review_count, avg(is_helpful) AS helpful_rate
FROM tiered GROUP BY ALL
"""

STORE_MONTHLY_TREND = f"""
WITH {CLEAN}
SELECT store, year_month, count(*) AS monthly_count, avg(rating) AS avg_rating,
    lag(count(*)) OVER (PARTITION BY store ORDER BY year_month) AS prev_month_count,
    avg(count(*)) OVER (PARTITION BY store ORDER BY year_month ROWS 2 PRECEDING) AS rolling_3mo_avg
FROM clean JOIN (SELECT DISTINCT parent_asin, store FROM products WHERE store IS NOT NULL) USING (parent_asin)
WHERE timestamp IS NOT NULL GROUP BY store, year_month
"""

PRODUCT_RATING_DRIFT = f"""
WITH {CLEAN},
yearly AS (
    SELECT parent_asin, review_year, count(*) AS review_count, avg(rating) AS avg_rating
    FROM clean WHERE {IS_VALID_RATING} AND parent_asin IS NOT NULL AND review_year >= 2013 GROUP BY ALL
)
SELECT this.*, coalesce(prev.review_count, 0) AS prev_count, prev.avg_rating AS prev_avg_rating,
    (this.review_count >= 10 AND prev.review_count >= 10
        AND round(prev.avg_rating - this.avg_rating, 6) >= 0.5) IS TRUE AS is_alert
FROM yearly AS this
LEFT JOIN yearly AS prev ON prev.parent_asin = this.parent_asin AND prev.review_year = this.review_year - 1
"""

SATISFACTION_CHANGE_BREAKDOWN = f"""
WITH {CLEAN},
rated AS (FROM clean WHERE {IS_VALID_RATING} AND review_year >= 2013),
years AS (SELECT review_year, avg(rating) AS stars FROM rated GROUP BY ALL),
yearly AS (SELECT parent_asin, review_year, count(*) AS n, avg(rating) AS stars FROM rated GROUP BY ALL),
continuing AS (
    SELECT this.review_year, count(*) AS products, sum(prev.n * prev.stars) / sum(prev.n) AS prev_continuing_avg,
        sum(prev.n * this.stars) / sum(prev.n) AS same_mix_avg, sum(this.n * this.stars) / sum(this.n) AS continuing_avg
    FROM yearly AS this
    JOIN yearly AS prev ON prev.parent_asin = this.parent_asin AND prev.review_year = this.review_year - 1
    GROUP BY ALL
)
SELECT this.review_year, coalesce(products, 0) AS continuing_products, prev.stars AS prev_avg_rating,
    prev_continuing_avg, same_mix_avg, continuing_avg, this.stars AS avg_rating
FROM years AS this JOIN years AS prev ON prev.review_year = this.review_year - 1
LEFT JOIN continuing ON continuing.review_year = this.review_year
"""

TOP_CRITICAL_REVIEWS = f"""
WITH {CLEAN}
SELECT parent_asin,
    (row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC, text_length DESC, review_id))::INT
        AS rank,
    review_id, helpful_vote, text_length, text
FROM (SELECT DISTINCT * FROM clean WHERE rating = 1 AND helpful_vote >= 1 AND parent_asin IS NOT NULL)
QUALIFY rank <= 3
"""
