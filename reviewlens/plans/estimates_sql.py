"""DuckDB reference query for the only ``estimates`` job that uses neither sampling nor sketches."""

from reviewlens.plans.inputs_sql import PRICED_PAIRS

APPROX_PRICE_TIERS = f"""
WITH {PRICED_PAIRS},
cuts AS (
    SELECT unnest([1, 2, 3, 4]) AS price_tier,
        unnest(quantile_disc(price_numeric, [0.25, 0.5, 0.75, 1])) AS upper_price, count(*) AS total_count
    FROM pairs HAVING count(*) > 0
),
bounds AS (SELECT *, lag(upper_price, 1, -1) OVER (ORDER BY price_tier) AS lower_price FROM cuts)
SELECT price_tier, upper_price, count(review_id) AS review_count, avg(is_helpful) AS helpful_rate, total_count
FROM bounds LEFT JOIN pairs ON price_numeric > lower_price AND price_numeric <= upper_price GROUP BY ALL
"""
