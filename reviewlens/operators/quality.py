"""Data quality checks on the raw tables, and row counts that track dropped or duplicated rows before modelling.

Both tables are aggregated to counts per product key before they are joined.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from reviewlens.functions.fields import is_star_rating
from reviewlens.functions.numeric import total
from reviewlens.operators.catalogue import PRODUCT_KEY, with_price
from reviewlens.operators.cleaning import has_text, is_clean
from reviewlens.operators.sampling import assign_split


def _count_reviews_per_product(
    reviews: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return reviews.groupBy(PRODUCT_KEY).agg(
        count("*").alias("reviews"), *conditional_counts
    )


def _count_listings_per_product(products: DataFrame) -> DataFrame:
    counts = [
        count("*").alias("listings"),
        count("price_numeric").alias("priced_listings"),
    ]
    return with_price(products).groupBy(PRODUCT_KEY).agg(*counts)


def _build_check_results(
    counts: DataFrame, row_count_col: str, failure_counts: Mapping[str, Column]
) -> DataFrame:
    failure_totals = (total(expr).alias(name) for name, expr in failure_counts.items())
    overall = counts.agg(total(row_count_col).alias("checked_rows"), *failure_totals)
    return overall.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failed_rows"
    )


def run_quality_checks(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(check_name, failed_rows, checked_rows)`` for each issue that drops, distorts or duplicates reviews."""
    failure_conditions = {
        "null_text": col("text").isNull(),
        "null_rating": col("rating").isNull(),
        "null_timestamp": col("timestamp").isNull(),
        "null_votes": col("helpful_vote").isNull(),
        "negative_votes": col("helpful_vote") < 0,
        "odd_rating": ~is_star_rating(col("rating")),
    }
    listings_per_product = _count_listings_per_product(products)
    listing_count = col("listings")
    has_key = col(PRODUCT_KEY).isNotNull()
    review_failures = {
        **{name: col(name) for name in failure_conditions},
        "unknown_product": when(listing_count.isNull(), col("reviews")),
    }
    product_failures = {
        "null_product_key": when(~has_key, listing_count),
        "repeated_product_key": when(has_key, listing_count - 1),
        "no_valid_price": listing_count - col("priced_listings"),
    }
    joined = _count_reviews_per_product(reviews, failure_conditions).join(
        listings_per_product, PRODUCT_KEY, "left"
    )
    check_results = [
        _build_check_results(joined, "reviews", review_failures),
        _build_check_results(
            reviews.groupBy("review_id").count(),
            "count",
            {"repeated_review": col("count") - 1},
        ),
        _build_check_results(listings_per_product, "listings", product_failures),
    ]
    return reduce(DataFrame.unionByName, check_results).select(
        "check_name", "failed_rows", "checked_rows"
    )


def stage_row_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with the row count of each pipeline stage, from the raw tables to the train/test split.

    Each table is scanned once. Join sizes are computed by multiplying counts, without materializing the joined rows.
    """
    is_eligible = is_clean() & has_text()
    stage_filters = {
        "cleaned": is_clean(),
        "eligible": is_eligible,
        "train_rows": is_eligible & (assign_split() == "train"),
    }
    per_product = _count_reviews_per_product(reviews, stage_filters).join(
        _count_listings_per_product(products), PRODUCT_KEY, "full"
    )
    cleaned_count = col("cleaned")
    return per_product.agg(
        total("reviews").alias("raw_reviews"),
        total("listings").alias("raw_products"),
        total(cleaned_count).alias("cleaned"),
        total(cleaned_count * coalesce("listings", lit(1))).alias("joined"),
        total(cleaned_count * col("priced_listings")).alias("priced"),
        total("eligible").alias("eligible"),
        total("train_rows").alias("train_rows"),
        total(col("eligible") - col("train_rows")).alias("test_rows"),
    )
