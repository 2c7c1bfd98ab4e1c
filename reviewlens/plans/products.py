"""Jobs that report on products, stores and categories."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.defaults import FIRST_TREND_YEAR, PRICE_TIERS
from reviewlens.operators import products
from reviewlens.operators.cleaning import clean_reviews, is_posted_since
from reviewlens.plans import inputs
from reviewlens.sources.tables import PRODUCTS


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's top-level KPIs."""
    reviews = inputs.read_clean_reviews(
        spark, data_dir, "parent_asin", "helpful_vote", "verified_purchase", "images"
    )
    return products.kpi_scorecard(reviews, PRODUCTS.read(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, satisfaction, helpfulness and price for every reviewed product."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "parent_asin", "timestamp", "helpful_vote"
    )
    return products.product_scorecard(reviews, PRODUCTS.read(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review volume and helpful rate by year and price status (priced, no price or no matching product)."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "parent_asin", "timestamp", "helpful_vote"
    )
    return products.price_coverage(reviews, PRODUCTS.read(spark, data_dir))


def category_price_tiers(
    spark: SparkSession, data_dir: str, *, tiers: int = PRICE_TIERS
) -> DataFrame:
    """Compute price tiers within each category to control for price differences between categories."""
    raw = inputs.read_raw_reviews(spark, data_dir, "parent_asin", "helpful_vote")
    catalogue = PRODUCTS.read(spark, data_dir)
    return products.category_price_tiers(
        clean_reviews(raw), catalogue, tiers=tiers, key_profile=raw
    )


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every store's monthly review volume and mean rating."""
    reviews = inputs.read_enriched_reviews(spark, data_dir, "parent_asin", "timestamp")
    return products.store_monthly_trend(reviews, PRODUCTS.read(spark, data_dir))


def product_rating_drift(
    spark: SparkSession, data_dir: str, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Flag products whose mean rating has dropped year over year."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "parent_asin", "timestamp"
    ).filter(is_posted_since(since))
    return products.product_rating_drift(reviews, since=since)


def satisfaction_change_breakdown(
    spark: SparkSession, data_dir: str, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Decompose the year-over-year change in mean rating into within-product and product-mix effects."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "parent_asin", "timestamp"
    ).filter(is_posted_since(since))
    return products.satisfaction_change_breakdown(reviews, since=since)


def top_critical_reviews(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return each product's most helpful one-star reviews."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "parent_asin", "helpful_vote"
    )
    return products.top_critical_reviews(reviews, limit=limit)
