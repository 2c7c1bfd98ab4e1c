"""Jobs that build the individual dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.defaults import FIRST_TREND_YEAR, PRICE_TIERS
from reviewlens.operators import reports
from reviewlens.operators.cleaning import clean_reviews, is_posted_since
from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir
from reviewlens.sources.sinks import write_csv_report
from reviewlens.sources.tables import PRODUCTS


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by verified-purchase flag and star rating."""
    return reports.rating_by_verified(
        inputs.read_clean_reviews(spark, data_dir, "verified_purchase")
    )


def rating_by_purchase_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by star rating, labelled Verified or Unverified for charts."""
    return reports.rating_by_purchase_type(
        inputs.read_clean_reviews(spark, data_dir, "verified_purchase")
    )


def helpfulness_by_price_tier(
    spark: SparkSession, data_dir: str, *, tiers: int = PRICE_TIERS
) -> DataFrame:
    """Aggregate helpfulness metrics by product price tier."""
    raw = inputs.read_raw_reviews(spark, data_dir, "parent_asin", "helpful_vote")
    products = PRODUCTS.read(spark, data_dir)
    return reports.helpfulness_by_price_tier(
        clean_reviews(raw), products, tiers=tiers, key_profile=raw
    )


def helpfulness_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness metrics by text length bin."""
    return reports.helpfulness_by_text_length(
        inputs.read_enriched_reviews(spark, data_dir, "helpful_vote")
    )


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness metrics by star rating."""
    return reports.helpfulness_by_rating(
        inputs.read_clean_reviews(spark, data_dir, "helpful_vote")
    )


def photo_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare helpfulness, length and volume of reviews with and without photos."""
    return reports.photo_impact(
        inputs.read_enriched_reviews(spark, data_dir, "images", "helpful_vote")
    )


def yearly_satisfaction(
    spark: SparkSession, data_dir: str, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Track mean rating, volume and helpful rate by year."""
    reviews = inputs.read_enriched_reviews(
        spark, data_dir, "timestamp", "helpful_vote"
    ).filter(is_posted_since(since))
    return reports.yearly_satisfaction(reviews, since=since)


def temporal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly volume and helpful rate, with the previous count and a rolling three-month mean."""
    return reports.temporal_trends(
        inputs.read_enriched_reviews(spark, data_dir, "timestamp", "helpful_vote")
    )


def monthly_running_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly volume, with the previous count and the cumulative mean."""
    return reports.monthly_running_trend(
        inputs.read_enriched_reviews(spark, data_dir, "timestamp")
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly running trend as a single sorted CSV file, overwriting existing output."""
    output_path = resolve_output_dir(spark, output_dir, "reports")
    return write_csv_report(
        monthly_running_trend(spark, data_dir),
        output_path,
        "monthly_running_trend",
        reports.MONTH_COLUMNS,
    )
