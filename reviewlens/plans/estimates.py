"""Approximate jobs that reduce compute cost in exchange for a documented error."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.defaults import PRICE_TIERS, SAMPLE_SIZE
from reviewlens.operators import estimates
from reviewlens.plans import inputs
from reviewlens.sources.tables import PRODUCTS


def sampled_helpfulness_report(
    spark: SparkSession, data_dir: str, *, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate helpfulness by text length from the review sample, with standard errors."""
    return estimates.sampled_helpfulness_report(
        inputs.read_raw_reviews(spark, data_dir, "helpful_vote"), size=size
    )


def approx_price_tiers(
    spark: SparkSession, data_dir: str, *, tiers: int = PRICE_TIERS
) -> DataFrame:
    """Report helpfulness by approximate price quantile, keeping equal prices in the same tier."""
    reviews_df = inputs.read_clean_reviews(
        spark, data_dir, "parent_asin", "helpful_vote"
    )
    return estimates.approx_price_tiers(
        reviews_df, PRODUCTS.read(spark, data_dir), tiers=tiers
    )


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of text length for helpful and unhelpful reviews by rating."""
    return estimates.approx_length_percentiles(
        inputs.read_enriched_reviews(spark, data_dir, "helpful_vote")
    )


def approx_review_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts alongside review volume by month, by year and overall."""
    return estimates.approx_review_reach(
        inputs.read_enriched_reviews(
            spark, data_dir, "timestamp", "user_id", "parent_asin"
        )
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0002
) -> DataFrame:
    """Find frequent review terms in fixed memory, for when term cardinality is too high for exact counts."""
    return estimates.approx_frequent_terms(
        inputs.read_documents(spark, data_dir), min_share=min_share
    )


def approx_curve_areas(
    spark: SparkSession, data_dir: str, *, levels: int = 1000
) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from a limited number of score bins."""
    return estimates.approx_curve_areas(
        inputs.read_scores(spark, data_dir), ["model_name"], levels=levels
    )
