"""Jobs that analyse the drivers of review helpfulness."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.defaults import REG_PARAM
from reviewlens.models.regression import odds_ratios
from reviewlens.operators import factors
from reviewlens.plans import inputs


def driver_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a helpfulness cube over rating, length, photos and verification for dashboard filters."""
    return factors.helpfulness_cube(
        inputs.read_enriched_reviews(
            spark, data_dir, "helpful_vote", "images", "verified_purchase"
        )
    )


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review feature's correlation with the helpful label and with the vote count."""
    reviews_df = inputs.read_enriched_reviews(
        spark, data_dir, "helpful_vote", "images", "verified_purchase"
    )
    return factors.feature_correlations(reviews_df)


def driver_regression(
    spark: SparkSession, data_dir: str, *, penalty: float = REG_PARAM
) -> DataFrame:
    """Estimate helpfulness odds ratios for length, rating, photos and verification."""
    reviews_df = inputs.read_enriched_reviews(
        spark, data_dir, "helpful_vote", "images", "verified_purchase"
    )
    return odds_ratios(reviews_df, penalty=penalty)


def photo_lift_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift in helpful rate for reviews with photos, controlling for text length."""
    return factors.photo_lift_by_length(
        inputs.read_enriched_reviews(spark, data_dir, "helpful_vote", "images")
    )


def aspect_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare helpfulness for reviews with and without mentions of fit, material, sizing or colour."""
    return factors.aspect_helpfulness(inputs.texts(spark, data_dir, "helpful_vote"))


def early_review_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a product's early reviews receive more votes than its later ones."""
    reviews_df = inputs.read_clean_reviews(
        spark, data_dir, "parent_asin", "timestamp", "helpful_vote"
    )
    return factors.helpfulness_by_position(reviews_df, "parent_asin")


def reviewer_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether helpfulness increases with a reviewer's number of prior reviews."""
    reviews_df = inputs.read_clean_reviews(
        spark, data_dir, "user_id", "timestamp", "helpful_vote"
    )
    return factors.helpfulness_by_position(reviews_df, "user_id")
