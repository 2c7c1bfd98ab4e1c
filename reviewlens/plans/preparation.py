"""Jobs that clean reviews, derive their features and join them to the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.defaults import PRICE_TIERS
from reviewlens.operators import catalogue, cleaning
from reviewlens.operators.sampling import with_split
from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir, repartition_if_small
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import PRODUCTS, REVIEWS


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with null text or rating, fill null votes with 0, and add the ``is_helpful`` label."""
    reviews = inputs.read_clean_reviews(spark, data_dir, "helpful_vote")
    return reviews.select("review_id", "rating", "text", "helpful_vote", "is_helpful")


def review_calendar(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Derive each clean review's date, year and month in the time zone ``zone``."""
    reviews = cleaning.with_date_columns(
        inputs.read_clean_reviews(spark, data_dir, "timestamp"), zone=zone
    )
    return reviews.select("review_id", "review_date", "review_year", "review_month")


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean review's text length in code points."""
    return cleaning.with_text_length(inputs.read_clean_reviews(spark, data_dir)).select(
        "review_id", "text_length"
    )


def text_length_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean review to one of the six text length bins."""
    return cleaning.with_length_bin(text_length(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whitespace-delimited tokens in each clean review."""
    return cleaning.with_word_count(inputs.read_clean_reviews(spark, data_dir)).select(
        "review_id", "word_count"
    )


def photo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean review by whether it has photos."""
    return cleaning.with_photo_label(
        inputs.read_clean_reviews(spark, data_dir, "images")
    ).select("review_id", "has_images")


def label_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean review to the helpful or the unhelpful cohort."""
    return inputs.read_clean_reviews(spark, data_dir, "helpful_vote").select(
        "review_id", cleaning.cohort_name().alias("cohort")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text and label of each review eligible for training."""
    eligible = cleaning.filter_training_rows(
        inputs.read_clean_reviews(spark, data_dir, "helpful_vote")
    )
    return eligible.select("review_id", "text", col("is_helpful").cast("double"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deterministic 80/20 train/test split shared by all training jobs."""
    return with_split(training_rows(spark, data_dir)).drop("text")


def enriched_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean reviews with all their features as the base table of analyses, replacing an earlier one."""
    enriched = cleaning.enrich_reviews(
        repartition_if_small(REVIEWS.read(spark, data_dir))
    )
    return write_table(
        enriched, resolve_output_dir(spark, output_dir, "enriched_reviews")
    ).select(
        "review_id",
        "parent_asin",
        "rating",
        "helpful_vote",
        "is_helpful",
        "review_date",
        "review_year",
        "review_month",
        "text_length",
        "text_length_bin",
        "word_count",
        "has_images",
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue's free-text prices as numbers, returning null for unparseable values."""
    return catalogue.with_price(PRODUCTS.read(spark, data_dir)).select(
        "parent_asin", "price", "price_numeric"
    )


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join clean reviews to the catalogue, keeping reviews with no matching product."""
    reviews = inputs.read_raw_reviews(spark, data_dir, "parent_asin", "title")
    raw = reviews
    products = catalogue.with_price(PRODUCTS.read(spark, data_dir))
    return catalogue.attach_products(
        cleaning.clean_reviews(raw).select(
            "review_id", "parent_asin", "rating", "title"
        ),
        products.select(
            "parent_asin", "title", "main_category", "store", "price_numeric"
        ),
        key_profile=raw,
    )


def priced_reviews(
    spark: SparkSession, data_dir: str, *, tiers: int = PRICE_TIERS
) -> DataFrame:
    """Join clean reviews to their products' prices and cut them into equally sized price tiers."""
    raw = inputs.read_raw_reviews(spark, data_dir, "parent_asin")
    products = PRODUCTS.read(spark, data_dir)
    reviews = cleaning.clean_reviews(raw).select("review_id", "parent_asin")
    return catalogue.priced_reviews(reviews, products, tiers=tiers, key_profile=raw)
