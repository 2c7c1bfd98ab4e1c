"""Jobs that ingest and validate raw data and incrementally update the stored tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reviewlens.defaults import SAMPLE_SIZE, SEED
from reviewlens.operators import quality
from reviewlens.operators.sampling import sample_exactly
from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir
from reviewlens.sources.landing import land_json_lines, land_tables
from reviewlens.sources.tables import (
    PRODUCT_LINES,
    PRODUCTS,
    REVIEW_LINES,
    REVIEW_UPDATES,
    REVIEWS,
)
from reviewlens.stores import MonthlyReportStore, ReviewStore, stored_samples


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the available columns of the raw reviews after validating their types."""
    return inputs.with_image_count(REVIEWS.needing().read(spark, data_dir))


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalogue after validating its schema; it may be empty."""
    return PRODUCTS.read(spark, data_dir)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both raw table schemas and count data quality issues that drop, distort or duplicate reviews."""
    return quality.run_quality_checks(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at every stage from raw input to training and test sets."""
    return quality.stage_row_counts(
        inputs.read_raw_reviews(spark, data_dir, "parent_asin"),
        PRODUCTS.read(spark, data_dir),
    )


def land_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Idempotently ingest review JSON lines as typed Parquet, quarantining malformed records."""
    target_dir = resolve_output_dir(spark, output_dir, "landed_reviews")
    landed_df = land_json_lines(
        REVIEW_LINES.read(spark, data_dir),
        REVIEWS.record,
        target_dir,
        overwrite=overwrite,
    )
    return inputs.with_image_count(
        landed_df.select("line_id", "status", *REVIEWS.record.names)
    )


def land_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Idempotently ingest product JSON lines as typed Parquet, quarantining malformed records."""
    target_dir = resolve_output_dir(spark, output_dir, "landed_products")
    landed_df = land_json_lines(
        PRODUCT_LINES.read(spark, data_dir),
        PRODUCTS.record,
        target_dir,
        overwrite=overwrite,
    )
    return landed_df.select("line_id", "status", *PRODUCTS.record.names)


def land_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest raw reviews and products from Parquet or JSON Lines if not already landed, and return row counts."""
    tables = [REVIEWS, PRODUCTS]
    target_dir = resolve_output_dir(spark, output_dir, "raw")
    landed_dfs = land_tables(spark, tables, data_dir, target_dir, overwrite=overwrite)
    count_dfs = (
        df.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in zip(tables, landed_dfs)
    )
    return reduce(DataFrame.union, count_dfs)


def sample_reviews(
    spark: SparkSession, data_dir: str, *, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a seeded sample of exactly ``size`` raw reviews, or all if there are fewer."""
    return inputs.with_image_count(
        sample_exactly(REVIEWS.needing().read(spark, data_dir), size, seed=seed)
    )


def land_review_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sizes: Sequence[int] = (SAMPLE_SIZE, 500),
    seed: int = SEED,
) -> DataFrame:
    """Write a seeded raw review sample for each of ``sizes``, for quick runs. Completed samples are reused."""
    reviews_df = REVIEWS.read(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir, "samples")
    sample_dfs = (
        sample_df.select(
            lit(size).alias("sample_size"),
            "review_id",
            "rating",
            "helpful_vote",
            "timestamp",
        )
        for size, sample_df in stored_samples(
            reviews_df, target_dir, sizes, seed
        ).items()
    )
    return reduce(DataFrame.union, sample_dfs)


def merge_review_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of inserts, updates and deletes into the stored review table, and return the table."""
    store = ReviewStore(spark, resolve_output_dir(spark, output_dir, "review_store"))
    updates_df = REVIEW_UPDATES.read(spark, data_dir)
    store.create(REVIEWS.read(spark, data_dir))
    store.apply(updates_df)
    return inputs.flatten_stored_reviews(store.read())


def refresh_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply review updates to the stored monthly report, and return the change for each month."""
    store = MonthlyReportStore(
        spark, resolve_output_dir(spark, output_dir, "monthly_report")
    )
    updates_df = REVIEW_UPDATES.read(spark, data_dir)
    store.create(REVIEWS.read(spark, data_dir))
    store.apply(updates_df)
    return store.movement()
