"""Jobs that read a table as a stream and incrementally update a stored result.

By default a job processes all available files and returns the result; a rerun with the same ``output_dir``
processes only new files. With a trigger ``interval`` such as ``"1 minute"`` it keeps running instead.
``files_per_batch`` limits the size of each micro-batch; if 0, the limit is derived from the cluster size.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir
from reviewlens.sources.tables import (
    PRODUCTS,
    REVIEW_LINES,
    REVIEW_UPDATES,
    REVIEWS,
    SAVED_MODEL,
    SCORE_LOG,
)
from reviewlens.streaming import ingest, reports


def stream_land_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Parse incoming review lines and append the clean, enriched reviews to a table."""
    lines = REVIEW_LINES.stream(spark, data_dir, files_per_batch)
    output_path = resolve_output_dir(spark, output_dir, "live_landing")
    landed = ingest.land_reviews(lines, output_path, interval=interval).final()
    return landed.select(
        "line_id",
        "status",
        "parent_asin",
        "rating",
        "helpful_vote",
        "is_helpful",
        "review_date",
        "text_length_bin",
    )


def stream_review_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Upsert a change stream into the stored review table, handling late and duplicate events."""
    reviews = REVIEWS.read(spark, data_dir)
    updates = REVIEW_UPDATES.stream(spark, data_dir, files_per_batch)
    output_path = resolve_output_dir(spark, output_dir, "live_reviews")
    return inputs.flatten_stored_reviews(
        ingest.upsert_reviews(reviews, updates, output_path, interval=interval).final()
    )


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Score each incoming review once with the saved text model."""
    reviews = inputs.read_review_stream(spark, data_dir, files_per_batch)
    output_path = resolve_output_dir(spark, output_dir, "live_scores")
    model = SAVED_MODEL.read(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return ingest.score_reviews(
        reviews, model, stop_words, output_path, interval=interval
    ).final()


def stream_temporal_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Incrementally update the monthly trend report, including late-arriving reviews."""
    reviews = inputs.read_review_stream(
        spark, data_dir, files_per_batch, "helpful_vote", "timestamp"
    )
    output_path = resolve_output_dir(spark, output_dir, "live_trends")
    return reports.temporal_trends(reviews, output_path, interval=interval).final()


def stream_helpfulness_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Incrementally update the rating, length and photo reports from a single review stream."""
    reviews = inputs.read_review_stream(
        spark, data_dir, files_per_batch, "helpful_vote", "images"
    )
    output_path = resolve_output_dir(spark, output_dir, "live_reports")
    return reports.helpfulness_reports(reviews, output_path, interval=interval).final()


def stream_category_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Join incoming reviews to the catalogue and update helpfulness and price metrics for each category."""
    reviews = inputs.read_review_stream(
        spark, data_dir, files_per_batch, "helpful_vote", "parent_asin"
    )
    products = PRODUCTS.read(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "live_categories")
    return reports.category_report(
        reviews, products, output_path, interval=interval
    ).final()


def stream_rating_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Flag products with low ratings within a sliding four-week window, as an early warning."""
    reviews = inputs.read_review_stream(
        spark, data_dir, files_per_batch, "parent_asin", "timestamp"
    )
    output_path = resolve_output_dir(spark, output_dir, "live_alerts")
    return reports.rating_alerts(reviews, output_path, interval=interval).final()


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    interval: str = ""
) -> DataFrame:
    """Track each model's daily confusion matrix, accuracy and scoring failures from the score stream."""
    scores = SCORE_LOG.stream(spark, data_dir, files_per_batch)
    output_path = resolve_output_dir(spark, output_dir, "live_monitor")
    return reports.model_monitor(scores, output_path, interval=interval).final()
