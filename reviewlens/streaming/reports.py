"""Streaming jobs that incrementally update reports from raw streams, reusing the batch operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    stack,
    try_divide,
    unix_millis,
    weekday,
    when,
)

from reviewlens.functions.dates import date_of_millis
from reviewlens.functions.fields import is_probability, is_star_rating
from reviewlens.operators import products as product_reports
from reviewlens.operators import reports
from reviewlens.operators.catalogue import PRODUCT_KEY
from reviewlens.operators.cleaning import clean_reviews, enrich_reviews, is_clean
from reviewlens.operators.evaluation import (
    CONFUSION_COLUMNS,
    confusion_aggregates,
    with_audit_label,
)
from reviewlens.operators.summary import helpfulness_by, summarize
from reviewlens.runtime import materialize
from reviewlens.sources.files import join_path
from reviewlens.sources.versioned import KeyedTable, Snapshots
from reviewlens.streaming.control import (
    StreamingResult,
    write_streaming_report,
    start,
    state_on_disk,
)


def temporal_trends(
    reviews: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Maintain the monthly trend report. State is one row per month, so a late review also corrects later months."""
    monthly_summary = summarize(
        enrich_reviews(reviews).select(*reports.MONTH_COLUMNS, "is_helpful"),
        *reports.MONTH_COLUMNS,
    )
    return write_streaming_report(
        monthly_summary, reports.temporal_trends, folder, interval
    )


def _roll_up_by_dimension(summary: DataFrame) -> DataFrame:
    null_rating = lit(None).cast("double")
    null_segment = lit(None).cast("string")
    dimensions = stack(
        lit(3),
        *(lit("rating"), col("rating"), null_segment),
        *(lit("length"), null_rating, col("text_length_bin")),
        *(lit("photos"), null_rating, col("has_images")),
    )
    keys = ["dimension", "rating", "segment"]
    return helpfulness_by(
        summary.select(dimensions.alias(*keys), *summary.drop("rating").columns), *keys
    )


def helpfulness_reports(
    reviews: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Maintain helpfulness reports by rating, length and photos, all rolled up from one streaming aggregate."""
    summary = summarize(
        enrich_reviews(reviews), "rating", "text_length_bin", "has_images"
    )
    return write_streaming_report(summary, _roll_up_by_dimension, folder, interval)


def category_report(
    reviews: DataFrame, products: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Maintain review volume, helpful share and mean price per category, using a startup snapshot of the catalogue.

    Each micro-batch is pre-aggregated by product before the join, which a streaming aggregate could not do.
    Snapshot n is snapshot n - 1 plus the totals of batch n, so replaying a batch is idempotent.
    """
    listings = materialize(product_reports.category_listings(products))
    snapshots = Snapshots(reviews.sparkSession, join_path(folder, "totals"))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if not snapshots.has(batch_id):
            previous_totals = snapshots.read(batch_id - 1) if batch_id else None
            snapshots.write(
                batch_id,
                product_reports.category_totals(batch_df, listings, previous_totals),
            )

    labelled = clean_reviews(reviews).select(PRODUCT_KEY, "is_helpful")
    query = start(labelled.writeStream.foreachBatch(update_totals), folder, interval)
    return StreamingResult(
        query, lambda: product_reports.category_report(snapshots.read())
    )


def rating_alerts(
    reviews: DataFrame,
    folder: str,
    *,
    window_weeks: int = 4,
    min_reviews: int = 3,
    rating_threshold: float = 3.0,
    interval: str | None = None,
) -> StreamingResult:
    """Track products with a low mean rating over sliding windows of ``window_weeks`` weeks, starting each Monday (UTC).

    Each micro-batch upserts only the windows it changed. A window's review count never decreases, so it serves
    as the row version. A late review can either raise or clear an alert.
    """
    spark = reviews.sparkSession
    keys = [PRODUCT_KEY, "window_start"]
    day = col("day")
    valid_reviews = reviews.withColumn("day", date_of_millis(col("timestamp"))).filter(
        is_clean()
        & is_star_rating(col("rating"))
        & col(PRODUCT_KEY).isNotNull()
        & day.isNotNull()
    )
    window_starts = array(
        *(date_sub(day, weekday(day) + 7 * week) for week in range(window_weeks))
    )
    window_stats = (
        valid_reviews.select(
            PRODUCT_KEY, "rating", explode(window_starts).alias("window_start")
        )
        .groupBy(*keys)
        .agg(count("*").alias("review_count"), avg("rating").alias("avg_rating"))
        .filter(col("review_count") >= min_reviews)
    )
    table = KeyedTable(spark, join_path(folder, "windows"), keys, ["review_count"])
    writer = window_stats.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
    with state_on_disk(spark):
        query = start(writer, folder, interval)
    return StreamingResult(
        query, lambda: table.read().filter(col("avg_rating") < rating_threshold)
    )


def model_monitor(
    score_log: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Maintain the failed score count, confusion matrix and accuracy per model and UTC day."""
    is_scored = is_probability(col("probability"))
    label = col("is_helpful")
    daily_counts = (
        with_audit_label(score_log)
        .groupBy(
            "model_name", date_of_millis(unix_millis("scored_at")).alias("score_date")
        )
        .agg(
            count_if(~is_scored).alias("failed_count"),
            *confusion_aggregates(
                when(is_scored, col("probability")), label, 1 - label
            ),
        )
    )
    accuracy = try_divide(col("tp") + col("tn"), sum(map(col, CONFUSION_COLUMNS)))
    return write_streaming_report(
        daily_counts,
        lambda counts: counts.withColumn("accuracy", accuracy),
        folder,
        interval,
    )
