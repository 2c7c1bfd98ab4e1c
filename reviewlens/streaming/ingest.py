"""Streaming jobs that ingest, upsert and score reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reviewlens.models.scoring import (
    MAX_INLINE_FEATURES,
    load_classifier,
    score_by_join,
)
from reviewlens.operators.cleaning import is_clean, with_features, with_label
from reviewlens.operators.terms import with_terms
from reviewlens.sources.files import join_path, make_dirs
from reviewlens.sources.json_lines import parse_json_lines
from reviewlens.sources.tables import REVIEWS
from reviewlens.stores import ReviewStore
from reviewlens.streaming.control import (
    StreamingResult,
    append_to_table,
    start,
    state_on_disk,
)

_SCORE_SCHEMA = "review_id long, probability double, prediction int"


def land_reviews(
    lines: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Parse review lines and append them to a table partitioned by ``status``.

    ``clean`` holds the enriched reviews. ``rejected`` holds malformed lines and ``dropped`` holds lines missing
    a text or a rating, both verbatim. A single sink commits all three partitions atomically.
    """
    status = (
        when(~col("is_readable"), "rejected")
        .when(is_clean(), "clean")
        .otherwise("dropped")
    )
    parsed = (
        parse_json_lines(lines, REVIEWS.record)
        .withColumn("status", status)
        .drop("is_readable")
    )
    enriched = with_features(with_label(parsed))
    is_valid = col("status") == "clean"
    masked_columns = {
        name: when(is_valid, col(name))
        for name in enriched.columns
        if name not in (*lines.columns, "status")
    }
    output_df = enriched.withColumns(
        {**masked_columns, "line": when(~is_valid, col("line"))}
    )
    return append_to_table(output_df, folder, interval, "status")


def upsert_reviews(
    reviews: DataFrame, updates: DataFrame, folder: str, *, interval: str | None = None
) -> StreamingResult:
    """Initialise a ``ReviewStore`` from the static DataFrame ``reviews`` and upsert the ``updates`` stream into it."""
    store = ReviewStore(reviews.sparkSession, join_path(folder, "table"))
    store.create(reviews)
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _batch_id: store.apply(batch_df)
    )
    return StreamingResult(start(writer, folder, interval), store.read)


def score_reviews(
    reviews: DataFrame,
    model: DataFrame,
    stop_words: DataFrame,
    folder: str,
    *,
    interval: str | None = None,
    max_inline: int = MAX_INLINE_FEATURES,
) -> StreamingResult:
    """Append exactly one score per clean review in a raw stream, even if the review is late or duplicated.

    An upstream query scores each micro-batch, deduplicates it before the shuffle and appends it to ``<folder>/arrivals``.
    A downstream query appends the first score per ID to the table, which also drops duplicates from upstream replays.
    State therefore holds only IDs and scores, so the model and stop words can change between runs and be any size.
    """
    spark = reviews.sparkSession
    staging_dir = join_path(folder, "arrivals")
    classifier = load_classifier(model, max_inline=max_inline)
    scores_path = join_path(staging_dir, "scores")

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        tokenized = with_terms(batch_df, stop_words)
        scored = (
            classifier.score(tokenized)
            if classifier
            else score_by_join(tokenized, model)
        )
        deduplicate_scores(scored).write.mode("append").parquet(scores_path)

    make_dirs(spark, scores_path)
    texts = reviews.filter(is_clean()).select("review_id", "text")
    scoring_query = start(
        texts.writeStream.foreachBatch(score_batch), staging_dir, interval
    )
    try:
        if not interval:
            scoring_query.awaitTermination()
        unique_scores = (
            spark.readStream.schema(_SCORE_SCHEMA)
            .parquet(scores_path)
            .dropDuplicates(["review_id"])
        )
        with state_on_disk(spark):
            return replace(
                append_to_table(unique_scores, folder, interval), feeder=scoring_query
            )
    except BaseException:
        scoring_query.stop()
        raise


def deduplicate_scores(scored: DataFrame) -> DataFrame:
    """Return one row per review in a batch. Duplicates have equal scores and are combined map-side before the shuffle."""
    return scored.groupBy("review_id").agg(
        *(F.max(name).alias(name) for name in ("probability", "prediction"))
    )
