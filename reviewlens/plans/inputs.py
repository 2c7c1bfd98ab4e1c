"""Input readers and helpers shared across jobs.

A job passes the review columns it uses besides ``review_id``, ``text`` and ``rating`` as ``extra_columns``. Any
other column may be missing from the table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from reviewlens.operators.cleaning import (
    clean_reviews,
    enrich_reviews,
    filter_training_rows,
)
from reviewlens.operators.evaluation import get_labelled_scores
from reviewlens.operators.terms import english_stop_words, with_terms
from reviewlens.runtime import repartition_if_small
from reviewlens.sources import files
from reviewlens.sources.tables import REVIEWS, SCORE_LOG, STOP_WORDS

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("review_id", "rating", "text")


def read_raw_reviews(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read raw reviews, selecting only the required columns and ``extra_columns``."""
    columns = (*_REQUIRED_COLUMNS, *extra_columns)
    return REVIEWS.needing(*columns).read(spark, data_dir).select(*columns)


def read_review_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int, *extra_columns: str
) -> DataFrame:
    """Read raw reviews as a streaming DataFrame."""
    return REVIEWS.needing(*_REQUIRED_COLUMNS, *extra_columns).stream(
        spark, data_dir, files_per_batch
    )


def read_clean_reviews(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read reviews with non-null text and rating, adding the label if ``helpful_vote`` is requested."""
    return clean_reviews(read_raw_reviews(spark, data_dir, *extra_columns))


def read_enriched_reviews(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """The clean reviews with the row-level features of their columns."""
    return enrich_reviews(read_raw_reviews(spark, data_dir, *extra_columns))


def texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """The clean reviews, for work that goes through every text."""
    return clean_reviews(
        repartition_if_small(read_raw_reviews(spark, data_dir, *extra_columns))
    )


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """The clean reviews with their tokens and terms."""
    return with_terms(
        texts(spark, data_dir, *extra_columns), stop_words(spark, data_dir)
    )


def read_training_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read labelled, tokenised reviews with non-empty text."""
    return filter_training_rows(
        read_documents(spark, data_dir, "helpful_vote", *extra_columns)
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stop words from ``data_dir``, falling back to Spark's English list if the table is missing."""
    if files.exists(spark, STOP_WORDS.path(data_dir)):
        return STOP_WORDS.read(spark, data_dir)
    log.warning(
        "There is no %s, so Spark's English stop list is used",
        STOP_WORDS.path(data_dir),
    )
    return english_stop_words(spark)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the successfully scored rows of the score log, with their labels."""
    return get_labelled_scores(SCORE_LOG.read(spark, data_dir))


def with_image_count(reviews: DataFrame) -> DataFrame:
    """Replace the ``images`` array, if present, with ``image_count`` for a flat schema; a null array gives null."""
    if "images" not in reviews.columns:
        return reviews
    return reviews.withColumn("images", array_size("images")).withColumnRenamed(
        "images", "image_count"
    )


def flatten_stored_reviews(stored_reviews: DataFrame) -> DataFrame:
    """Flatten ``ReviewStore`` rows to the output schema of the merge jobs."""
    return with_image_count(stored_reviews).drop("asin")
