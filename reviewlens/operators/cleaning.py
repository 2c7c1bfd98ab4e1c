"""Cleaning and row-level features for raw reviews. All transformations are shuffle-free and support streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, month, when

from reviewlens.defaults import LENGTH_BINS, MIN_HELPFUL_VOTES
from reviewlens.functions.dates import date_of_millis, year_start_millis
from reviewlens.functions.fields import helpful_label, photo_label
from reviewlens.functions.numeric import bucketize
from reviewlens.functions.text import word_count


def is_clean() -> Column:
    """Return whether a review's text and rating are non-null. Empty texts and invalid ratings, even NaN, pass."""
    return col("text").isNotNull() & col("rating").isNotNull()


def has_text() -> Column:
    """Return whether a review's text is non-empty. Whitespace-only texts pass."""
    return col("text") != ""


def is_posted_since(year: int) -> Column:
    """Return whether a review dates from the UTC ``year`` or later. Allows filter pushdown, unlike ``review_year``."""
    return col("timestamp") >= year_start_millis(year)


def with_label(reviews: DataFrame, *, min_votes: int = MIN_HELPFUL_VOTES) -> DataFrame:
    """Fill null vote counts with 0 and add the label ``is_helpful``."""
    votes = col("helpful_vote")
    return reviews.withColumns(
        {
            "helpful_vote": coalesce(votes, lit(0)),
            "is_helpful": helpful_label(votes, min_votes),
        }
    )


def clean_reviews(
    reviews: DataFrame, *, min_votes: int = MIN_HELPFUL_VOTES
) -> DataFrame:
    """Drop reviews with a null text or rating, and label the rest if ``helpful_vote`` exists. Does not deduplicate."""
    cleaned = reviews.filter(is_clean())
    return (
        with_label(cleaned, min_votes=min_votes)
        if "helpful_vote" in reviews.columns
        else cleaned
    )


def with_date_columns(
    reviews: DataFrame, *, timestamp: str = "timestamp", zone: str = "UTC"
) -> DataFrame:
    """Add ``review_date``, ``review_year`` and ``review_month`` from a column of epoch milliseconds."""
    date = date_of_millis(col(timestamp), zone)
    return reviews.withColumns(
        {"review_date": date, "review_year": F.year(date), "review_month": month(date)}
    )


def with_text_length(reviews: DataFrame) -> DataFrame:
    """Add ``text_length`` in code points, including whitespace."""
    return reviews.withColumn("text_length", length("text"))


def with_length_bin(
    reviews: DataFrame, *, bins: Mapping[str, int] = LENGTH_BINS
) -> DataFrame:
    """Add ``text_length_bin`` from ``text_length``; lower bounds are inclusive."""
    return reviews.withColumn("text_length_bin", bucketize(col("text_length"), bins))


def with_word_count(reviews: DataFrame) -> DataFrame:
    """Add ``word_count``."""
    return reviews.withColumn("word_count", word_count(col("text")))


def with_photo_label(reviews: DataFrame) -> DataFrame:
    """Add ``has_images``, which is ``With Photos`` or ``Text Only``."""
    return reviews.withColumn("has_images", photo_label(col("images")))


def with_features(reviews: DataFrame) -> DataFrame:
    """Add length and word count features, plus date and photo features if their source columns exist.

    Spark prunes any that are unused.
    """
    input_columns = reviews.columns
    dated = with_date_columns(reviews) if "timestamp" in input_columns else reviews
    enriched = with_word_count(with_length_bin(with_text_length(dated)))
    return with_photo_label(enriched) if "images" in input_columns else enriched


def enrich_reviews(reviews: DataFrame) -> DataFrame:
    """Clean raw reviews and add all features, producing the base table for every analysis."""
    return with_features(clean_reviews(reviews))


def filter_training_rows(reviews: DataFrame) -> DataFrame:
    """The clean reviews that a text model can learn from: those whose text is not empty."""
    return reviews.filter(has_text())


def cohort_name() -> Column:
    """Map a review's label to ``helpful`` or ``unhelpful``."""
    return when(col("is_helpful") == 1, "helpful").otherwise("unhelpful")
