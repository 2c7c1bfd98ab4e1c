"""Expressions for parsing and validating the raw fields of reviews, products and score logs."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, lit, regexp_replace, when

from reviewlens.defaults import MIN_HELPFUL_VOTES

WITH_PHOTOS = "With Photos"
TEXT_ONLY = "Text Only"


def helpful_label(votes: Column, min_votes: int = MIN_HELPFUL_VOTES) -> Column:
    """Return 1 if ``votes`` is at least ``min_votes``, otherwise 0. Null votes are treated as zero."""
    return (coalesce(votes, lit(0)) >= min_votes).cast("int")


def is_star_rating(rating: Column) -> Column:
    """Check whether a rating is in [1, 5]. False for NaN."""
    return rating.between(1, 5)


def is_probability(score: Column) -> Column:
    """Check whether a score is in [0, 1]. False for null and NaN."""
    return score.isNotNull() & score.between(0, 1)


def photo_count(images: Column) -> Column:
    """Return the size of the ``images`` array, including null elements, or 0 if the array is null."""
    return coalesce(array_size(images), lit(0))


def photo_label(images: Column) -> Column:
    """Return ``With Photos`` if ``images`` is non-empty, otherwise ``Text Only``."""
    return when(photo_count(images) > 0, WITH_PHOTOS).otherwise(TEXT_ONLY)


def purchase_type(verified: Column) -> Column:
    """Map true to ``Verified``, and false or null to ``Unverified``."""
    return when(verified, "Verified").otherwise("Unverified")


def price_number(price: Column) -> Column:
    """Parse a free-text price as a double, keeping only ASCII digits and ``.``. Return null if parsing fails.

    Parsing is naive and lossy: ``$1,299.00`` becomes 1299, but ``-5`` becomes 5 and ``10 - 20`` becomes 1020.
    """
    return regexp_replace(price, "[^0-9.]", "").try_cast("double")
