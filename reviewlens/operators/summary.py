"""Additive review aggregates, and the rates and means derived from them.

Reports are built on these totals. Because totals can be re-aggregated, a report accepts either enriched reviews
or any finer-grained summary, so a single batch scan or stream can feed many reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

# Maps each mean to its (total column, source review column).
_MEASURES = {
    "helpful_rate": ("helpful_total", "is_helpful"),
    "avg_helpful_votes": ("vote_total", "helpful_vote"),
    "avg_text_length": ("length_total", "text_length"),
    "avg_rating": ("rating_total", "rating"),
}

HELPFULNESS_METRICS = ("helpful_rate", "avg_helpful_votes")

# Dimensions for all dashboard reports except the price tier report.
DASHBOARD_DIMENSIONS = (
    "verified_purchase",
    "rating",
    "review_year",
    "review_month",
    "text_length_bin",
    "has_images",
)


def totals(reviews_df: DataFrame, *, copies: str | None = None) -> list[Column]:
    """Return aggregate expressions for ``review_count`` and each total whose source column is in ``reviews_df``.

    Input with a ``review_count`` column is treated as pre-aggregated. Otherwise, each row counts as one review,
    or is weighted by the column ``copies`` if given.
    """
    input_cols = set(reviews_df.columns)
    if "review_count" in input_cols:
        total_cols = [
            "review_count",
            *(
                total_col
                for total_col, _ in _MEASURES.values()
                if total_col in input_cols
            ),
        ]
        return [F.sum(name).alias(name) for name in total_cols]
    weight = col(copies) if copies else lit(1)
    weighted_sums = [
        F.sum(col(source_col).cast("double") * weight).alias(total_col)
        for total_col, source_col in _MEASURES.values()
        if source_col in input_cols
    ]
    return [F.sum(weight).alias("review_count"), *weighted_sums]


def summarize(
    reviews_df: DataFrame, *dimensions: Column | str, copies: str | None = None
) -> DataFrame:
    """Aggregate the totals by ``dimensions``, keeping groups with null values."""
    return reviews_df.groupBy(*dimensions).agg(*totals(reviews_df, copies=copies))


def mean(name: str) -> Column:
    """Return an expression that computes the mean ``name`` from a summary's totals.

    ``name`` is one of ``helpful_rate``, ``avg_helpful_votes``, ``avg_text_length`` or ``avg_rating``.
    """
    return try_divide(_MEASURES[name][0], "review_count").alias(name)


def helpfulness_by(
    reviews_df: DataFrame, *dimensions: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the helpful rate, mean votes, any ``extra`` means and the review count by ``dimensions``."""
    means = map(mean, (*HELPFULNESS_METRICS, *extra))
    return summarize(reviews_df, *dimensions).select(
        *dimensions, *means, "review_count"
    )
