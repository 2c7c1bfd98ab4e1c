"""Dashboard reports. Each accepts enriched reviews or a summary containing the report's dimensions.

Monthly windows run on one row per month and use row-based frames, not calendar ranges: months without reviews
are skipped, and undated reviews are grouped into a null month that sorts first.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, lag, lit

from reviewlens.defaults import FIRST_TREND_YEAR
from reviewlens.functions.dates import month_label
from reviewlens.functions.fields import purchase_type
from reviewlens.operators.catalogue import PRODUCT_KEY, price_tiers
from reviewlens.operators.summary import helpfulness_by, mean, summarize

MONTH_COLUMNS = ("review_year", "review_month")


def year_month() -> Column:
    """Format the review year and month as ``YYYY-MM``."""
    return month_label(*map(col, MONTH_COLUMNS)).alias("year_month")


def volume_trend(month_window: WindowSpec) -> list[Column]:
    """Return columns for the previous row's review count and a trailing average over up to three rows."""
    return [
        lag("review_count").over(month_window).alias("prev_month_count"),
        avg("review_count")
        .over(month_window.rowsBetween(-2, Window.currentRow))
        .alias("rolling_3mo_avg"),
    ]


def rating_by_verified(reviews: DataFrame) -> DataFrame:
    """Count reviews by verified-purchase flag and rating."""
    keys = ["verified_purchase", "rating"]
    return summarize(reviews, *keys).select(*keys, "review_count").orderBy(*keys)


def rating_by_purchase_type(reviews: DataFrame) -> DataFrame:
    """Return ``rating_by_verified`` with chart labels. False and null flags remain separate ``Unverified`` rows."""
    label = purchase_type(col("verified_purchase")).alias("purchase_type")
    return (
        rating_by_verified(reviews)
        .select(label, "rating", "review_count")
        .orderBy("purchase_type", "rating")
    )


def helpfulness_by_price_tier(
    reviews: DataFrame, products: DataFrame, **options
) -> DataFrame:
    """Compute helpfulness by equal-sized price tier, using ``price_tiers`` options. Does not accept a summary."""
    projected = reviews.select("review_id", PRODUCT_KEY, "is_helpful", "helpful_vote")
    summary = summarize(
        price_tiers(projected, products, **options), "price_quartile", copies="listings"
    )
    return helpfulness_by(summary, "price_quartile").orderBy("price_quartile")


def helpfulness_by_text_length(reviews: DataFrame) -> DataFrame:
    """Compute helpfulness and mean text length by length bin, shortest first."""
    return helpfulness_by(
        reviews, "text_length_bin", extra=("avg_text_length",)
    ).orderBy("avg_text_length")


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Compute helpfulness by star rating."""
    return helpfulness_by(reviews, "rating").orderBy("rating")


def photo_impact(reviews: DataFrame) -> DataFrame:
    """Compute helpfulness and mean text length for reviews with and without photos."""
    return helpfulness_by(reviews, "has_images", extra=("avg_text_length",)).orderBy(
        "has_images"
    )


def yearly_satisfaction(
    reviews: DataFrame, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Compute mean rating, volume and helpful rate for each year from ``since`` onwards."""
    yearly = summarize(reviews.filter(col("review_year") >= since), "review_year")
    report = yearly.select(
        "review_year", mean("avg_rating"), "review_count", mean("helpful_rate")
    )
    return report.orderBy("review_year")


def temporal_trends(reviews: DataFrame) -> DataFrame:
    """Compute monthly volume and helpful rate, with the previous count and a three-month rolling average."""
    trend = summarize(reviews, *MONTH_COLUMNS).select(
        year_month(),
        col("review_count").alias("monthly_count"),
        mean("helpful_rate").alias("monthly_helpful_rate"),
        *volume_trend(Window.orderBy(*MONTH_COLUMNS)),
    )
    return trend.orderBy("year_month")


def monthly_running_trend(reviews: DataFrame) -> DataFrame:
    """Compute monthly volume with the previous count and a running average. The null month has an empty label."""
    month_window = Window.orderBy(*MONTH_COLUMNS)
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summarize(reviews, *MONTH_COLUMNS).select(
        *MONTH_COLUMNS,
        col("review_count").alias("monthly_count"),
        coalesce(year_month(), lit("")).alias("year_month"),
        lag("review_count").over(month_window).alias("prev_month_count"),
        avg("review_count").over(cumulative_window).alias("running_avg"),
    )
