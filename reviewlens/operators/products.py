"""Product, store and category reports.

Where possible, reviews are aggregated per product before the catalogue join. This avoids join skew, since even
a heavily reviewed product contributes only one row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    first,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from reviewlens.defaults import FIRST_TREND_YEAR
from reviewlens.functions.fields import is_star_rating, photo_count
from reviewlens.functions.numeric import total
from reviewlens.operators.catalogue import (
    PRODUCT_KEY,
    lowest_prices,
    price_tiers,
    with_price,
)
from reviewlens.operators.ranking import top_n_per_group
from reviewlens.operators.reports import MONTH_COLUMNS, volume_trend, year_month
from reviewlens.operators.summary import mean, summarize, totals


def _drop_null_product_keys(df: DataFrame) -> DataFrame:
    return df.filter(col(PRODUCT_KEY).isNotNull())


def kpi_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of KPIs: volume, votes, rating, and the helpful, verified, photo and priced shares."""
    per_product = reviews.groupBy(PRODUCT_KEY).agg(
        *totals(reviews),
        F.sum("helpful_vote").alias("votes"),
        count_if("verified_purchase").alias("verified"),
        count_if(photo_count(col("images")) > 0).alias("photo"),
    )
    with_prices = per_product.join(
        lowest_prices(products), PRODUCT_KEY, "left"
    ).withColumn(
        "priced",
        when(col("price_numeric").isNotNull(), col("review_count")).otherwise(0),
    )
    share_columns = ("verified", "photo", "priced")
    overall = with_prices.agg(
        *totals(with_prices),
        F.count(PRODUCT_KEY).alias("product_count"),
        total("votes").alias("total_votes"),
        *(F.sum(name).alias(name) for name in share_columns),
    )
    return overall.select(
        coalesce("review_count", lit(0)).alias("review_count"),
        "product_count",
        "total_votes",
        mean("avg_rating"),
        mean("helpful_rate"),
        *(
            try_divide(name, "review_count").alias(f"{name}_share")
            for name in share_columns
        ),
    )


def product_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute volume, satisfaction, helpfulness, date range and lowest price for each reviewed product."""
    per_product = (
        _drop_null_product_keys(reviews)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.count("*").alias("review_count"),
            avg("rating").alias("avg_rating"),
            avg((col("rating") == 1).cast("int")).alias("one_star_share"),
            avg("is_helpful").alias("helpful_rate"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )
    return per_product.join(lowest_prices(products), PRODUCT_KEY, "left")


def price_coverage(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize reviews by year and price status: unknown product, no valid price, or priced."""
    has_price = col("price_numeric").isNotNull()
    price_statuses = lowest_prices(products).select(
        PRODUCT_KEY,
        when(has_price, "priced").otherwise("no_price").alias("price_status"),
    )
    joined = summarize(reviews, PRODUCT_KEY, "review_year").join(
        price_statuses, PRODUCT_KEY, "left"
    )
    year_total = F.sum("review_count").over(Window.partitionBy("review_year"))
    return summarize(
        joined.fillna({"price_status": "no_product"}), "review_year", "price_status"
    ).select(
        "review_year",
        "price_status",
        "review_count",
        (col("review_count") / year_total).alias("year_share"),
        mean("helpful_rate"),
    )


def category_price_tiers(
    reviews: DataFrame, products: DataFrame, **options
) -> DataFrame:
    """Compute price range, volume and helpful rate for per-category tiers, passing ``options`` to ``price_tiers``."""
    keys = ["main_category", "price_quartile"]
    projected = reviews.select("review_id", PRODUCT_KEY, "is_helpful")
    tiered = price_tiers(projected, products, within=["main_category"], **options)
    summary = tiered.groupBy(*keys).agg(
        F.min("price_numeric").alias("min_price"),
        F.max("price_numeric").alias("max_price"),
        *totals(tiered, copies="listings"),
    )
    return summary.select(
        *keys, "min_price", "max_price", "review_count", mean("helpful_rate")
    )


def category_listings(products: DataFrame) -> DataFrame:
    """Compute the listing count, priced listing count and sum of prices per product key and category."""
    return (
        _drop_null_product_keys(with_price(products))
        .groupBy(PRODUCT_KEY, "main_category")
        .agg(
            F.count("*").alias("listings"),
            F.count("price_numeric").alias("priced_listings"),
            F.sum("price_numeric").alias("listed_prices"),
        )
    )


def category_totals(
    reviews: DataFrame, listings: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate all review-listing pairs by category, adding ``previous_totals`` if given.

    ``listings`` is the output of ``category_listings``. Counts are multiplied to avoid materializing the pairs.
    A review with no matching listing counts as one pair in the null category.
    """
    review_count = col("review_count")
    listing_count = coalesce("listings", lit(1))
    subtotals = (
        summarize(reviews, PRODUCT_KEY)
        .join(listings, PRODUCT_KEY, "left")
        .select(
            "main_category",
            (review_count * listing_count).alias("review_count"),
            (col("helpful_total") * listing_count).alias("helpful_total"),
            (review_count * col("priced_listings")).alias("priced_count"),
            (review_count * col("listed_prices")).alias("price_total"),
        )
    )
    if previous_totals is not None:
        subtotals = subtotals.unionByName(previous_totals.select(subtotals.columns))
    return subtotals.groupBy("main_category").agg(
        *(total(name).alias(name) for name in subtotals.columns[1:])
    )


def category_report(category_sums: DataFrame) -> DataFrame:
    """Compute volume, helpful rate and mean price per category from the output of ``category_totals``."""
    avg_price = try_divide("price_total", "priced_count").alias("avg_price")
    return category_sums.select(
        "main_category", "review_count", mean("helpful_rate"), "priced_count", avg_price
    )


def store_monthly_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly volume and mean rating per store. A review counts once for each store listing its product."""
    stores = (
        products.filter(col("store").isNotNull())
        .select(PRODUCT_KEY, "store")
        .distinct()
    )
    per_product = summarize(
        reviews.filter(col("review_year").isNotNull()), PRODUCT_KEY, *MONTH_COLUMNS
    )
    return summarize(
        per_product.join(stores, PRODUCT_KEY), "store", *MONTH_COLUMNS
    ).select(
        "store",
        year_month(),
        col("review_count").alias("monthly_count"),
        mean("avg_rating"),
        *volume_trend(Window.partitionBy("store").orderBy(*MONTH_COLUMNS)),
    )


def product_rating_drift(
    reviews: DataFrame,
    *,
    since: int = FIRST_TREND_YEAR,
    min_reviews: int = 10,
    min_drop: float = 0.5,
) -> DataFrame:
    """Compare each product's yearly mean rating with that of the previous calendar year.

    ``is_alert`` flags a drop of at least ``min_drop`` stars when both years have at least ``min_reviews`` reviews.
    """
    rated = _drop_null_product_keys(reviews).filter(
        is_star_rating(col("rating")) & (col("review_year") >= since)
    )
    yearly = summarize(rated, PRODUCT_KEY, "review_year").select(
        PRODUCT_KEY, "review_year", "review_count", mean("avg_rating")
    )
    product_window = Window.partitionBy(PRODUCT_KEY).orderBy("review_year")
    has_prev_year = lag("review_year").over(product_window) == col("review_year") - 1
    year_over_year = yearly.withColumns(
        {
            "prev_count": when(
                has_prev_year, lag("review_count").over(product_window)
            ).otherwise(0),
            "prev_avg_rating": when(
                has_prev_year, lag("avg_rating").over(product_window)
            ),
        }
    )
    has_enough_reviews = least("review_count", "prev_count") >= max(min_reviews, 1)
    rating_drop = F.round(col("prev_avg_rating") - col("avg_rating"), 6)
    return year_over_year.withColumn(
        "is_alert", has_enough_reviews & (rating_drop >= min_drop)
    )


def satisfaction_change_breakdown(
    reviews: DataFrame, *, since: int = FIRST_TREND_YEAR
) -> DataFrame:
    """Decompose the year-over-year change in mean rating into four effects, the differences between five means.

    The effects are product exits, rating changes of continuing products at prior-year weights, mix shift among
    those products, and product entries. Reviews with a null product key count only in the first and last means.
    """
    year = col("review_year")
    count = col("review_count")
    rating_sum = col("rating_total")
    rated = reviews.filter(is_star_rating(col("rating")) & (year >= since))
    product_window = Window.partitionBy(PRODUCT_KEY).orderBy(year)
    is_continuing = col(PRODUCT_KEY).isNotNull() & (
        lag(year).over(product_window) == year - 1
    )
    prev_totals = when(
        is_continuing, lag(struct(count, rating_sum)).over(product_window)
    )
    prev_count = col("before.review_count")
    prev_rating_sum = col("before.rating_total")
    continuing_count, continuing_rating_sum = (
        F.sum(when(prev_count.isNotNull(), metric)) for metric in (count, rating_sum)
    )
    mean_exprs = {
        "prev_continuing_avg": F.sum(prev_rating_sum) / F.sum(prev_count),
        "same_mix_avg": F.sum(prev_count * rating_sum / count) / F.sum(prev_count),
        "continuing_avg": continuing_rating_sum / continuing_count,
        "avg_rating": F.sum(rating_sum) / F.sum(count),
    }
    yearly = (
        summarize(rated, PRODUCT_KEY, year)
        .withColumn("before", prev_totals)
        .groupBy(year)
        .agg(
            F.count(prev_count).alias("continuing_products"),
            *(expr.alias(name) for name, expr in mean_exprs.items()),
        )
    )
    prev_avg_rating = first("avg_rating").over(
        Window.orderBy(year).rangeBetween(-1, -1)
    )
    year_over_year = yearly.select(
        year,
        "continuing_products",
        prev_avg_rating.alias("prev_avg_rating"),
        *mean_exprs,
    )
    return year_over_year.filter(col("prev_avg_rating").isNotNull())


def top_critical_reviews(reviews: DataFrame, *, limit: int = 3) -> DataFrame:
    """Return each product's most helpful one-star reviews, breaking ties by longest text."""
    columns = ["review_id", "helpful_vote", "text_length", "text"]
    critical = _drop_null_product_keys(reviews).filter(
        (col("rating") == 1) & (col("is_helpful") == 1)
    )
    order_by = [desc("helpful_vote"), desc("text_length"), "review_id"]
    ranked = top_n_per_group(
        critical.select(PRODUCT_KEY, *columns).distinct(),
        [PRODUCT_KEY],
        order_by,
        limit,
    )
    return ranked.select(PRODUCT_KEY, "rank", *columns)
