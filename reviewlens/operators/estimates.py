"""Low-cost approximations with a stated error, based on sampling, sketches and quantization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from reviewlens.defaults import LENGTH_BINS, PRICE_TIERS, SAMPLE_SIZE, SEED
from reviewlens.functions.numeric import integer_divide
from reviewlens.operators.catalogue import PRODUCT_KEY, priced_listings
from reviewlens.operators.cleaning import (
    clean_reviews,
    with_length_bin,
    with_text_length,
)
from reviewlens.operators.evaluation import curve_areas
from reviewlens.operators.ranking import with_running_totals
from reviewlens.operators.reports import MONTH_COLUMNS, year_month
from reviewlens.operators.sampling import sample_exactly
from reviewlens.operators.skew import frequent_values, join_with_skew_handling
from reviewlens.operators.summary import mean, summarize
from reviewlens.operators.terms import explode_terms
from reviewlens.runtime import materialize_to_parquet

# Quantile sketches have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def sampled_helpfulness_report(
    raw_reviews: DataFrame,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    bins: Mapping[str, int] = LENGTH_BINS,
) -> DataFrame:
    """Estimate each length bin's review count and helpful rate (with standard error) from a sample of raw rows."""
    scale = max(raw_reviews.count() / max(size, 1), 1.0)
    sample = with_text_length(
        clean_reviews(sample_exactly(raw_reviews, size, seed=seed))
    )
    sample_summary = summarize(with_length_bin(sample, bins=bins), "text_length_bin")
    all_bins = raw_reviews.sparkSession.range(1).select(
        explode(lit(list(bins))).alias("text_length_bin")
    )
    count = coalesce("review_count", lit(0))
    rate = mean("helpful_rate")
    return all_bins.join(sample_summary, "text_length_bin", "left").select(
        "text_length_bin",
        count.alias("sample_count"),
        (count * scale).alias("estimated_count"),
        rate,
        sqrt(rate * (1 - rate) / col("review_count")).alias("std_error"),
    )


def approx_price_tiers(
    reviews: DataFrame, products: DataFrame, *, tiers: int = PRICE_TIERS
) -> DataFrame:
    """Summarize helpfulness by price tier. Equal prices share a tier, so tier sizes are only approximately equal.

    A tier's upper bound is the price at its quantile; a very common price leaves the following tiers empty.
    Cut points come from the number of review-listing pairs at each price, which avoids ranking the reviews.
    """
    pairs = summarize(reviews, PRODUCT_KEY).join(priced_listings(products), PRODUCT_KEY)
    count_columns = ("review_count", "helpful_total")
    counts_by_price = pairs.groupBy("price_numeric").agg(
        *(F.sum(col(name) * col("listings")).alias(name) for name in count_columns)
    )
    cumulative = with_running_totals(
        counts_by_price, ["price_numeric"], ["review_count"]
    )
    running_count = col("running_review_count")
    total_count = col("total_review_count")
    first_tier = (
        integer_divide((running_count - col("review_count")) * tiers, total_count) + 1
    )
    last_full_tier = integer_divide(running_count * tiers, total_count)
    tiered = cumulative.withColumn(
        "tier", explode(sequence(first_tier, greatest(first_tier, last_full_tier)))
    )
    summary = tiered.groupBy(col("tier").cast("int").alias("price_tier")).agg(
        F.max("price_numeric").alias("upper_price"),
        *(
            F.sum(when(col("tier") == first_tier, col(name)).otherwise(0)).alias(name)
            for name in count_columns
        ),
        F.max(total_count).alias("total_count"),
    )
    return summary.select(
        "price_tier", "upper_price", "review_count", mean("helpful_rate"), "total_count"
    )


def approx_length_percentiles(
    reviews: DataFrame, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate text length percentiles by rating and label, using one mergeable sketch per group."""
    quantiles = [percent / 100 for percent in percents]
    summary = reviews.groupBy("rating", "is_helpful").agg(
        F.count("*").alias("review_count"),
        percentile_approx("text_length", quantiles, _QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    percentile_columns = {
        f"length_p{percent}": col("lengths")[index]
        for index, percent in enumerate(percents)
    }
    return summary.withColumns(percentile_columns).drop("lengths")


def approx_review_reach(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewer and product counts per month, per year and over ``all`` dated reviews.

    Only the monthly sketches are built from the reviews; longer periods are unions of those sketches.
    """
    id_columns = {"reviewers": col("user_id"), "reviewed_products": col(PRODUCT_KEY)}
    # Values are hashed because the sketch would skip an empty string.
    sketches = (
        hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _HLL_PRECISION_BITS
        ).alias(name)
        for name, column in id_columns.items()
    )
    monthly = (
        reviews.filter(col("review_year").isNotNull())
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("rows"), *sketches)
    )
    periods = array(year_month(), format_string("%04d", "review_year"), lit("all"))
    merged = (
        monthly.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("review_count"),
            *(hll_union_agg(name).alias(name) for name in id_columns),
        )
    )
    # An unmerged sketch's estimate depends on insertion order; a self-union makes it order-independent.
    return merged.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in id_columns}
    )


def approx_frequent_terms(
    reviews: DataFrame, *, min_share: float = 0.0002
) -> DataFrame:
    """Find terms with at least ``min_share`` of all occurrences, within the error bounds of ``frequent_values``.

    Memory and shuffle size are fixed, regardless of the number of distinct ``terms``.
    """
    frequent_terms = frequent_values(explode_terms(reviews), "term", min_share)
    return frequent_terms.withColumnRenamed("total_count", "total_terms")


def quantize_scores(
    scores: DataFrame, by: Sequence[str] = (), *, levels: int = 1000
) -> DataFrame:
    """Return ``(*by, is_helpful, probability)``, replacing each score with its bucket among its group's cut points.

    Each class supplies half of the ``levels`` cut points from its own quantiles, preserving resolution for a rare
    class. Each cut point gets its own bucket, so a very common score is not merged with others. Runs Spark jobs.
    """
    levels_per_class = max(levels // 2, 1)
    score = col("probability")
    cut_count = col("_reached")
    quantiles = [index / levels_per_class for index in range(levels_per_class + 1)]
    keyed_scores = scores.select(
        *by, "is_helpful", score, xxhash64(lit(0), *by).alias("_group")
    )
    cut_points = (
        keyed_scores.groupBy("_group", "is_helpful")
        .agg(percentile_approx(score, quantiles, _QUANTILE_ACCURACY).alias("_cuts"))
        .groupBy("_group")
        .agg(sort_array(array_distinct(flatten(collect_list("_cuts")))).alias("_cuts"))
    )
    joined = join_with_skew_handling(
        keyed_scores, materialize_to_parquet(cut_points), "_group", unique_lookup=True
    ).withColumn("_reached", lit(0))
    # Binary search for the number of cut points at or below the score, resolving one bit per projection.
    for bit in reversed(range((2 * levels_per_class + 2).bit_length())):
        step = when(get("_cuts", cut_count + 2**bit - 1) <= score, 2**bit).otherwise(0)
        joined = joined.withColumn("_reached", cut_count + step)
    bucket = 2 * cut_count - get("_cuts", cut_count - 1).eqNullSafe(score).cast("int")
    return joined.select(*by, "is_helpful", bucket.alias("probability"))


def approx_curve_areas(
    scores: DataFrame, by: Sequence[str] = (), *, levels: int = 1000
) -> DataFrame:
    """Run ``curve_areas`` after ``quantize_scores``, so that bucket counts are shuffled instead of raw scores."""
    return curve_areas(quantize_scores(scores, by, levels=levels), by)
