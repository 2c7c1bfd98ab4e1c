"""Analyses of the review features associated with helpfulness."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    stack,
    try_divide,
    when,
)

from reviewlens.defaults import ASPECT_KEYWORDS
from reviewlens.functions.fields import (
    WITH_PHOTOS,
    is_star_rating,
    photo_count,
    purchase_type,
)
from reviewlens.functions.numeric import bucketize
from reviewlens.functions.text import extract_keywords
from reviewlens.operators.ranking import with_running_totals, top_n_per_group
from reviewlens.operators.summary import (
    HELPFULNESS_METRICS,
    helpfulness_by,
    mean,
    summarize,
    totals,
)
from reviewlens.runtime import materialize

# Bands for a review's chronological position, mapping each label to its inclusive lower bound.
POSITION_BANDS = {
    "1": 1,
    "2-5": 2,
    "6-20": 6,
    "21-100": 21,
    "101-1000": 101,
    "1001+": 1001,
}


def helpfulness_cube(reviews: DataFrame) -> DataFrame:
    """Build a helpfulness cube over rating, length, photos and purchase type. Rolled-up dimensions are null.

    Reviews are pre-aggregated at the finest grain to avoid expanding every review into all sixteen grouping sets.
    """
    dimensions = ["rating", "text_length_bin", "has_images", "purchase_type"]
    with_purchase_type = reviews.withColumn(
        "purchase_type", purchase_type(col("verified_purchase"))
    )
    base_summary = summarize(with_purchase_type, *dimensions)
    cube = base_summary.cube(*dimensions).agg(*totals(base_summary))
    return cube.select(*dimensions, *map(mean, HELPFULNESS_METRICS), "review_count")


def photo_lift_by_length(reviews: DataFrame) -> DataFrame:
    """Compute helpful rates with and without photos, their difference and its standard error per length bin."""
    has_photos = col("has_images") == WITH_PHOTOS
    aggregates, variances = [], []
    for cohort, in_cohort in (("photo", has_photos), ("plain", ~has_photos)):
        count_col = f"{cohort}_count"
        rate_col = f"{cohort}_rate"
        aggregates += [
            count_if(in_cohort).alias(count_col),
            avg(when(in_cohort, col("is_helpful"))).alias(rate_col),
        ]
        variances.append(try_divide(col(rate_col) * (1 - col(rate_col)), count_col))
    gap_columns = {
        "rate_gap": col("photo_rate") - col("plain_rate"),
        "std_error": sqrt(sum(variances)),
    }
    return reviews.groupBy("text_length_bin").agg(*aggregates).withColumns(gap_columns)


def aspect_helpfulness(
    reviews: DataFrame, *, aspects: Mapping[str, Iterable[str]] = ASPECT_KEYWORDS
) -> DataFrame:
    """Compute helpfulness and mean rating for reviews that do and do not mention each aspect."""
    aspect_keywords = [[word.lower() for word in words] for words in aspects.values()]
    with_keywords = reviews.withColumn(
        "_found", extract_keywords(col("text"), chain.from_iterable(aspect_keywords))
    )
    flags = {
        f"_mentions_{i}": arrays_overlap("_found", lit(words))
        for i, words in enumerate(aspect_keywords)
    }
    by_flags = summarize(with_keywords.withColumns(flags), *flags)
    exploded_flags = explode(map_from_arrays(lit(list(aspects)), array(*flags)))
    unpivoted = by_flags.select("*", exploded_flags.alias("aspect", "mentioned"))
    return helpfulness_by(unpivoted, "aspect", "mentioned", extra=("avg_rating",))


def helpfulness_by_position(
    reviews: DataFrame, group_key: str, *, bands: Mapping[str, int] = POSITION_BANDS
) -> DataFrame:
    """Compute helpfulness by chronological position among the distinct reviews per ``group_key``, e.g. per product.

    Only reviews before the last, open-ended band are ranked. That band is derived by subtracting them from the
    overall totals, which avoids sorting all of a hot key's reviews in a single task.
    """
    last_band = max(bands, key=bands.get)
    valid_reviews = reviews.filter(
        col(group_key).isNotNull() & col("timestamp").isNotNull()
    )
    deduplicated = valid_reviews.select(
        "review_id", group_key, "timestamp", "is_helpful", "helpful_vote"
    ).distinct()
    ranked = top_n_per_group(
        deduplicated, [group_key], ["timestamp", "review_id"], bands[last_band] - 1
    )
    # Every review is first counted in the last band. Subtract ranked reviews from it and add them to their own band.
    adjustments = stack(
        lit(2), lit(last_band), lit(-1), bucketize(col("rank"), bands), lit(1)
    )
    signed_rows = deduplicated.withColumns(
        {"position_band": lit(last_band), "sign": lit(1)}
    ).unionByName(
        ranked.select(*deduplicated.columns, adjustments.alias("position_band", "sign"))
    )
    summary = summarize(signed_rows, "position_band", copies="sign").filter(
        col("review_count") > 0
    )
    return helpfulness_by(summary, "position_band")


def _with_centred_values_and_ranks(joint_counts: DataFrame) -> DataFrame:
    """Add the mean-centred value, value mid-rank and vote mid-rank to ``(feature, value, votes, n)`` counts."""
    # Rank votes as an extra feature with index -1. Any single feature's counts cover every review exactly once.
    vote_counts = joint_counts.filter(col("feature") == 0).select(lit(-1), "votes", "n")
    all_counts = joint_counts.select("feature", "value", "n").union(vote_counts)
    frequencies = all_counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    weighted = frequencies.withColumn("mass", col("value") * col("n"))
    centred = with_running_totals(
        weighted, ["value"], ["n", "mass"], within=["feature"]
    ).select(
        "feature",
        "value",
        (col("value") - col("total_mass") / col("total_n")).alias("deviation"),
        (col("running_n") - (col("n") + col("total_n")) / 2).alias("rank"),
    )
    vote_ranks = (
        centred.filter(col("feature") == -1)
        .select("value", "rank")
        .toDF("votes", "vote_rank")
    )
    return joint_counts.join(centred, ["feature", "value"]).join(vote_ranks, "votes")


def _correlation_aggregates() -> list[Column]:
    """Build the Pearson and Spearman aggregate expressions over a feature's counts, centred values and ranks."""

    def sum_of_products(left_col: str, right_col: str) -> Column:
        return F.sum(col("n") * col(left_col) * col(right_col))

    helpful_count = sum_of_products("is_helpful", "is_helpful")
    rank_sum_squares = sum_of_products("rank", "rank")
    pearson_denom = sqrt(
        sum_of_products("deviation", "deviation")
        * helpful_count
        * (1 - helpful_count / F.sum("n"))
    )
    spearman_denom = sqrt(rank_sum_squares * sum_of_products("vote_rank", "vote_rank"))
    # Detect constant features from the ranks, which are exact; deviations may be non-zero due to rounding error.
    pearson = when(
        rank_sum_squares > 0,
        try_divide(sum_of_products("deviation", "is_helpful"), pearson_denom),
    )
    spearman = try_divide(sum_of_products("rank", "vote_rank"), spearman_denom)
    return [pearson.alias("label_correlation"), spearman.alias("vote_rank_correlation")]


def feature_correlations(reviews: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the label and exact Spearman correlation with the votes.

    Reviews without a valid star rating are excluded. A single pass counts reviews by feature value and vote count.
    Ranks are derived from these counts, so the reviews themselves are never sorted. Triggers Spark jobs.
    """
    features = {
        "text_length": col("text_length"),
        "word_count": col("word_count"),
        "rating": col("rating"),
        "image_count": photo_count(col("images")),
        "verified": col("verified_purchase").eqNullSafe(True),
    }
    feature_values = array(*(column.cast("double") for column in features.values()))
    joint_counts = materialize(
        reviews.filter(is_star_rating(col("rating")))
        .select(
            posexplode(feature_values).alias("feature", "value"),
            "is_helpful",
            "helpful_vote",
        )
        .groupBy(
            "feature",
            "value",
            "is_helpful",
            col("helpful_vote").cast("double").alias("votes"),
        )
        .agg(count("*").alias("n"))
    )
    correlations = (
        _with_centred_values_and_ranks(joint_counts)
        .groupBy(col("feature").alias("place"))
        .agg(*_correlation_aggregates())
    )
    feature_names = reviews.sparkSession.range(1).select(
        posexplode(lit(list(features))).alias("place", "feature")
    )
    return feature_names.join(correlations, "place", "left").drop("place")
