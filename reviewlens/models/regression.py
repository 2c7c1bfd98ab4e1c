"""An explanatory logistic regression: how each review feature affects the odds of being helpful, all else equal."""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, log1p, when

from reviewlens.defaults import REG_PARAM
from reviewlens.functions.fields import is_star_rating, photo_count
from reviewlens.runtime import materialize

# The fit stops when the objective no longer changes in double precision, well before the iteration limit.
_TOLERANCE = 1e-15
_MAX_ITERATIONS = 500


def _compute_feature_stats(
    weighted_df: DataFrame, columns: list[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and sample standard deviation of each non-constant column, with ``n`` as frequency weight."""
    row_count = F.sum("n")
    mean_exprs = (
        when(F.min(name) < F.max(name), F.sum(col("n") * col(name)) / row_count)
        for name in columns
    )
    means = {
        name: mean
        for name, mean in zip(columns, weighted_df.agg(*mean_exprs).first())
        if mean is not None
    }
    if not means:
        return {}
    variances = (
        F.sum(col("n") * (col(name) - mean) ** 2) / (row_count - 1)
        for name, mean in means.items()
    )
    return {
        name: (means[name], math.sqrt(var))
        for name, var in zip(means, weighted_df.agg(*variances).first())
    }


def odds_ratios(reviews: DataFrame, *, penalty: float = REG_PARAM) -> DataFrame:
    """Return odds ratios per unit and per standard deviation for log length, rating, photos and verification.

    Reviews without a valid star rating are excluded. A constant feature has an odds ratio of 1, and all ratios are
    null unless both classes occur. The features have low cardinality, so reviews are pre-aggregated by label and
    features, and the solver iterates over these weighted rows instead of individual reviews.
    """
    features = {
        "log_length": log1p("text_length"),
        "rating": col("rating"),
        "has_images": photo_count(col("images")) > 0,
        "verified": col("verified_purchase").eqNullSafe(True),
    }
    feature_columns = (
        column.cast("double").alias(name) for name, column in features.items()
    )
    rated_reviews = reviews.filter(is_star_rating(col("rating")))
    weighted_df = materialize(
        rated_reviews.groupBy("is_helpful", *feature_columns).agg(count("*").alias("n"))
    )

    stats = _compute_feature_stats(weighted_df, ["is_helpful", *features])
    has_both_classes = stats.pop("is_helpful", None) is not None
    ratios_per_unit = dict.fromkeys(features, 1.0 if has_both_classes else None)
    ratios_per_sd = dict(ratios_per_unit)
    if has_both_classes and stats:
        # Standardise manually, because MLlib would treat the weights as reliability weights, not frequency weights.
        standardised = array(
            *((col(name) - mean) / stddev for name, (mean, stddev) in stats.items())
        )
        regression = LogisticRegression(
            labelCol="is_helpful",
            weightCol="n",
            regParam=penalty,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        model = regression.fit(
            weighted_df.withColumn("features", array_to_vector(standardised))
        )
        for (name, (_, stddev)), coefficient in zip(
            stats.items(), model.coefficients.toArray()
        ):
            ratios_per_unit[name], ratios_per_sd[name] = math.exp(
                coefficient / stddev
            ), math.exp(coefficient)
    table = {
        "feature": list(features),
        "odds_ratio": pa.array(ratios_per_unit.values(), pa.float64()),
        "odds_ratio_per_sd": pa.array(ratios_per_sd.values(), pa.float64()),
    }
    return reviews.sparkSession.createDataFrame(pa.table(table))
