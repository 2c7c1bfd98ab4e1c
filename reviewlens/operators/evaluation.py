"""Exact evaluation of binary classifiers, for any number of models or segments at once.

``scores`` DataFrames have a 0/1 label ``is_helpful`` and a ``probability``; ``by`` lists the columns that identify
a model or segment. The curves depend only on the order of the scores, so raw margins also work. The output of
an MLlib classifier can be passed directly, with its ``rawPrediction`` or ``probability`` vector columns.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from statistics import NormalDist

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from reviewlens.defaults import DECISION_THRESHOLD
from reviewlens.functions.fields import helpful_label, is_probability
from reviewlens.functions.numeric import ratio_or_zero, total
from reviewlens.operators.catalogue import PRODUCT_KEY
from reviewlens.operators.cleaning import with_length_bin
from reviewlens.operators.ranking import with_running_totals, top_n_per_group
from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import materialize

CONFUSION_COLUMNS = ("tp", "tn", "fp", "fn")
METRIC_COLUMNS = (
    "auc_roc",
    "auc_pr",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "f1",
)


def with_audit_label(score_log: DataFrame) -> DataFrame:
    """Label each logged score using its review's vote count at audit time."""
    return score_log.withColumn("is_helpful", helpful_label(col("audit_votes")))


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Label the rows of a score log, excluding those where scoring failed."""
    return with_audit_label(score_log.filter(is_probability(col("probability"))))


def confusion_aggregates(
    score: Column,
    positives: Column,
    negatives: Column,
    threshold: float = DECISION_THRESHOLD,
) -> list[Column]:
    """Build aggregates for ``tp``, ``tn``, ``fp`` and ``fn`` from per-row counts of positives and negatives."""
    predicted_positive = score > threshold
    predicted_negative = score <= threshold
    confusion_matrix = {
        "tp": (predicted_positive, positives),
        "tn": (predicted_negative, negatives),
        "fp": (predicted_positive, negatives),
        "fn": (predicted_negative, positives),
    }
    return [
        total(when(predicted, actual)).alias(name)
        for name, (predicted, actual) in confusion_matrix.items()
    ]


def _positive_class_score(scores: DataFrame, name: str | None = None) -> Column:
    """Return the positive class score in column ``name``. Defaults to the raw score, which has fewer rounding ties."""
    name = name or (
        "rawPrediction" if "rawPrediction" in scores.columns else "probability"
    )
    return (
        vector_to_array(col(name))[1]
        if scores.select(name).schema[0].dataType == VectorUDT()
        else col(name)
    )


def _row_confusion_aggregates(
    scores: DataFrame, threshold: float | None
) -> list[Column]:
    label = col("is_helpful").cast("int")
    if threshold is None and "prediction" in scores.columns:
        return confusion_aggregates(col("prediction"), label, 1 - label, threshold=0)
    score = _positive_class_score(
        scores, "probability" if "probability" in scores.columns else None
    )
    return confusion_aggregates(
        score, label, 1 - label, DECISION_THRESHOLD if threshold is None else threshold
    )


def confusion_counts(
    scores: DataFrame, by: Sequence[str] = (), *, threshold: float | None = None
) -> DataFrame:
    """Compute the confusion matrix, treating probabilities above ``threshold`` as predicted helpful.

    Without a threshold, uses the 0/1 ``prediction`` column if present, and the default threshold otherwise.
    """
    return scores.groupBy(*by).agg(*_row_confusion_aggregates(scores, threshold))


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, class-weighted metrics, helpful recall and the majority-class baseline to confusion counts.

    Precision, recall and F1 are averaged over both classes, weighted by support. An undefined ratio is 0.
    """
    tp, tn, fp, fn = map(col, CONFUSION_COLUMNS)
    positives, negatives = tp + fn, tn + fp
    row_count, errors = positives + negatives, fp + fn

    def weighted_mean(positive_metric: Column, negative_metric: Column) -> Column:
        return ratio_or_zero(
            positive_metric * positives + negative_metric * negatives, row_count
        )

    accuracy = ratio_or_zero(tp + tn, row_count)
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": weighted_mean(
                ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)
            ),
            "weighted_recall": accuracy,
            "f1": weighted_mean(
                ratio_or_zero(2 * tp, 2 * tp + errors),
                ratio_or_zero(2 * tn, 2 * tn + errors),
            ),
            "helpful_recall": ratio_or_zero(tp, positives),
            "baseline_accuracy": ratio_or_zero(
                greatest(positives, negatives), row_count
            ),
        }
    )


def threshold_table(
    scores: DataFrame, by: Sequence[str] = (), *, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per distinct score (``threshold``), from which all curves are derived. Runs Spark jobs.

    ``hits`` and ``misses`` count the positives and negatives with exactly that score, ``tp`` and ``fp`` count those
    with at least that score, and ``positives`` and ``negatives`` are the group totals. ``extra`` aggregates are
    computed per distinct score.
    """
    is_positive = col("is_helpful") == 1
    counts_by_score = (
        scores.groupBy(*by, _positive_class_score(scores).alias("threshold"))
        .agg(
            count_if(is_positive).alias("hits"),
            count_if(~is_positive).alias("misses"),
            *extra,
        )
        .withColumn("_descending", -col("threshold"))
    )
    renames = {
        "running_hits": "tp",
        "running_misses": "fp",
        "total_hits": "positives",
        "total_misses": "negatives",
    }
    cumulative = with_running_totals(
        counts_by_score, ["_descending"], ["hits", "misses"], within=by
    )
    return cumulative.drop("_descending").withColumnsRenamed(renames)


def _auc_aggregates() -> list[Column]:
    """Build aggregates over a threshold table for the class sizes and the trapezoidal ROC and PR AUCs.

    A curve's previous point is the row's running totals minus its own counts, so no ``lag`` window is needed.
    """
    hits, misses, tp, fp = map(col, ("hits", "misses", "tp", "fp"))
    positives, negatives = total(hits), total(misses)
    precision = tp / (tp + fp)
    previous_precision = coalesce(
        try_divide(tp - hits, tp + fp - hits - misses), precision
    )
    auc_roc = try_divide(
        F.sum(misses * (tp - hits / 2)), positives.cast("double") * negatives
    )
    auc_pr = try_divide(F.sum(hits * (precision + previous_precision) / 2), positives)
    single_class_auc = when(positives == 0, 0.0).when(negatives == 0, 1.0)
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        single_class_auc.otherwise(auc_roc).alias("auc_roc"),
        single_class_auc.otherwise(auc_pr).alias("auc_pr"),
    ]


def curve_areas(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and the exact areas under the ROC and precision-recall curves.

    Tied scores form one point, and the precision-recall curve starts at the precision of the top score.
    Both areas are 0 without positives and 1 without negatives.
    """
    return threshold_table(scores, by).groupBy(*by).agg(*_auc_aggregates())


def roc_area_intervals(
    scores: DataFrame, by: Sequence[str] = (), *, confidence: float = 0.95
) -> DataFrame:
    """Compute the ROC AUC with its standard error and confidence interval (DeLong et al., 1988), clipped to [0, 1].

    The error is derived from the variance of the placement values: the fraction of the other class that each row
    is correctly ranked against. Tied rows of a class share that value, so no pairwise join is needed. The error is
    null unless both classes have at least two rows.
    """
    hits, misses, tp, fp, auc = map(col, ("hits", "misses", "tp", "fp", "auc_roc"))
    squares = {
        "positives": hits * (1 - try_divide(fp - misses / 2, "negatives")) ** 2,
        "negatives": misses * try_divide(tp - hits / 2, "positives") ** 2,
    }
    sums_of_squares = (
        F.sum(square).alias(f"_{name}_squares") for name, square in squares.items()
    )
    variance = sum(
        try_divide(try_divide(f"_{name}_squares", name) - auc**2, col(name) - 1)
        for name in squares
    )
    std_error = sqrt(F.abs(variance))
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * std_error
    low = auc - margin_of_error
    high = auc + margin_of_error
    bounds = {
        "auc_low": when(low < 0, 0.0).otherwise(low),
        "auc_high": when(high > 1, 1.0).otherwise(high),
    }
    stats = (
        threshold_table(scores, by)
        .groupBy(*by)
        .agg(*_auc_aggregates(), *sums_of_squares)
    )
    return stats.withColumns(bounds).select(
        *by, "positives", "negatives", auc, std_error.alias("std_error"), *bounds
    )


def evaluate(
    scores: DataFrame, by: Sequence[str] = (), *, threshold: float | None = None
) -> DataFrame:
    """Compute the six ``METRIC_COLUMNS`` and the four ``confusion_counts`` in a single pass over the scores."""
    thresholds = threshold_table(
        scores,
        by,
        extra=[struct(*_row_confusion_aggregates(scores, threshold)).alias("cells")],
    )
    counts = thresholds.groupBy(*by).agg(
        *_auc_aggregates(),
        *(total(f"cells.{name}").alias(name) for name in CONFUSION_COLUMNS),
    )
    return with_class_metrics(counts).select(*by, *METRIC_COLUMNS, *CONFUSION_COLUMNS)


def roc_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(threshold, fpr, tpr)`` for every distinct score, plus the origin with a null threshold."""
    rates = [
        try_divide("fp", "negatives").alias("fpr"),
        try_divide("tp", "positives").alias("tpr"),
    ]
    point = struct("threshold", *rates)
    origin = struct(
        lit(None).cast("double").alias("threshold"),
        lit(0.0).alias("fpr"),
        lit(0.0).alias("tpr"),
    )
    is_top_score = col("tp") + col("fp") == col("hits") + col("misses")
    points = when(is_top_score, array(origin, point)).otherwise(array(point))
    return threshold_table(scores, by).select(*by, inline(points))


def precision_recall_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 for the helpful class, using each distinct score as the threshold."""
    tp = col("tp")
    fp = col("fp")
    positives = col("positives")
    return threshold_table(scores, by).select(
        *by,
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
        (tp / (tp + fp)).alias("helpful_precision"),
        ratio_or_zero(tp, positives).alias("helpful_recall"),
        (2 * tp / (tp + fp + positives)).alias("helpful_f1"),
    )


def best_f1_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the point on the precision-recall curve with the highest F1; ties go to the highest threshold."""
    curve = precision_recall_curve(scores, by)
    best_point = max_by(
        struct(*curve.columns[len(by) :]), struct("helpful_f1", "threshold")
    )
    return curve.groupBy(*by).agg(best_point.alias("best")).select(*by, "best.*")


def calibration_table(
    scores: DataFrame, by: Sequence[str] = (), *, bins: int = 10
) -> DataFrame:
    """Compute the mean probability, observed helpful rate and Brier score in equal-width probability bins."""
    probability = _positive_class_score(scores, "probability")
    score_bin = least(floor(probability * bins), lit(bins - 1)).cast("int")
    return scores.groupBy(*by, score_bin.alias("score_bin")).agg(
        count("*").alias("review_count"),
        avg(probability).alias("avg_probability"),
        avg("is_helpful").alias("helpful_rate"),
        avg(F.pow(probability - col("is_helpful"), 2)).alias("brier_score"),
    )


def errors_by_text_length(
    scores: DataFrame, reviews: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and ROC AUC by the scored review's length bin, which is null if its text is missing."""
    lengths = reviews.groupBy("review_id").agg(
        F.max(length("text")).alias("text_length")
    )
    projected = scores.select("review_id", "probability", "is_helpful", *by)
    binned = with_length_bin(
        join_with_skew_handling(
            projected, lengths, "review_id", "left", unique_lookup=True
        )
    )
    return evaluate(binned, [*by, "text_length_bin"]).select(
        *by, "text_length_bin", *CONFUSION_COLUMNS, "auc_roc"
    )


def product_ranking_quality(
    scores: DataFrame, reviews: DataFrame, by: Sequence[str] = (), *, shown: int = 3
) -> DataFrame:
    """Evaluate how well the scores rank each product's reviews, over the top ``shown`` positions.

    Scores are deduplicated to the latest per review by ``scored_at``, and only products with both classes are used.
    ``ndcg`` is their mean normalised discounted cumulative gain. ``first_helpful_rate`` is the fraction whose top
    review is helpful, and ``chance_rate`` is its baseline under random ranking. Ties are not broken: each tied
    position uses the mean label of the tied reviews.
    """
    group_keys = [*by, PRODUCT_KEY]
    label = col("is_helpful")
    latest = scores.groupBy(*by, "review_id").agg(
        F.max(struct("scored_at", "probability", label)).alias("last")
    )
    product_lookup = (
        reviews.filter(col(PRODUCT_KEY).isNotNull())
        .select("review_id", PRODUCT_KEY)
        .distinct()
    )
    scored = materialize(
        latest.join(product_lookup, "review_id").select(
            *group_keys, "review_id", "last.*"
        )
    )

    def cumulative_discount(position: Column) -> Column:
        """Sum the DCG discounts for ranks 1 to ``position``, capped at rank ``shown``."""
        prefix_sums = list(
            accumulate(
                (1 / math.log2(rank + 1) for rank in range(1, shown + 1)), initial=0.0
            )
        )
        return lit(prefix_sums)[least(position, lit(shown)).cast("int")]

    eligible_products = (
        scored.groupBy(group_keys)
        .agg(F.sum(label).alias("helpful"), avg(label).alias("share"))
        .filter((col("share") > 0) & (col("share") < 1))
    )
    ties = scored.groupBy(*group_keys, "probability").agg(
        count("*").alias("tied"), avg(label).alias("mean_label")
    )
    end_rank = F.sum("tied").over(Window.partitionBy(group_keys).orderBy("rank"))
    gains = (
        top_n_per_group(ties, group_keys, [desc("probability")], shown)
        .withColumn(
            "gain",
            col("mean_label")
            * (
                cumulative_discount(end_rank)
                - cumulative_discount(end_rank - col("tied"))
            ),
        )
        .groupBy(group_keys)
        .agg(F.sum("gain").alias("gain"), min_by("mean_label", "rank").alias("first"))
    )
    return (
        eligible_products.withColumn("_page", struct(*group_keys))
        .join(
            gains.select(struct(*group_keys).alias("_page"), "gain", "first"), "_page"
        )
        .groupBy(*by)
        .agg(
            count("*").alias("product_count"),
            avg(col("gain") / cumulative_discount(col("helpful"))).alias("ndcg"),
            avg("first").alias("first_helpful_rate"),
            avg("share").alias("chance_rate"),
        )
    )
