"""Jobs that evaluate the models in the score log against the audited votes."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.defaults import DECISION_THRESHOLD
from reviewlens.operators import evaluation
from reviewlens.plans import inputs
from reviewlens.runtime import resolve_output_dir
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import REVIEWS

_BY_MODEL = ["model_name"]


def confusion_counts(
    spark: SparkSession, data_dir: str, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return evaluation.confusion_counts(
        inputs.read_scores(spark, data_dir), _BY_MODEL, threshold=threshold
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's accuracy and class-weighted precision, recall and F1, plus the majority-class baseline."""
    return evaluation.with_class_metrics(
        confusion_counts(spark, data_dir, threshold=threshold)
    )


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact areas under each model's ROC and precision-recall curves."""
    return evaluation.curve_areas(inputs.read_scores(spark, data_dir), _BY_MODEL)


def roc_area_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for each model's ROC AUC, to distinguish real gains from sampling noise."""
    return evaluation.roc_area_intervals(
        inputs.read_scores(spark, data_dir), _BY_MODEL, confidence=confidence
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return evaluation.roc_curve(inputs.read_scores(spark, data_dir), _BY_MODEL)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve, which is more informative than ROC for imbalanced classes."""
    return evaluation.precision_recall_curve(
        inputs.read_scores(spark, data_dir), _BY_MODEL
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's F1 on the minority (helpful) class."""
    return evaluation.best_f1_threshold(inputs.read_scores(spark, data_dir), _BY_MODEL)


def calibration_table(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed helpful rate in each score bin."""
    return evaluation.calibration_table(
        inputs.read_scores(spark, data_dir), _BY_MODEL, bins=bins
    )


def errors_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and ROC AUC by review length bin for error analysis."""
    scores_df = inputs.read_scores(spark, data_dir)
    reviews_df = REVIEWS.needing("text").read(spark, data_dir)
    return evaluation.errors_by_text_length(scores_df, reviews_df, _BY_MODEL)


def product_ranking_quality(
    spark: SparkSession, data_dir: str, *, shown: int = 3
) -> DataFrame:
    """Measure how well each model ranks a product's helpful reviews, including NDCG over the top ``shown``."""
    scores_df = inputs.read_scores(spark, data_dir)
    reviews_df = REVIEWS.needing("parent_asin").read(spark, data_dir)
    return evaluation.product_ranking_quality(
        scores_df, reviews_df, _BY_MODEL, shown=shown
    )


def export_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's six metrics and four confusion counts as a flat JSON object, overwriting existing files."""
    metrics_df = evaluation.evaluate(inputs.read_scores(spark, data_dir), _BY_MODEL)
    return write_table(
        metrics_df,
        resolve_output_dir(spark, output_dir, "model_metrics"),
        file_format="json",
    )
