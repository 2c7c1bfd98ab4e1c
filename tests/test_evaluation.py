"""Test classifier metrics against hand-computed values and MLlib evaluators."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col

from reviewlens.operators import evaluation
from reviewlens.plans.evaluation import export_metrics_json
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, create_df, settings


def make_scores_df(spark, positives, negatives):
    rows = [(1.0, score) for score in positives] + [(0.0, score) for score in negatives]
    return create_df(spark, rows, "is_helpful double, probability double")


def compute_mllib_metrics(predictions_df) -> list[float]:
    binary_eval = BinaryClassificationEvaluator(labelCol="is_helpful", numBins=0)
    multiclass_eval = MulticlassClassificationEvaluator(labelCol="is_helpful")
    metric_specs = [(binary_eval, "areaUnderROC"), (binary_eval, "areaUnderPR")]
    metric_specs += [
        (multiclass_eval, name)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    return [
        evaluator.setMetricName(name).evaluate(predictions_df)
        for evaluator, name in metric_specs
    ]


def test_metrics_on_margins_match_hand_computed_values(spark):
    result = evaluation.evaluate(
        make_scores_df(spark, [3.0, 2.0, -0.5], [1.0, -1.0]), threshold=0.0
    )
    pr_auc = 1 / 3 + 1 / 3 + (2 / 3 + 3 / 4) / 2 / 3
    assert_same_rows(result, [(5 / 6, pr_auc, 0.6, 0.6, 0.6, 0.6, 2, 1, 1, 1)])


def test_metrics_match_mllib(spark):
    rng = random.Random(8)
    positives = [round(rng.betavariate(3, 2), 2) for _ in range(150)]
    scored_df = make_scores_df(
        spark, positives, [round(rng.random(), 2) for _ in range(600)]
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        actual = evaluation.evaluate(scored_df).first()
    predictions_df = scored_df.toDF("is_helpful", "rawPrediction")
    predictions_df = predictions_df.withColumn(
        "prediction", (col("rawPrediction") > 0.5).cast("double")
    )
    assert [actual[name] for name in evaluation.METRIC_COLUMNS] == pytest.approx(
        compute_mllib_metrics(predictions_df)
    )


def test_classifier_output_is_evaluated_at_model_threshold(spark):
    rng = random.Random(9)
    train_df = make_scores_df(
        spark,
        [rng.gauss(1, 1) for _ in range(100)],
        [rng.gauss(0, 1) for _ in range(300)],
    )
    train_df = train_df.select(
        "is_helpful", array_to_vector(array("probability")).alias("features")
    )
    predictions_df = (
        LogisticRegression(labelCol="is_helpful", threshold=0.2)
        .fit(train_df)
        .transform(train_df)
    )
    actual = evaluation.evaluate(predictions_df).first()
    assert [actual[name] for name in evaluation.METRIC_COLUMNS] == pytest.approx(
        compute_mllib_metrics(predictions_df)
    )
    assert (
        evaluation.confusion_counts(
            predictions_df.select("is_helpful", "prediction")
        ).first()
        == actual[-4:]
    )
    assert (
        evaluation.confusion_counts(predictions_df, threshold=0.5).first().tp
        < actual.tp
    )


def test_sparse_score_vectors_are_read_by_position(spark):
    raw_predictions = [
        Vectors.sparse(2, {1: 7.0}),
        Vectors.sparse(2, {0: 9.0}),
        Vectors.dense(3.0, -3.0),
    ]
    rows = zip([1.0, 1.0, 0.0], raw_predictions, [1.0, 0.0, 0.0])
    scored_df = spark.createDataFrame(
        rows, ["is_helpful", "rawPrediction", "prediction"]
    )
    assert evaluation.evaluate(scored_df).select(
        "auc_roc", *evaluation.CONFUSION_COLUMNS
    ).first() == (1.0, 1, 1, 0, 1)


@pytest.mark.parametrize("swapped", [False, True])
def test_auc_interval_matches_pairwise_estimate_clipped_to_unit_range(spark, swapped):
    class_scores = [[0.9, 0.8, 0.4], [0.4, 0.5, 0.1]][:: -1 if swapped else 1]
    concordance = (np.sign(np.subtract.outer(*class_scores)) + 1) / 2
    auc = concordance.mean()
    std_error = math.sqrt(
        sum(concordance.mean(axis).var(ddof=1) / 3 for axis in (0, 1))
    )
    bounds = (
        (0.0, auc + 1.959964 * std_error)
        if swapped
        else (auc - 1.959964 * std_error, 1.0)
    )
    assert evaluation.roc_area_intervals(
        make_scores_df(spark, *class_scores)
    ).first() == pytest.approx((3, 3, auc, std_error, *bounds))


def test_auc_interval_is_null_without_two_rows_per_class(spark):
    assert_same_rows(
        evaluation.roc_area_intervals(make_scores_df(spark, [0.9], [0.1, 0.2])),
        [(1, 2, 1.0, None, None, None)],
    )


@pytest.mark.parametrize("ids", [(1, 2, 3, 4), (4, 3, 2, 1)])
def test_ranking_metrics_average_over_ties_regardless_of_id_order(spark, ids):
    labels = (1, 0, 0, 0)
    scores_by_model = {
        "flat": (0.5, 0.5, 0.5, 0.5),
        "tied_second": (0.5, 0.9, 0.5, 0.1),
    }
    rows = [
        (model, *row, 0)
        for model, scores in scores_by_model.items()
        for row in zip(ids, labels, scores)
    ]
    log_df = create_df(
        spark,
        rows,
        "model string, review_id long, is_helpful int, probability double, scored_at long",
    )
    reviews_df = create_df(
        spark,
        [(review_id, "P1") for review_id in ids],
        "review_id long, parent_asin string",
    )
    rank2_discount = 1 / math.log2(3)
    expected = [
        ("flat", 1, (1 + rank2_discount + 0.5) / 4, 0.25, 0.25),
        ("tied_second", 1, (rank2_discount + 0.5) / 2, 0.0, 0.25),
    ]
    assert_same_rows(
        evaluation.product_ranking_quality(log_df, reviews_df, ["model"]), expected
    )


@pytest.mark.parametrize(
    ("positives", "negatives", "areas"),
    [
        ([], [0.2, 0.9], (0.0, 0.0)),
        ([0.2, 0.9], [], (1.0, 1.0)),
        ([0.4], [0.4] * 3, (0.5, 0.25)),
        ([], [], (0.0, 0.0)),
    ],
)
def test_auc_handles_single_class_constant_scores_and_empty_input(
    spark, positives, negatives, areas
):
    result = evaluation.curve_areas(make_scores_df(spark, positives, negatives))
    assert_same_rows(result, [(len(positives), len(negatives), *areas)])


def test_roc_curve_starts_at_origin_and_merges_ties(spark):
    curve_df = evaluation.roc_curve(
        make_scores_df(spark, [0.9, 0.5], [0.5, 0.0, -0.0, 0.0])
    )
    assert_same_rows(
        curve_df, [(None, 0.0, 0.0), (0.9, 0.0, 0.5), (0.5, 0.25, 1.0), (0.0, 1.0, 1.0)]
    )


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    result = evaluation.best_f1_threshold(make_scores_df(spark, [0.9, 0.1], [0.6, 0.5]))
    assert_same_rows(result, [(0.9, 1, 0, 1, 1.0, 0.5, 2 / 3)])


def test_export_metrics_writes_flat_json_and_overwrites_previous_output(
    spark, odd_dir, small_dir, tmp_path
):
    export_metrics_json(spark, small_dir, str(tmp_path))
    returned = export_metrics_json(spark, odd_dir, str(tmp_path)).collect()
    stored = [
        json.loads(line)
        for path in tmp_path.rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(stored, key=lambda metrics: metrics["model_name"]) == [
        row.asDict() for row in sorted(returned)
    ]
