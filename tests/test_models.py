"""Test fitted models against a brute-force solver and on held-out data."""

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from reviewlens.models.classifier import INTERCEPT
from reviewlens.operators.cleaning import with_date_columns
from reviewlens.operators.evaluation import CONFUSION_COLUMNS, METRIC_COLUMNS, evaluate
from reviewlens.plans import factors, inputs, models, preparation, products_sql, studies
from reviewlens.runtime import map_concurrently
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import REVIEWS, SAVED_MODEL
from tests import brute_force
from tests.odd_tables import MS_PER_DAY, NEW_YEAR_2024_MS, make_review, write_all_tables
from tests.support import assert_same_rows, run_sql

SCORING_JOBS = [
    models.score_reviews,
    models.class_weighted_model,
    models.structured_feature_model,
]


@pytest.fixture(scope="module")
def plain_scores(spark, medium_dir):
    return models.score_reviews(spark, medium_dir).toPandas()


def held_out_auc(scored_df) -> float:
    test_df = scored_df[scored_df.split == "test"]
    return brute_force.compute_roc_auc(test_df.is_helpful, test_df.probability)


def held_out_recall(scored_df) -> float:
    return scored_df[
        (scored_df.split == "test") & (scored_df.is_helpful == 1)
    ].prediction.mean()


def brute_force_margins(train_df, test_df, vocab_size, reg_param=0.01):
    vocabulary = brute_force.build_vocabulary(train_df.terms, vocab_size)
    features = brute_force.tfidf_matrix(train_df.terms, vocabulary)
    coefficients, intercept = brute_force.fit_by_newton(
        features, train_df.is_helpful.to_numpy(), reg_param
    )
    return (
        brute_force.tfidf_matrix(test_df.terms, vocabulary) @ coefficients + intercept
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_fitted_model_loss_is_close_to_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_df = preparation.training_rows(spark, data_dir).toPandas()
    stop_words = frozenset(
        row.word for row in inputs.stop_words(spark, data_dir).collect()
    )
    documents = [brute_force.extract_terms(text, stop_words) for text in train_df.text]
    vocabulary = brute_force.build_vocabulary(documents)
    features = brute_force.tfidf_matrix(documents, vocabulary)
    labels = train_df.is_helpful.to_numpy()

    model = (
        models.train_helpfulness_model(spark, data_dir).toPandas().set_index("feature")
    )
    assert model.idf.to_dict() == pytest.approx({**vocabulary, INTERCEPT: 1.0})
    fitted_params = (
        model.coefficient[list(vocabulary)].to_numpy(),
        model.coefficient[INTERCEPT],
    )
    min_loss = brute_force.penalised_loss(
        features, labels, *brute_force.fit_by_newton(features, labels)
    )
    assert brute_force.penalised_loss(
        features, labels, *fitted_params
    ) == pytest.approx(min_loss, rel=0.005)


def test_scores_are_calibrated_and_generalize_to_test_set(
    spark, medium_dir, plain_scores
):
    split_df = preparation.train_test_split(spark, medium_dir).withColumn(
        "is_helpful", col("is_helpful").cast("int")
    )
    assert_same_rows(plain_scores[split_df.columns].itertuples(index=False), split_df)
    assert np.allclose(plain_scores.probability, 1 / (1 + np.exp(-plain_scores.margin)))
    assert (plain_scores.prediction == (plain_scores.probability > 0.5)).all()
    train_df = plain_scores[plain_scores.split == "train"]
    assert train_df.probability.mean() == pytest.approx(
        train_df.is_helpful.mean(), abs=0.01
    )
    assert held_out_auc(plain_scores) >= 0.70


def test_train_and_evaluate_returns_and_saves_test_metrics(
    spark, medium_dir, plain_scores, tmp_path
):
    result = studies.train_and_evaluate(spark, medium_dir, str(tmp_path)).first()
    test_df = plain_scores[plain_scores.split == "test"]
    assert result[:4] == (
        len(plain_scores),
        plain_scores.is_helpful.sum(),
        len(plain_scores) - len(test_df),
        len(test_df),
    )
    assert result[4:] == pytest.approx(
        tuple(evaluate(spark.createDataFrame(test_df)).first()), abs=1e-4
    )
    saved_metrics = json.loads(
        (tmp_path / "metrics" / "classification_metrics.json").read_text()
    )
    assert saved_metrics == {
        name: result[name] for name in (*METRIC_COLUMNS, *CONFUSION_COLUMNS)
    }


def test_class_weights_improve_recall(spark, medium_dir, plain_scores):
    weighted_scores = models.class_weighted_model(spark, medium_dir).toPandas()
    class_means = (
        weighted_scores[weighted_scores.split == "train"]
        .groupby("is_helpful")
        .probability.mean()
    )
    assert class_means.mean() == pytest.approx(0.5, abs=0.02)
    assert held_out_auc(weighted_scores) >= 0.70
    assert held_out_recall(weighted_scores) > held_out_recall(plain_scores)


def test_structured_features_use_min_price_without_duplicating_rows(
    spark, medium_dir, plain_scores
):
    scored_df = models.structured_feature_model(spark, medium_dir)
    price_query = f"""SELECT review_id, price_numeric FROM reviews LEFT JOIN ({products_sql.PRODUCT_SCORECARD})
        USING (parent_asin) WHERE text <> '' AND rating IS NOT NULL"""
    assert_same_rows(
        scored_df.select("review_id", "price_numeric"), run_sql(medium_dir, price_query)
    )
    assert held_out_auc(scored_df.toPandas()) >= held_out_auc(plain_scores)


def test_structured_model_uses_rating_and_treats_nan_as_zero(spark, tmp_path):
    rows = [
        make_review(n, rating=float(n % 5 + 1), helpful_vote=int(n % 5 < 2))
        for n in range(60)
    ]
    data_dir = write_all_tables(
        tmp_path,
        {
            "reviews": [
                *rows,
                make_review(60, rating=0.0),
                make_review(61, rating=math.nan),
            ]
        },
    )
    score_by_id = {
        row.review_id: row.probability
        for row in models.structured_feature_model(spark, data_dir).collect()
    }
    assert (
        score_by_id[61]
        == score_by_id[60]
        > score_by_id[0]
        == score_by_id[5]
        > score_by_id[4]
    )


@pytest.mark.parametrize("job", SCORING_JOBS)
def test_held_out_rows_do_not_leak_into_training(spark, small_dir, tmp_path, job):
    split_rows = preparation.train_test_split(spark, small_dir).collect()
    held_out_ids = {row.review_id for row in split_rows if row.split == "test"}
    rows = pq.read_table(REVIEWS.path(small_dir)).to_pylist()
    overrides = {"text": "leak " * 9, "helpful_vote": 3, "rating": 1.0}
    modified_rows = [
        {**row, **overrides} if row["review_id"] in held_out_ids else row
        for row in rows
    ]
    before_df, after_df = (
        job(spark, write_all_tables(tmp_path / name, {"reviews": reviews})).where(
            "split = 'train'"
        )
        for name, reviews in (("before", rows), ("after", modified_rows))
    )
    assert_same_rows(after_df, before_df, tolerance=1e-6)


def test_best_hyperparameters_meet_minimum_auc(spark, medium_dir):
    result = models.tune_model(spark, medium_dir).toPandas()
    assert len(result) == 18
    assert result.mean_auc[result.is_best].min() >= 0.75


def test_backtest_metrics_are_null_when_train_or_test_set_lacks_a_class(
    spark, tmp_path
):
    votes_by_years_ago = {5: [0, 1], 1: [0, 1, 1], 0: [0]}
    rows = [
        make_review(
            10 * years_ago + n,
            timestamp=NEW_YEAR_2024_MS - 360 * MS_PER_DAY * years_ago,
            text=("poor", "good")[vote],
            helpful_vote=vote,
        )
        for years_ago, votes in votes_by_years_ago.items()
        for n, vote in enumerate(votes)
    ]
    result = models.backtest_by_year(
        spark,
        write_all_tables(
            tmp_path, {"reviews": [*rows, make_review(99, timestamp=None)]}
        ),
    )
    assert_same_rows(
        result,
        [
            (2019, 0, 2, 1, None, None),
            (2023, 2, 3, 2, 1.0, 1.0),
            (2024, 5, 1, 0, None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_odds_ratios_match_row_level_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """SELECT ln(1 + length(text)) AS log_length, rating, coalesce(len(images), 0) > 0 AS has_images,
            verified_purchase IS TRUE AS verified, coalesce(helpful_vote, 0) >= 1 AS label
        FROM reviews WHERE text IS NOT NULL AND rating BETWEEN 1 AND 5"""
    features_df = run_sql(data_dir, query).to_pandas().astype(float)
    labels = features_df.pop("label").to_numpy()
    coefficients, _ = brute_force.fit_by_newton(features_df.to_numpy(), labels)
    expected = zip(
        features_df.columns,
        np.exp(coefficients),
        np.exp(coefficients * features_df.std()),
    )
    assert_same_rows(
        factors.driver_regression(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("votes", "ratio"), [([0, 1], 1.0), ([0, 0], None), ([], None)]
)
def test_odds_ratios_handle_constant_features_and_single_class(
    spark, tmp_path, votes, ratio
):
    data_dir = write_all_tables(
        tmp_path,
        {
            "reviews": [
                make_review(n, helpful_vote=vote) for n, vote in enumerate(votes)
            ]
        },
    )
    assert_same_rows(
        factors.driver_regression(spark, data_dir).drop("feature"), [(ratio, ratio)] * 4
    )


DEGENERATE_REVIEWS = {
    "no_rows": [],
    "one_class": [make_review(n) for n in range(12)],
    "no_terms": [
        make_review(n, text=" ", helpful_vote=int(n % 3 == 0)) for n in range(12)
    ],
}


@pytest.mark.parametrize("case", DEGENERATE_REVIEWS)
def test_training_jobs_handle_degenerate_input(spark, tmp_path, case):
    num_rows = len(DEGENERATE_REVIEWS[case])
    data_dir = write_all_tables(tmp_path, {"reviews": DEGENERATE_REVIEWS[case]})
    checks_by_job = {
        models.tune_model: lambda rows: [row.eligible_rows for row in rows]
        == [num_rows] * 18,
        models.train_helpfulness_model: lambda rows: rows[-1].feature == INTERCEPT,
        models.backtest_by_year: lambda rows: all(row.auc_roc is None for row in rows),
        models.oversampled_model: lambda rows: all(
            row.train_rows + row.test_rows == num_rows for row in rows
        ),
        models.review_topics: lambda rows: sum(row.review_count for row in rows)
        == num_rows,
        studies.train_and_evaluate: lambda rows: [row.eligible_rows for row in rows]
        == [num_rows],
        **dict.fromkeys(
            SCORING_JOBS,
            lambda rows: sum(0 <= row.probability <= 1 for row in rows) == num_rows,
        ),
    }
    results = map_concurrently(
        spark, lambda job: job(spark, data_dir).collect(), checks_by_job
    )
    for (job, is_valid), rows in zip(checks_by_job.items(), results):
        assert is_valid(rows), job.__name__
