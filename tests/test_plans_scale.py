"""Test the physical plan properties that job scalability depends on."""

import re

import pytest
from reviewlens.operators import keywords, skew
from reviewlens.plans import (
    estimates,
    evaluation,
    factors,
    ingest,
    models,
    preparation,
    products,
    reports,
    text,
)
from reviewlens.plans.models_sql import EXPLAIN_SCORES
from reviewlens.sources.tables import REVIEWS
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark):
    with settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def get_input_operators(plan: str, node: str) -> list[str]:
    """Return the child operator of each ``node`` in the plan, skipping projections."""
    lines = [line for line in plan.splitlines() if "- Project " not in line]
    return [child for parent, child in zip(lines, lines[1:]) if node in parent]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.rating_by_verified, {"verified_purchase"}),
        (reports.helpfulness_by_text_length, {"helpful_vote"}),
        (reports.temporal_trends, {"timestamp", "helpful_vote"}),
        (factors.driver_subtotals, {"images", "verified_purchase", "helpful_vote"}),
        (text.idf_weights, set()),
        (text.keyword_analysis, {"helpful_vote"}),
        (estimates.approx_review_reach, {"timestamp", "user_id", "parent_asin"}),
    ],
)
def test_report_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir, job, columns
):
    plan = get_physical_plan(job(spark, small_dir))
    assert get_scanned_columns(plan) == [{"text", "rating", *columns}]
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(text\)", plan)
    assert plan.count("split(") <= 1


@pytest.mark.parametrize(
    "job",
    [
        text.tokenize,
        text.remove_stop_words,
        text.tfidf,
        text.assemble_features,
        models.score_reviews,
        models.score_with_saved_model,
    ],
)
def test_text_is_tokenized_once_without_shuffles_or_python_udfs(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search(r"\bExchange|Python", plan)
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    "job",
    [
        preparation.priced_reviews,
        products.category_price_tiers,
        factors.early_review_advantage,
        factors.driver_correlations,
        evaluation.roc_curve,
        estimates.approx_price_tiers,
    ],
)
def test_ranking_shuffles_only_range_totals_to_single_partition(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    for shuffle_input in get_input_operators(plan, "SinglePartition"):
        assert re.search(r"HashAggregate\(keys=\[_range#\d+\]", shuffle_input)


@pytest.mark.parametrize(
    "job",
    [
        products.kpi_scorecard,
        products.product_scorecard,
        products.price_coverage,
        products.store_monthly_trend,
        ingest.stage_row_counts,
        ingest.validate_inputs,
    ],
)
def test_product_joins_shuffle_only_aggregated_rows(spark, small_dir, job):
    shuffle_inputs = get_input_operators(
        get_physical_plan(job(spark, small_dir)), "Exchange"
    )
    assert shuffle_inputs and all("HashAggregate" in line for line in shuffle_inputs)


@pytest.mark.parametrize(
    "job",
    [
        reports.yearly_satisfaction,
        products.product_rating_drift,
        products.satisfaction_change_breakdown,
    ],
)
def test_start_year_filter_is_pushed_down(spark, small_dir, job):
    assert "GreaterThanOrEqual(timestamp,1356998400000)" in get_physical_plan(
        job(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("job", "module", "steps"),
    [
        (text.yearly_keywords, keywords, ["term_statistics"]),
    ],
)
def test_each_tokenizing_step_scans_once_with_year_filter_pushdown(
    spark, small_dir, monkeypatch, job, module, steps
):
    plans = []

    def capture_input_plan(step):
        return lambda df, *args: plans.append(get_physical_plan(df)) or step(df, *args)

    for name in steps:
        monkeypatch.setattr(module, name, capture_input_plan(getattr(module, name)))
    job(spark, small_dir)
    assert [len(get_scanned_columns(plan)) for plan in plans] == [1] * len(steps)
    assert all(
        re.search(r"(LessThan|GreaterThanOrEqual)\(timestamp,", plan) for plan in plans
    )


def test_explain_scores_avoids_shuffle_by_term_and_scales_partitions_with_row_count(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(skew, "REVIEWS_PER_TASK", 50)
    result = models.explain_scores(spark, small_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", get_physical_plan(result)
    )
    assert len(shuffles) == 2 and not any("term" in keys for keys, _ in shuffles)
    assert (
        min(int(num_partitions) for _, num_partitions in shuffles)
        >= REVIEWS.read(spark, small_dir).count() / 50
    )
    assert_matches_sql(result, small_dir, EXPLAIN_SCORES)
