"""Every job that SQL can state returns what its statement returns, on ordinary, odd and empty tables."""

import pytest

from reviewlens.plans import (
    estimates,
    estimates_sql,
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    products,
    products_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
    text,
    text_sql,
)
from reviewlens.runtime import map_concurrently
from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql

SQL_BY_JOB = {
    studies.report_bundle: studies_sql.REPORT_BUNDLE,
    studies.helpfulness_study: studies_sql.HELPFULNESS_STUDY,
    ingest.scan_reviews: ingest_sql.SCAN_REVIEWS,
    ingest.scan_products: ingest_sql.SCAN_PRODUCTS,
    ingest.validate_inputs: ingest_sql.VALIDATE_INPUTS,
    ingest.land_reviews: ingest_sql.LAND_REVIEWS,
    ingest.land_products: ingest_sql.LAND_PRODUCTS,
    ingest.land_parquet: ingest_sql.LAND_PARQUET,
    ingest.merge_review_updates: ingest_sql.MERGE_REVIEW_UPDATES,
    ingest.refresh_monthly_report: ingest_sql.REFRESH_MONTHLY_REPORT,
    preparation.clean_reviews: preparation_sql.CLEAN_REVIEWS,
    preparation.review_calendar: preparation_sql.REVIEW_CALENDAR,
    preparation.text_length: preparation_sql.TEXT_LENGTH,
    preparation.text_length_bin: preparation_sql.TEXT_LENGTH_BIN,
    preparation.word_count: preparation_sql.WORD_COUNT,
    preparation.photo_flag: preparation_sql.PHOTO_FLAG,
    preparation.label_cohorts: preparation_sql.LABEL_COHORTS,
    preparation.training_rows: preparation_sql.TRAINING_ROWS,
    preparation.enriched_reviews: preparation_sql.ENRICHED_REVIEWS,
    preparation.parse_price: preparation_sql.PARSE_PRICE,
    preparation.attach_products: preparation_sql.ATTACH_PRODUCTS,
    preparation.priced_reviews: preparation_sql.PRICED_REVIEWS,
    reports.rating_by_verified: reports_sql.RATING_BY_VERIFIED,
    reports.rating_by_purchase_type: reports_sql.RATING_BY_PURCHASE_TYPE,
    reports.helpfulness_by_price_tier: reports_sql.HELPFULNESS_BY_PRICE_TIER,
    reports.helpfulness_by_text_length: reports_sql.HELPFULNESS_BY_TEXT_LENGTH,
    reports.helpfulness_by_rating: reports_sql.HELPFULNESS_BY_RATING,
    reports.photo_impact: reports_sql.PHOTO_IMPACT,
    reports.yearly_satisfaction: reports_sql.YEARLY_SATISFACTION,
    reports.temporal_trends: reports_sql.TEMPORAL_TRENDS,
    reports.monthly_running_trend: reports_sql.MONTHLY_RUNNING_TREND,
    reports.export_csv: reports_sql.EXPORT_CSV,
    products.kpi_scorecard: products_sql.KPI_SCORECARD,
    products.product_scorecard: products_sql.PRODUCT_SCORECARD,
    products.price_coverage: products_sql.PRICE_COVERAGE,
    products.category_price_tiers: products_sql.CATEGORY_PRICE_TIERS,
    products.store_monthly_trend: products_sql.STORE_MONTHLY_TREND,
    products.product_rating_drift: products_sql.PRODUCT_RATING_DRIFT,
    products.satisfaction_change_breakdown: products_sql.SATISFACTION_CHANGE_BREAKDOWN,
    products.top_critical_reviews: products_sql.TOP_CRITICAL_REVIEWS,
    factors.early_review_advantage: factors_sql.EARLY_REVIEW_ADVANTAGE,
    factors.reviewer_experience: factors_sql.REVIEWER_EXPERIENCE,
    factors.driver_subtotals: factors_sql.HELPFULNESS_SUBTOTALS,
    factors.driver_correlations: factors_sql.FEATURE_CORRELATIONS,
    factors.photo_lift_by_length: factors_sql.PHOTO_LIFT_BY_LENGTH,
    factors.aspect_helpfulness: factors_sql.ASPECT_HELPFULNESS,
    text.tokenize: text_sql.TOKENIZE,
    text.remove_stop_words: text_sql.REMOVE_STOP_WORDS,
    text.vocabulary: text_sql.VOCABULARY,
    text.idf_weights: text_sql.IDF_WEIGHTS,
    text.term_counts: text_sql.TERM_COUNTS,
    text.tfidf: text_sql.TFIDF,
    text.assemble_features: text_sql.ASSEMBLE_FEATURES,
    text.top_idf_terms: text_sql.TOP_IDF_TERMS,
    text.keyword_analysis: text_sql.KEYWORD_ANALYSIS,
    text.term_helpfulness_lift: text_sql.TERM_HELPFULNESS_LIFT,
    text.product_keywords: text_sql.PRODUCT_KEYWORDS,
    text.yearly_keywords: text_sql.YEARLY_KEYWORDS,
    models.score_with_saved_model: models_sql.SCORE_WITH_SAVED_MODEL,
    models.explain_scores: models_sql.EXPLAIN_SCORES,
    models.promising_unvoted_reviews: models_sql.PROMISING_UNVOTED_REVIEWS,
    models.model_term_coverage: models_sql.MODEL_TERM_COVERAGE,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.curve_areas: evaluation_sql.CURVE_AREAS,
    evaluation.roc_area_intervals: evaluation_sql.ROC_AREA_INTERVALS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.errors_by_text_length: evaluation_sql.ERRORS_BY_TEXT_LENGTH,
    evaluation.product_ranking_quality: evaluation_sql.PRODUCT_RANKING_QUALITY,
    evaluation.export_metrics_json: evaluation_sql.EXPORT_METRICS_JSON,
    estimates.approx_price_tiers: estimates_sql.APPROX_PRICE_TIERS,
    streams.stream_land_reviews: streams_sql.STREAM_LAND_REVIEWS,
    streams.stream_review_upserts: ingest_sql.MERGE_REVIEW_UPDATES,
    streams.stream_score_reviews: streams_sql.STREAM_SCORE_REVIEWS,
    streams.stream_temporal_trends: reports_sql.TEMPORAL_TRENDS,
    streams.stream_helpfulness_reports: streams_sql.STREAM_HELPFULNESS_REPORTS,
    streams.stream_category_report: streams_sql.STREAM_CATEGORY_REPORT,
    streams.stream_rating_alerts: streams_sql.STREAM_RATING_ALERTS,
    streams.stream_model_monitor: streams_sql.STREAM_MODEL_MONITOR,
}


@pytest.fixture(scope="module")
def table_sets(spark, medium_dir, odd_dir, empty_dir):
    """Each data folder with its session. The odd tables get the plans that large tables would."""
    wide = spark.newSession()
    for key, value in FORCE_SHUFFLE_CONF.items():
        wide.conf.set(key, value)
    return {medium_dir: spark, odd_dir: wide, empty_dir: spark.newSession()}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_a_job_returns_what_its_statement_returns(spark, table_sets, job):
    def check(data_dir):
        assert_matches_sql(
            job(table_sets[data_dir], data_dir), data_dir, SQL_BY_JOB[job]
        )

    map_concurrently(spark, check, table_sets)
