"""End-to-end jobs: the dashboard export, the prediction study and the full helpfulness study."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reviewlens.defaults import SAMPLE_SIZE
from reviewlens.functions.numeric import total
from reviewlens.models.validation import holdout_evaluation
from reviewlens.operators import reports
from reviewlens.operators.cleaning import (
    clean_reviews,
    enrich_reviews,
    filter_training_rows,
)
from reviewlens.operators.evaluation import CONFUSION_COLUMNS, METRIC_COLUMNS
from reviewlens.operators.keywords import keyword_analysis
from reviewlens.operators.quality import stage_row_counts
from reviewlens.operators.summary import DASHBOARD_DIMENSIONS, summarize
from reviewlens.operators.terms import with_terms
from reviewlens.plans import inputs
from reviewlens.runtime import (
    resolve_output_dir,
    map_concurrently,
    materialize,
    repartition_if_small,
)
from reviewlens.sources.files import join_path, exists
from reviewlens.sources.landing import land_tables
from reviewlens.sources.sinks import write_csv_report, write_json_report, write_table
from reviewlens.sources.tables import PRODUCTS, REVIEWS, STOP_WORDS
from reviewlens.stores import stored_samples

log = logging.getLogger(__name__)

# Dashboard exports: report name -> (sort columns, columns to drop).
_DASHBOARD_FILES = {
    "helpfulness_by_price_tier": (["price_quartile"], []),
    "rating_by_verified": (["verified_purchase", "rating"], []),
    "temporal_trends": (["year_month"], []),
    "helpfulness_by_text_length": (["avg_text_length"], []),
    "helpfulness_by_rating": (["rating"], []),
    "photo_impact": (["has_images"], ["avg_text_length"]),
    "yearly_satisfaction": (["review_year"], ["helpful_rate"]),
}

_BUNDLE_COLUMNS = (
    "report",
    "row_no",
    "verified_purchase",
    "rating",
    "price_quartile",
    "year_month",
    "text_length_bin",
    "has_images",
    "review_year",
    "review_count",
    "helpful_rate",
    "avg_helpful_votes",
    "avg_text_length",
    "avg_rating",
    "monthly_count",
    "monthly_helpful_rate",
    "prev_month_count",
    "rolling_3mo_avg",
)

# Columns that hold the number of reviews a study output is based on.
_COVERAGE_COLUMNS = ("review_count", "monthly_count", "eligible_rows")


def _report_builders(
    raw_reviews: DataFrame, products: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return the eight report builders by name. All but the price tier report share one scan of the reviews."""
    summary = materialize(summarize(enrich_reviews(raw_reviews), *DASHBOARD_DIMENSIONS))
    log.info("%d clean reviews", summary.agg(total("review_count")).first()[0])
    return {
        "helpfulness_by_price_tier": lambda: reports.helpfulness_by_price_tier(
            clean_reviews(raw_reviews), products, key_profile=raw_reviews
        ),
        "rating_by_verified": lambda: reports.rating_by_verified(summary),
        "rating_by_purchase_type": lambda: reports.rating_by_purchase_type(summary),
        "temporal_trends": lambda: reports.temporal_trends(summary),
        "helpfulness_by_text_length": lambda: reports.helpfulness_by_text_length(
            summary
        ),
        "helpfulness_by_rating": lambda: reports.helpfulness_by_rating(summary),
        "photo_impact": lambda: reports.photo_impact(summary),
        "yearly_satisfaction": lambda: reports.yearly_satisfaction(summary),
    }


def report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dashboard's seven CSV reports from the full input and return the written rows.

    Inputs are landed in ``raw`` unless already present, so a restart does not need the source.
    Each file in ``reports`` is replaced only after its new version is fully written.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    builders = _report_builders(
        *land_tables(spark, [REVIEWS, PRODUCTS], data_dir, join_path(base_dir, "raw"))
    )

    def export_report(name: str) -> DataFrame:
        sort_columns, drop_columns = _DASHBOARD_FILES[name]
        report_df = write_csv_report(
            builders[name]().drop(*drop_columns),
            join_path(base_dir, "reports"),
            name,
            sort_columns,
        )
        log.info("%s.csv: %d rows", name, report_df.count())
        return report_df.withColumn("report", lit(name))

    report_dfs = map_concurrently(spark, export_report, _DASHBOARD_FILES)
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(*_BUNDLE_COLUMNS)


def _evaluate_and_save(reviews: DataFrame, output_dir: str) -> DataFrame:
    result = materialize(holdout_evaluation(reviews))
    write_json_report(
        result.select(*METRIC_COLUMNS, *CONFUSION_COLUMNS),
        join_path(output_dir, "metrics"),
        "classification_metrics",
    )
    return result


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the text classifier on 80% of the reviews, test it on the rest, and save its metrics as JSON."""
    return _evaluate_and_save(
        inputs.read_training_documents(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def helpfulness_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample: bool = False,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Run all reports, the keyword analysis and the classifier, and return a summary of the outputs.

    With ``sample``, use a persisted sample of the reviews; the catalogue is never sampled. Both modes
    share the landed inputs but write to separate ``sample`` and ``full`` directories to avoid mixing results.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    landing_dir = join_path(base_dir, "raw")
    tables = [REVIEWS, PRODUCTS]
    if any(
        exists(spark, STOP_WORDS.path(directory))
        for directory in (landing_dir, data_dir)
    ):
        tables.append(STOP_WORDS)
    raw_reviews, products, *_ = land_tables(spark, tables, data_dir, landing_dir)
    if sample:
        raw_reviews = stored_samples(
            raw_reviews, join_path(base_dir, "samples"), [sample_size]
        )[sample_size]
    results_dir = join_path(base_dir, "sample" if sample else "full")
    documents = with_terms(
        clean_reviews(repartition_if_small(raw_reviews)),
        inputs.stop_words(spark, landing_dir),
    )

    stage_counts = write_table(
        stage_row_counts(raw_reviews, products),
        join_path(results_dir, "stage_row_counts"),
    )
    log.info("Rows by stage: %s", stage_counts.first().asDict())
    builders = {
        "train_and_evaluate": lambda: _evaluate_and_save(
            filter_training_rows(documents), results_dir
        ),
        "keyword_analysis": lambda: keyword_analysis(documents),
        **_report_builders(raw_reviews, products),
    }

    def write_and_summarize(name: str) -> DataFrame:
        output_df = write_table(builders[name](), join_path(results_dir, name))
        reviews_covered = next(
            (
                total(column)
                for column in _COVERAGE_COLUMNS
                if column in output_df.columns
            ),
            lit(None),
        )
        return output_df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            reviews_covered.cast("long").alias("reviews_covered"),
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, write_and_summarize, builders)
    )
