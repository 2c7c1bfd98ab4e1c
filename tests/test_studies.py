"""Tests for the outputs and restart behaviour of the end-to-end jobs and the CLI."""

import csv
import logging
import shutil
from pathlib import Path

import pytest

from reviewlens.cli import get_jobs, main
from reviewlens.plans import inputs, reports_sql, studies, text_sql
from reviewlens.sources.tables import PRODUCTS, REVIEWS, STOP_WORDS
from tests.odd_tables import make_review, write_rows
from tests.support import assert_matches_sql, assert_same_rows, get_file_mtimes

DASHBOARD_HEADERS = {
    "rating_by_verified": "verified_purchase,rating,review_count",
    "helpfulness_by_price_tier": "price_quartile,helpful_rate,avg_helpful_votes,review_count",
    "temporal_trends": "year_month,monthly_count,monthly_helpful_rate,prev_month_count,rolling_3mo_avg",
    "helpfulness_by_text_length": "text_length_bin,helpful_rate,avg_helpful_votes,avg_text_length,review_count",
    "helpfulness_by_rating": "rating,helpful_rate,avg_helpful_votes,review_count",
    "photo_impact": "has_images,helpful_rate,avg_helpful_votes,review_count",
    "yearly_satisfaction": "review_year,avg_rating,review_count",
}


def read_report_files(output_dir: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in output_dir.glob("reports/[!.]*")}


def test_dashboard_export_restarts_from_landed_inputs(
    spark, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "reviewlens"):
        assert (
            main(
                [
                    "report_bundle",
                    "--input",
                    small_dir,
                    "--output",
                    str(tmp_path),
                    "--show",
                    "0",
                ]
            )
            == 0
        )
    exported = read_report_files(tmp_path)
    landed_mtimes = get_file_mtimes(tmp_path / "raw")
    assert {name: text.splitlines()[0] for name, text in exported.items()} == {
        f"{name}.csv": header for name, header in DASHBOARD_HEADERS.items()
    }
    clean_count = sum(
        int(row["review_count"])
        for row in csv.DictReader(exported["photo_impact.csv"].splitlines())
    )
    assert {f"{clean_count} clean reviews", "photo_impact.csv: 2 rows"} <= set(
        caplog.messages
    )

    (tmp_path / "reports" / "photo_impact.csv").write_text("left by a stopped run")
    (tmp_path / "reports" / "temporal_trends.csv").unlink()
    studies.report_bundle(spark, str(tmp_path / "source_is_gone"), str(tmp_path))
    assert read_report_files(tmp_path) == exported
    assert get_file_mtimes(tmp_path / "raw") == landed_mtimes


def test_full_study_restarts_without_source_ignores_sample_and_overwrites_partial_outputs(
    spark, small_dir, tmp_path
):
    def read_counts(mode):
        return spark.read.parquet(str(tmp_path / mode / "stage_row_counts")).first()

    source = tmp_path / "source"
    write_rows(Path(STOP_WORDS.path(source)), STOP_WORDS, [{"word": "fits"}])
    for table in (REVIEWS, PRODUCTS):
        shutil.copy(table.path(small_dir), source)
    studies.helpfulness_study(
        spark, str(source), str(tmp_path), sample=True, sample_size=400
    )
    write_rows(
        tmp_path / "full" / "temporal_trends" / "part-00009.parquet",
        STOP_WORDS,
        [{"word": "stale"}],
    )
    result = studies.helpfulness_study(
        spark, str(tmp_path / "source_is_gone"), str(tmp_path)
    )
    full_outputs = {row.output_name: row for row in result.collect()}

    assert (read_counts("sample").raw_reviews, read_counts("full").raw_reviews) == (
        400,
        REVIEWS.read(spark, small_dir).count(),
    )
    assert read_counts("sample").raw_products == read_counts("full").raw_products
    assert full_outputs["photo_impact"].reviews_covered == read_counts("full").cleaned
    trend = spark.read.parquet(str(tmp_path / "full" / "temporal_trends"))
    assert_matches_sql(trend, small_dir, reports_sql.TEMPORAL_TRENDS)
    assert len(list(tmp_path.glob("*/metrics/classification_metrics.json"))) == 2
    keywords = spark.read.parquet(str(tmp_path / "full" / "keyword_analysis"))
    assert_matches_sql(keywords, str(source), text_sql.KEYWORD_ANALYSIS)


def test_missing_stop_list_logs_fallback_to_english(spark, tmp_path, caplog):
    assert inputs.stop_words(spark, str(tmp_path)).count() == 181
    assert "English stop list is used" in caplog.text


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["stream_score_reviews", "--input", "data"])
    assert "required: --output" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", ["report_bundle", "helpfulness_study", "validate_inputs"]
)
def test_invalid_schema_fails_job_before_writing(spark, tmp_path, capsys, job):
    write_rows(Path(REVIEWS.path(tmp_path)), REVIEWS, [make_review(1)])
    write_rows(Path(PRODUCTS.path(tmp_path)), STOP_WORDS, [])
    assert main([job, "--input", str(tmp_path), "--output", str(tmp_path / "out")]) == 1
    assert "column price is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_forwards_options_and_saves_result(spark, small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "vocabulary",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
                "--vocabulary-size",
                "3",
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "vocabulary.parquet"))
    assert_same_rows(
        output_df, get_jobs()["vocabulary"](spark, small_dir).filter("term_index < 3")
    )
    assert "total_count" in capsys.readouterr().out


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())
