"""Test that results are unchanged when Spark recomputes part of a shuffle, e.g. after executor loss."""

import pytest

from reviewlens.plans import evaluation, ingest, models, preparation, text
from reviewlens.sources.tables import REVIEWS, SCORE_LOG
from tests.odd_tables import ALL_TABLES, make_edge_case_rows, write_rows
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    simulate_shuffle_output_loss,
    settings,
)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write the edge-case tables, splitting each large table across multiple files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    rows_by_table = make_edge_case_rows()
    for table in ALL_TABLES:
        num_files = 4 if table in (REVIEWS, SCORE_LOG) else 1
        for part in range(num_files):
            write_rows(
                data_dir / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows_by_table[table.name][part::num_files],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        preparation.attach_products,
        preparation.priced_reviews,
        evaluation.roc_curve,
        text.keyword_analysis,
        models.structured_feature_model,
        lambda spark, data_dir: ingest.sample_reviews(spark, data_dir, size=200),
    ],
)
def test_job_recovers_from_shuffle_output_loss_without_caching(
    spark, scattered_dir, job
):
    with settings(spark, FORCE_SHUFFLE_CONF):
        cached_before = set(spark._jsc.getPersistentRDDs())
        result = job(spark, scattered_dir)
        expected = result.collect()
        assert set(spark._jsc.getPersistentRDDs()) <= cached_before
        assert simulate_shuffle_output_loss(spark) > 0
        assert_same_rows(result.collect(), expected)
