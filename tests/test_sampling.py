"""Tests for sampling, splits and folds: exact sizes, uniformity, and independence from partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from reviewlens.operators import sampling
from reviewlens.operators.sampling import (
    nested_samples,
    sample_exactly,
    assign_split,
    with_fold,
    with_split,
)
from reviewlens.plans import ingest, preparation, preparation_sql
from reviewlens.sources.tables import REVIEWS
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    settings,
)


@pytest.fixture
def population(spark):
    """Return 36,000 rows, a third of which are duplicates of review 0."""
    review_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(36_000).select(
        review_id.alias("review_id"), (review_id * 2).alias("payload")
    )


@pytest.mark.parametrize("size", [0, 1, 35_999, 36_000, 50_000])
def test_sample_has_exact_size_and_is_subset_of_input(population, size):
    sampled_counts = Counter(sample_exactly(population, size).collect())
    assert sampled_counts.total() == min(size, 36_000)
    assert sampled_counts <= Counter(population.collect())


def test_duplicate_rows_are_sampled_independently(population):
    sampled_ids = [row.review_id for row in sample_exactly(population, 2500).collect()]
    tolerance = 2 / math.sqrt(len(sampled_ids))
    assert sampled_ids.count(0) / len(sampled_ids) == pytest.approx(
        1 / 3, abs=tolerance
    )
    assert sum(key >= 18_000 for key in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(1 / 3, abs=tolerance)


def test_sample_depends_on_seed_but_not_on_partitioning(population):
    sample = sample_exactly(population, 300).collect()
    assert_same_rows(
        sample_exactly(population.orderBy(desc("review_id")).repartition(7), 300),
        sample,
    )
    assert set(sample_exactly(population, 300, seed=1).collect()) != set(sample)


def test_large_sample_path_matches_small_sample_path(spark, population, monkeypatch):
    expected = sample_exactly(population, 300).collect()
    monkeypatch.setattr(sampling, "_SMALL_SAMPLE", 10)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(sample_exactly(population, 300), expected)


def test_nested_samples_are_subsets_and_match_standalone_samples(population):
    samples = nested_samples(population, [300, 50_000, 2500, 300])
    small = samples[300].collect()
    large = samples[2500].collect()
    assert Counter(small) <= Counter(large) and samples[50_000] is population
    assert_same_rows(sample_exactly(population, 300), small)
    assert_same_rows(sample_exactly(population, 2500), large)


def test_sampling_is_independent_of_train_test_split(spark):
    sample = with_split(sample_exactly(spark.range(100_000).toDF("review_id"), 900))
    assert sample.where("split = 'test'").count() / 900 == pytest.approx(
        0.2, abs=2 / 30
    )


def test_split_weights_are_normalised_and_folds_are_balanced(spark):
    df = with_fold(
        with_split(
            spark.range(30_000).toDF("review_id"), train_weight=3, test_weight=1
        ),
        3,
    )
    sizes = {
        (row.split, row.fold): row["count"]
        for row in df.groupBy("split", "fold").count().collect()
    }
    expected = {
        (name, fold): size
        for name, size in (("train", 7500), ("test", 2500))
        for fold in (1, 2, 3)
    }
    assert sizes == pytest.approx(expected, rel=0.07)
    with pytest.raises(ValueError, match="weights"):
        assign_split(train_weight=0, test_weight=0)


def test_split_covers_training_rows_and_keeps_duplicates_together(spark, medium_dir):
    split_df = preparation.train_test_split(spark, medium_dir)
    assert_same_rows(
        split_df.drop("split"),
        run_sql(medium_dir, preparation_sql.TRAINING_ROWS).drop(["text"]),
    )
    reviews = split_df.distinct().toPandas()
    assert reviews.review_id.is_unique
    for _, label_group in reviews.groupby("is_helpful"):
        assert (label_group.split == "test").mean() == pytest.approx(
            0.2, abs=2 / math.sqrt(len(label_group))
        )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_stage_row_counts_match_stage_outputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stages = (
        ingest.scan_reviews,
        ingest.scan_products,
        preparation.clean_reviews,
        preparation.attach_products,
        preparation.priced_reviews,
        preparation.training_rows,
    )
    split_counts = Counter(
        row.split for row in preparation.train_test_split(spark, data_dir).collect()
    )
    expected = [stage(spark, data_dir).count() for stage in stages] + [
        split_counts["train"],
        split_counts["test"],
    ]
    assert_same_rows(ingest.stage_row_counts(spark, data_dir), [expected])


def test_landed_samples_contain_full_rows_and_are_not_rewritten(
    spark, odd_dir, tmp_path
):
    landed = ingest.land_review_sample(spark, odd_dir, str(tmp_path)).collect()
    reviews = REVIEWS.read(spark, odd_dir)
    assert Counter(row.sample_size for row in landed) == {
        500: 500,
        100_000: reviews.count(),
    }
    assert (
        REVIEWS.read(spark, str(tmp_path / "samples" / "size-500-seed-42"))
        .exceptAll(reviews)
        .isEmpty()
    )

    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(ingest.land_review_sample(spark, odd_dir, str(tmp_path)), landed)
    assert get_file_mtimes(tmp_path) == mtimes
