"""Tests that hot keys are detected and redistributed without changing results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from reviewlens.operators import skew
from reviewlens.operators.catalogue import attach_products
from reviewlens.operators.skew import (
    frequent_values,
    find_hot_keys,
    join_with_skew_handling,
    replicate_rows,
)
from reviewlens.plans import text, text_sql
from tests.odd_tables import make_review, write_all_tables
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.select(spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_fact", "hot_lookup"),
    [("a", "a"), ("a", "b"), (None, None), ("unlisted", "unused")],
)
def test_skew_join_matches_plain_join(spark, how, hot_fact, hot_lookup):
    fact_keys = [hot_fact] * 40 + ["a", "b", None, *map(str, range(60))]
    lookup_keys = [hot_lookup] * 20 + ["a", "b", None, "7", *map(str, range(0, 90, 2))]
    facts = create_df(
        spark, [(key, n % 3) for n, key in enumerate(fact_keys)], "key string, fact int"
    )
    lookup = create_df(
        spark,
        [(key, n % 7) for n, key in enumerate(lookup_keys)],
        "key string, detail int",
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(
            join_with_skew_handling(facts, lookup, "key", how),
            facts.join(lookup, "key", how),
        )


@pytest.mark.parametrize("hot_key", [5, None])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    key = when(col("id") % 3 == 0, col("id")).otherwise(hot_key)
    facts = spark.range(0, 9000, 1, 40).select(key.alias("key"))
    lookup = spark.range(9000).select(col("id").alias("key"))
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(facts.join(lookup, "key", "left")) > 0.66
        assert largest_task_share(join_with_skew_handling(facts, lookup, "key")) < 0.3


def test_hot_key_is_salted_for_single_partition_input_with_map_column(spark):
    facts = spark.range(0, 3000, 1, 1).select(
        create_map("id", "id").alias("tags"), lit("hot").alias("key"), "id"
    )
    lookup = create_df(
        spark, [(key,) for key in ("hot", *map(str, range(99)))], "key string"
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined = join_with_skew_handling(facts, lookup, "key", unique_lookup=True)
        assert joined.count() == 3000
        assert largest_task_share(joined) < 0.3


def test_salt_buckets_scale_with_shuffle_partitions_and_key_frequency(spark):
    row_id = col("id")
    keys = spark.range(100_000).select(
        when(row_id < 50, -1).when(row_id < 10_050, -2).otherwise(row_id).alias("key")
    )
    assert list(find_hot_keys(keys, "key").values()) == [[-2]]
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert find_hot_keys(keys, "key") == {32: [-1], 4096: [-2]}


def test_small_catalogue_is_broadcast_and_conflicting_columns_are_prefixed(spark):
    reviews = create_df(
        spark,
        [("P1", "Nice"), ("P2", "Poor"), (None, "Lost")],
        "parent_asin string, title string",
    )
    products = create_df(
        spark,
        [("P1", "Scarf"), ("P1", "Shawl"), (None, "Hat")],
        "parent_asin string, title string",
    )
    joined = attach_products(reviews, products)
    assert joined.columns == ["parent_asin", "title", "product_title"]
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    matched = [("P1", "Nice", "Scarf"), ("P1", "Nice", "Shawl")]
    assert_same_rows(joined, [*matched, ("P2", "Poor", None), (None, "Lost", None)])


def test_replicated_rows_are_numbered_consecutively_across_partitions(spark):
    replicated = replicate_rows(
        create_df(
            spark,
            [("few", 3), ("edge", 10_000), ("many", 300_001)],
            "name string, n long",
        ),
        "n",
    )
    copy_stats = replicated.groupBy("name").agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(
        copy_stats,
        [("few", 3, 3, 3), ("edge", *[10_000] * 3), ("many", *[300_001] * 3)],
    )
    assert largest_task_share(replicated) < 0.35


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    row_count, min_share = 200_000, 0.01
    value = when(col("id") % 2 == 0, -col("id")).otherwise(
        floor(1000 / (1 + pmod(F.hash("id"), 1000)))
    )
    values = spark.range(0, row_count, 1, 13).select(value.alias("value"))
    exact_counts = Counter(values.toArrow().column(0).to_pylist())
    result = frequent_values(values, "value", min_share).collect()
    assert {
        key for key, count in exact_counts.items() if count >= min_share * row_count
    } <= {row.value for row in result}
    for row in result:
        assert row.total_count == row_count
        assert exact_counts[row.value] >= min_share * row_count / 2
        assert (
            0
            <= row.estimated_count - exact_counts[row.value]
            <= min_share * row_count / 2
        )


def test_product_keywords_partition_count_scales_with_review_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "REVIEWS_PER_TASK", 20)
    rows = [
        make_review(
            n, parent_asin=f"P{n % 2 * n % 50}", text=f"soft w{n % 7} w{n % 11}"
        )
        for n in range(600)
    ]
    data_dir = write_all_tables(tmp_path, {"reviews": rows})
    result = text.product_keywords(spark, data_dir)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(result)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 600 / 20
    assert_matches_sql(result, data_dir, text_sql.PRODUCT_KEYWORDS)
