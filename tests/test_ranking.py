"""Test that range-partitioned operators match the equivalent global window functions."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, ntile, row_number

from reviewlens.operators import ranking
from reviewlens.operators.ranking import (
    weighted_ntile,
    with_running_totals,
    top_n_per_group,
)
from reviewlens.operators.skew import replicate_rows
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

SCHEMA = "shop string, price double, id long, copies long"


@pytest.fixture(
    autouse=True, params=["false", "true"], ids=["many_ranges", "one_range"]
)
def range_count(spark, request):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": request.param}
    ):
        yield


@pytest.fixture
def offers(spark):
    """Build skewed data with a dominant shop, a dominant price and one row holding a third of all copies."""
    rng = random.Random(3)
    shops = ["big"] * 30 + [None] * 8 + [f"shop{n}" for n in range(12)]
    prices = [9.99] * 6 + [None, math.nan, math.inf, 0.0, 1.5, 20.0]
    rows = [
        (rng.choice(shops), rng.choice(prices), n, rng.choice((1, 1, 3)))
        for n in range(300)
    ]
    return create_df(
        spark, [*rows, ("big", 9.99, 300, 250), ("lone", 1.0, 301, 1)], SCHEMA
    ).repartition(5)


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_running_totals_match_window_sums(offers, within):
    window = Window.partitionBy(*within)
    expected = offers.select(
        "*",
        F.sum("copies").over(window.orderBy("price", "id")),
        F.sum("copies").over(window),
    )
    assert_same_rows(
        with_running_totals(offers, ["price", "id"], ["copies"], within=within),
        expected,
    )


@pytest.mark.parametrize(
    ("tiers", "within"), [(4, []), (7, []), (1, []), (4, ["shop"])]
)
def test_weighted_ntile_matches_window_ntile(offers, tiers, within):
    window = Window.partitionBy(*within).orderBy("price", "id")
    expected = replicate_rows(offers, "copies").select(
        "shop", "price", "id", ntile(tiers).over(window)
    )
    tiered_df = weighted_ntile(offers, ["price", "id"], "copies", tiers, within=within)
    assert_same_rows(
        replicate_rows(tiered_df, "copies").select("shop", "price", "id", "tier"),
        expected,
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(10, [3, 3, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_weighted_ntile_splits_identical_rows_with_larger_tiers_first(
    spark, count, sizes
):
    tiered_df = weighted_ntile(
        create_df(spark, [("a", 1.0, 1, 1)] * count, SCHEMA), ["price"], "copies", 4
    )
    assert_same_rows(tiered_df.select("tier", "copies"), enumerate(sizes, 1))


@pytest.mark.parametrize(
    ("within", "threshold"), [(["shop"], "1000"), (["shop"], "2"), ([], "1000")]
)
def test_top_n_per_group_matches_row_number_filter(spark, offers, within, threshold):
    order_by = [desc("price"), "id"]
    ranked_df = offers.withColumn(
        "rank", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_same_rows(
            top_n_per_group(offers, within, order_by, 5),
            [row for row in ranked_df.collect() if row.rank <= 5],
        )


def test_top_n_per_group_applies_partial_limit_before_shuffle(offers):
    plan = get_physical_plan(top_n_per_group(offers, ["shop"], ["id"], 5))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 5, Partial"
    )


def test_large_top_n_with_many_partitions_uses_multilevel_merge(
    spark, offers, monkeypatch
):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        plan = get_physical_plan(top_n_per_group(offers, ["shop"], ["id"], 5000))
    assert re.findall(r", (\d+)\) as int\) AS _slice", plan) == ["100", "20000"]

    expected = top_n_per_group(offers, ["shop"], ["id"], 5).collect()
    monkeypatch.setattr(ranking, "_ROWS_PER_MERGE", 10)
    assert_same_rows(top_n_per_group(offers, ["shop"], ["id"], 5), expected)
