"""Ranks, running totals and equal-sized tiers that scale to groups of any size.

A SQL window sorts each group in a single task. This module instead range-partitions rows into roughly equal
key ranges, processes each independently, and takes cumulative offsets from a small table of range totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from reviewlens.functions.numeric import integer_divide
from reviewlens.operators.skew import salt
from reviewlens.runtime import materialize, get_shuffle_parallelism

_RANGE_COLUMN = "_range"
_ROWS_PER_MERGE = 1_000_000


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class _RangePartitionedRows:
    """Rows with unique keys, range-partitioned by sort order into at most one range per shuffle partition.

    For each column in ``sum_cols``, ``rows`` holds its sum over the group's preceding ranges (``_before_<col>``),
    the current range (``_range_<col>``) and the whole group (``_group_<col>``). All are null for single-range groups.
    """

    def __init__(
        self,
        df: DataFrame,
        within: Sequence[str],
        order_by: Sequence[str],
        sum_cols: Sequence[str],
    ):
        self._columns = df.columns
        self._within = within
        self._order_by = order_by
        self._amounts = sum_cols
        # Spark resamples the range boundaries on every execution, so materialize the result to keep them stable.
        partitioned = materialize(
            df.repartitionByRange(*within, *order_by).withColumn(
                _RANGE_COLUMN, spark_partition_id()
            )
        )
        self._count = partitioned.rdd.getNumPartitions()
        self.rows = self._with_totals(partitioned)

    def _with_totals(self, partitioned: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self._within).orderBy(_RANGE_COLUMN)
        sum_exprs = {}
        for name in self._amounts:
            sum_exprs[f"_before_{name}"] = F.sum(name).over(
                _cumulative_window(group_window)
            ) - col(name)
            sum_exprs[f"_range_{name}"] = col(name)
            sum_exprs[f"_group_{name}"] = F.sum(name).over(
                _unbounded_window(group_window)
            )
        if self._count <= 1:
            return partitioned.withColumns(
                dict.fromkeys(sum_exprs, lit(None).cast("long"))
            )
        join_key = struct(*self._within, _RANGE_COLUMN).alias("_place")
        range_totals = (
            partitioned.groupBy(*self._within, _RANGE_COLUMN)
            .agg(*(F.sum(name).alias(name) for name in self._amounts))
            .withColumns(
                {
                    **sum_exprs,
                    "_ranges": count("*").over(_unbounded_window(group_window)),
                }
            )
            .filter(col("_ranges") > 1)
            .select(join_key, *sum_exprs)
        )
        # Safe to broadcast: each boundary splits at most one group, so there are at most two rows per range.
        return partitioned.select("*", join_key).join(
            broadcast(range_totals), "_place", "left"
        )

    def cumulate(self, ranges: DataFrame) -> DataFrame:
        """Add ``running_<col>`` and ``total_<col>`` to complete ranges from ``rows``, sorting one range per task."""
        range_window = Window.partitionBy(*self._within, _RANGE_COLUMN).orderBy(
            *self._order_by
        )
        total_exprs = []
        for name in self._amounts:
            offset = coalesce(f"_before_{name}", lit(0))
            total_exprs.append(
                (offset + F.sum(name).over(_cumulative_window(range_window))).alias(
                    f"running_{name}"
                )
            )
            total_exprs.append(
                coalesce(
                    f"_group_{name}", F.sum(name).over(_unbounded_window(range_window))
                ).alias(f"total_{name}")
            )
        partitioned = (
            ranges.repartitionById(self._count, _RANGE_COLUMN)
            if self._count > 1
            else ranges.coalesce(1)
        )
        return partitioned.select(*self._columns, *total_exprs)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and group total ``total_<col>`` for each of ``sum_cols``.

    Rows are ordered by ``order_by`` ascending, nulls first. The sort key must be unique within each group, so
    aggregate ties first. Triggers Spark jobs.
    """
    ranges = _RangePartitionedRows(df, within, order_by, sum_cols)
    return ranges.cumulate(ranges.rows)


def _tier_end_position(tier: Column, group_size: Column, tiers: int) -> Column:
    """Return the last position in a tier, where tier sizes differ by at most one and larger tiers come first."""
    return tier * integer_divide(group_size, lit(tiers)) + least(
        tier, group_size % tiers
    )


def _tier_for_position(position: Column, group_size: Column, tiers: int) -> Column:
    """Return the first tier whose ``_tier_end_position`` is at least ``position``."""
    base_size = integer_divide(group_size, lit(tiers))
    large_tier_index = integer_divide(position - 1, base_size + 1)
    small_tier_index = integer_divide(
        position - 1 - group_size % tiers, greatest(base_size, lit(1))
    )
    return (greatest(large_tier_index, small_tier_index) + 1).cast("int")


def weighted_ntile(
    df: DataFrame,
    order_by: Sequence[str],
    copies: str,
    tiers: int,
    *,
    within: Sequence[str] = (),
    name: str = "tier",
) -> DataFrame:
    """Compute an exact SQL ``ntile(tiers)``, treating the ``copies`` column as a frequency weight.

    A row that spans several tiers is emitted once per tier, with its weight split between them. Only the few
    key ranges containing a tier boundary are sorted; the others are each assigned a single tier. Ties in
    ``order_by`` are broken by the remaining columns. Triggers Spark jobs.
    """
    if tiers < 1:
        raise ValueError(f"tiers must be at least 1, not {tiers}")
    value_cols = [column for column in df.columns if column != copies]
    sort_cols = [
        *order_by,
        *(column for column in value_cols if column not in (*within, *order_by)),
    ]
    ranges = _RangePartitionedRows(
        df.groupBy(value_cols).agg(F.sum(copies).alias(copies)),
        within,
        sort_cols,
        [copies],
    )

    range_offset, range_size, group_size = (
        col(f"_{scope}_{copies}") for scope in ("before", "range", "group")
    )
    first_tier = _tier_for_position(range_offset + 1, group_size, tiers)
    is_single_tier = range_offset.isNotNull() & (
        first_tier == _tier_for_position(range_offset + range_size, group_size, tiers)
    )
    single_tier_rows = ranges.rows.filter(is_single_tier).select(
        *df.columns, first_tier.alias(name)
    )

    tier = col(name)
    row_end = col(f"running_{copies}")
    total = col(f"total_{copies}")
    row_offset = row_end - col(copies)
    tier_weight = least(row_end, _tier_end_position(tier, total, tiers)) - greatest(
        row_offset, _tier_end_position(tier - 1, total, tiers)
    )
    boundary_rows = (
        ranges.cumulate(ranges.rows.filter(~is_single_tier))
        .withColumn(
            name,
            explode(
                sequence(
                    _tier_for_position(row_offset + 1, total, tiers),
                    _tier_for_position(row_end, total, tiers),
                )
            ),
        )
        .select(*value_cols, tier_weight.alias(copies), name)
    )
    return single_tier_rows.unionByName(boundary_rows)


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the ``name`` column.

    Each group is reduced by a partial top-N before it is shuffled to a single task. Spark does this automatically
    for small limits; for larger ones, the limit is first applied per salt bucket. Partial results are merged in
    as many rounds as needed to keep each task to about a million rows per group.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(col(name) <= limit)

    spark = df.sparkSession
    if not within:
        return take_top_n(df.orderBy(*order_by).limit(limit), within)
    num_buckets = get_shuffle_parallelism(spark)
    fan_in = max(_ROWS_PER_MERGE // max(limit, 1), 2)
    if limit <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = math.ceil(num_buckets / fan_in)
    while num_buckets > 1:
        salted = df.withColumn("_slice", salt(num_buckets, *df.columns))
        df = take_top_n(salted, [*within, "_slice"]).drop("_slice", name)
        num_buckets = math.ceil(num_buckets / fan_in)
    return take_top_n(df, within)
