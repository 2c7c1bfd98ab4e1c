"""Heavy-hitter detection, salted joins and row replication for skewed data."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from reviewlens.runtime import estimate_size_in_bytes, get_shuffle_parallelism

# Grouping and ranking the terms of this many reviews takes a few hundred megabytes per task.
REVIEWS_PER_TASK = 50_000
SOURCE_PARTITION_COLUMN = "_origin"

# A frequent-items sketch that tracks n values overestimates by at most 2.7 / n of the total row count.
_SKETCH_ERROR_FACTOR = 2.7
_MAX_SKETCH_SIZE = 1_000_000
# Per-task sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 100

# The smallest share a sketch can detect, equivalent to half a partition at 90,000 shuffle partitions.
_MIN_HOT_KEY_SHARE = 5.5e-6
_COPIES_PER_CHUNK = 10_000


def frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values of ``column`` that occur in at least ``min_share`` of the rows, using a fixed-size sketch.

    Returns ``(column, estimated_count, total_count)``. There are no false negatives, and no value below
    ``min_share / 2`` is reported. Counts are overestimated by at most ``min_share / 2`` of the total row count.
    """
    sketch_size = int(2 * _SKETCH_ERROR_FACTOR / min_share) + 1
    if not 0 < sketch_size <= _MAX_SKETCH_SIZE:
        raise ValueError(
            f"min_share {min_share} is too small for a sketch; count the values exactly"
        )
    merged_df = (
        rows.select(
            col(column).alias("value"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Without a grouping key, a task with no input would emit an empty sketch, which fails on Spark 4.1.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    estimates_df = merged_df.select(
        inline(expr(f"approx_top_k_estimate(sketch, {sketch_size})")), "rows"
    )
    return estimates_df.filter(col("count") >= floor(min_share * col("rows"))).toDF(
        column, "estimated_count", "total_count"
    )


def salt(num_salts: Column | int, *columns: Column | str) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    The hash includes the partition ID, so identical rows in different partitions can get different salts.
    """
    return pmod(xxhash64(spark_partition_id(), *columns), lit(num_salts)).cast("int")


def compute_task_count(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return the task count needed to use every core with at most ``rows_per_task`` rows per task.

    ``rows_per_task`` defaults to ``REVIEWS_PER_TASK``.
    """
    return max(
        math.ceil(rows / (rows_per_task or REVIEWS_PER_TASK)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_key_and_source(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions by ``key`` and source partition ID, added as ``SOURCE_PARTITION_COLUMN``.

    Grouping by both columns needs no further shuffle and pre-aggregates a hot key before it reaches a single task.
    """
    return rows.withColumn(SOURCE_PARTITION_COLUMN, spark_partition_id()).repartition(
        tasks, key, SOURCE_PARTITION_COLUMN
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, list]:
    """Return the keys, including null, that would each fill half a shuffle partition, grouped by salt count.

    A key's salt count scales with its share of the rows, so the total grows only with the shuffle partition count.
    """
    num_partitions = get_shuffle_parallelism(rows.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, count, total in frequent_values(
        rows, key, max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).collect():
        keys_by_salt_count[
            min(
                2 ** math.ceil(math.log2(1 + 8 * num_partitions * count / total)),
                4 * num_partitions,
            )
        ].append(value)
    return keys_by_salt_count


def _salt_count(key: str, hot_keys: dict[int, list]) -> Column:
    """Return the salt count for each row's key, or 1 if the key is not in ``hot_keys``."""
    count = lit(1)
    for num_salts, values in hot_keys.items():
        is_hot_key = col(key).isin([value for value in values if value is not None])
        count = when(
            when(col(key).isNull(), None in values).otherwise(is_hot_key), num_salts
        ).otherwise(count)
    return count


def join_with_skew_handling(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    unique_lookup: bool = False,
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``fact_df`` to ``lookup_df`` on ``key``, salting hot keys to avoid skew.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise, a Spark job finds the hot keys
    on each side. Their rows are salted, and matching rows on the other side are replicated once per salt.

    ``unique_lookup`` assumes one lookup row per key and skips hot key detection on that side. ``key_profile`` is a
    DataFrame with a key distribution like that of ``fact_df`` but cheaper to read, such as the unfiltered table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    columns = [*fact_df.columns, *(name for name in lookup_df.columns if name != key)]
    if _is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, key, how).select(columns)
    lookup_df = lookup_df.filter(col(key).isNotNull())
    fact_hot_keys = find_hot_keys(fact_df if key_profile is None else key_profile, key)
    lookup_hot_keys = {} if unique_lookup else find_hot_keys(lookup_df, key)
    if not fact_hot_keys and not lookup_hot_keys:
        return fact_df.join(lookup_df, key, how).select(columns)

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        hot_keys: dict,
        other_salt_col: str,
        other_hot_keys: dict,
    ) -> DataFrame:
        # Numeric columns, such as IDs, distinguish rows within a partition and are cheap to hash.
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        other_salts = explode(sequence(lit(0), _salt_count(key, other_hot_keys) - 1))
        return df.withColumn(
            salt_col, salt(_salt_count(key, hot_keys), *numeric_cols)
        ).withColumn(other_salt_col, other_salts)

    left_df = salt_and_replicate(
        fact_df, "_fact_salt", fact_hot_keys, "_lookup_salt", lookup_hot_keys
    )
    right_df = salt_and_replicate(
        lookup_df, "_lookup_salt", lookup_hot_keys, "_fact_salt", fact_hot_keys
    )
    joined_df = left_df.join(
        right_df.withColumn("_matched", lit(True)),
        [key, "_fact_salt", "_lookup_salt"],
        how,
    )
    # A fact row replicated to every lookup salt may match only some of them, so drop its unmatched replicas.
    should_keep = col("_matched").isNotNull() | (_salt_count(key, lookup_hot_keys) == 1)
    return joined_df.filter(should_keep).select(columns)


def replicate_rows(
    rows: DataFrame,
    copies: str,
    *,
    index_col: str = "copy_no",
    chunk_size: int = _COPIES_PER_CHUNK,
) -> DataFrame:
    """Replicate each row by the positive count in column ``copies``, numbering replicas from 1 in ``index_col``.

    Rows with more than ``chunk_size`` copies are split into chunks and repartitioned first. ``rows`` is read twice.
    """
    count = col(copies)
    chunk_start = col("_first")
    single_chunk_df = rows.filter(count <= chunk_size).withColumn(
        "_first", lit(1).cast("long")
    )
    multi_chunk_df = (
        rows.filter(count > chunk_size)
        .withColumn(
            "_first", explode(sequence(lit(1).cast("long"), count, lit(chunk_size)))
        )
        .repartition(
            get_shuffle_parallelism(rows.sparkSession), *rows.columns, chunk_start
        )
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + chunk_size - 1, count))
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(index_col, copy_index)
        .drop("_first", copies)
    )
