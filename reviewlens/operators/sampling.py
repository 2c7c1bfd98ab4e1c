"""Seeded samples, splits and folds that are deterministic regardless of row order or file layout."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, floor, lit, when

from reviewlens.defaults import SAMPLE_SIZE, SEED, TEST_WEIGHT, TRAIN_WEIGHT
from reviewlens.functions.numeric import deterministic_uniform
from reviewlens.operators.ranking import with_running_totals
from reviewlens.operators.skew import replicate_rows
from reviewlens.runtime import materialize

# Maximum sample size for which keys are ranked in a single task and broadcast.
_SMALL_SAMPLE = 1_000_000


def assign_split(
    *,
    key: str = "review_id",
    train_weight: float = TRAIN_WEIGHT,
    test_weight: float = TEST_WEIGHT,
    seed: int = SEED,
) -> Column:
    """Assign ``train`` or ``test`` with probability proportional to the weights. Equal keys get the same split."""
    if min(train_weight, test_weight) < 0 or train_weight + test_weight <= 0:
        raise ValueError("Split weights must not be negative, nor both 0")
    is_train = deterministic_uniform("split", seed, key) < train_weight / (
        train_weight + test_weight
    )
    return when(is_train, "train").otherwise("test")


def with_split(df: DataFrame, **options) -> DataFrame:
    """Add a ``split`` column, passing ``options`` to ``assign_split``."""
    return df.withColumn("split", assign_split(**options))


def with_fold(
    df: DataFrame, folds: int, *, key: str = "review_id", seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 1 to ``folds``. Equal keys get the same fold."""
    return df.withColumn(
        "fold",
        (floor(deterministic_uniform("fold", seed, key) * folds) + 1).cast("int"),
    )


def _take_lowest_hashes(hashed_keys: DataFrame, key: str, size: int) -> DataFrame:
    sort_cols = ["ticket", key, "copy_no"]
    if size <= _SMALL_SAMPLE:
        return hashed_keys.orderBy(*sort_cols).limit(size)
    ranked = with_running_totals(
        hashed_keys.withColumn("drawn", lit(1)), sort_cols, ["drawn"]
    )
    return ranked.filter(col("running_drawn") <= size).select(sort_cols)


def _sample_keys(
    hashed_keys: DataFrame, key: str, size: int, population_size: int
) -> DataFrame:
    """Return the ``size`` entries with the population's lowest hashes, all of which must be in ``hashed_keys``.

    Hashes are uniformly distributed, so only those below a cutoff are ranked. In the unlikely event that too few
    fall below it, the cutoff is doubled and the selection is retried.
    """
    cutoff = (size + 8 * math.sqrt(size) + 50) / population_size
    while True:
        sampled_keys = materialize(
            _take_lowest_hashes(hashed_keys.filter(col("ticket") < cutoff), key, size)
        )
        if cutoff >= 1 or sampled_keys.count() == size:
            return sampled_keys
        cutoff *= 2


def _select_sampled_rows(
    df: DataFrame, sampled_keys: DataFrame, key: str, size: int
) -> DataFrame:
    """Return one row of ``df`` for each of the ``size`` entries in ``sampled_keys``."""
    key_counts = sampled_keys.groupBy(key).agg(count("*").alias("_drawn"))
    if size <= _SMALL_SAMPLE:
        sampled_rows = df.join(broadcast(key_counts), key).dropDuplicates([key])
    else:
        sampled_rows = df.dropDuplicates([key]).join(key_counts, key)
    return replicate_rows(sampled_rows, "_drawn").select(*df.columns)


def sample_exactly(
    df: DataFrame, size: int = SAMPLE_SIZE, *, key: str = "review_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``min(size, df.count())`` rows uniformly without replacement. Triggers Spark jobs.

    ``key`` must be non-null, and rows that share a key must be exact duplicates. Each duplicate is sampled
    independently by hashing its key and copy number. Only keys are shuffled until the sample has been selected.
    """
    return nested_samples(df, [size], key=key, seed=seed)[size]


def nested_samples(
    df: DataFrame, sizes: Collection[int], *, key: str = "review_id", seed: int = SEED
) -> dict[int, DataFrame]:
    """Return the ``sample_exactly`` result for each of ``sizes``, using one count and one shuffle of the keys.

    Each sample is a subset of the next larger one, so it is drawn from that sample's keys.
    """
    if min(sizes, default=0) < 0:
        raise ValueError(f"size must not be negative, but is {min(sizes)}")
    population_size = df.count() if sizes else 0
    samples = dict.fromkeys(sizes, df)
    sample_hash = deterministic_uniform("sample", seed, key, "copy_no").alias("ticket")
    hashed_keys = replicate_rows(df.groupBy(key).count(), "count").select(
        key, "copy_no", sample_hash
    )
    for size in sorted(
        (size for size in samples if size < population_size), reverse=True
    ):
        hashed_keys = _sample_keys(hashed_keys, key, size, population_size)
        samples[size] = _select_sampled_rows(df, hashed_keys, key, size)
    return samples
