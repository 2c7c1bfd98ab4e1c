"""Column expressions for arithmetic, bucketing and deterministic random numbers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def bucketize(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label with the largest lower bound <= ``value``, or null if there is none."""
    top_label, *other_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    bucket = when(value >= lower_bounds[top_label], top_label)
    for label in other_labels:
        bucket = bucket.when(value >= lower_bounds[label], label)
    return bucket


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero, without losing precision on large values."""
    return call_function("div", dividend, divisor)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + exp(-log_odds))


def deterministic_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), regardless of row order or file layout.

    Different salts give independent values, so a sample does not end up on one side of a split.
    """
    hash_value = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
