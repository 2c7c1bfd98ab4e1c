"""Column expressions for reading MLlib vectors without densifying sparse ones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    lit,
    sequence,
    unwrap_udt,
)


def active_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the explicitly stored values of a sparse vector."""
    return unwrap_udt(vector)["values"]


def active_indices(vector: Column) -> Column:
    """Return the indices corresponding to ``active_values``."""
    dense_indices = sequence(lit(0), array_size(active_values(vector)) - 1)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)


def active_entries(vector: Column) -> Column:
    """Return the active entries as an array of ``(index, value)`` structs."""
    return arrays_zip(
        active_indices(vector).alias("index"), active_values(vector).alias("value")
    )


def vector_sum(vector: Column) -> Column:
    """Sum a vector's values in index order, so that equal vectors give identical sums."""
    return aggregate(active_values(vector), lit(0.0), lambda acc, x: acc + x)
