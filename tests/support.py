"""Test helpers for comparing results, running DuckDB queries, and inspecting query plans and files."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Disable automatic broadcast joins and partition coalescing so small inputs use the same plans as large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(
    spark: SparkSession, rows: Iterable, schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def _to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors can only reorder rows that are otherwise equal."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or lists have the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(_to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = row == expected_row or all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the column names, types and rows returned by a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size, in bytes, of each shuffle data file on disk for a local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def simulate_shuffle_output_loss(spark: SparkSession) -> int:
    """Simulate executor loss by unregistering one map output per shuffle, and return the number removed."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    statuses = tracker.shuffleStatuses().values().iterator()
    n_removed = 0
    while statuses.hasNext():
        status = statuses.next()
        if n_before := status.numAvailableMapOutputs():
            status.removeMapOutput(0, block_manager_id)
            n_removed += n_before - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return n_removed
