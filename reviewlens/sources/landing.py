"""Land source data as typed Parquet exactly once, without cleaning it.

Output from an interrupted run has no success marker and is overwritten, so no rows are lost or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from reviewlens.runtime import map_concurrently, repartition_if_small
from reviewlens.sources.files import (
    join_path,
    exists,
    is_write_complete,
    is_same_path,
    list_dir,
)
from reviewlens.sources.json_lines import parse_json_lines
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import Table


def land_dataframe(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. Reuse an existing completed write unless ``overwrite`` is set."""
    spark = df.sparkSession
    if overwrite or not is_write_complete(spark, path):
        return write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def land_json_lines(
    lines: DataFrame, schema: StructType, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Parse the ``line`` column, land the result at ``path`` and read back every row with its ``status``.

    ``<path>/status=landed`` holds the typed records and ``<path>/status=rejected`` the raw malformed lines.
    A single write produces both partitions, so lines are parsed once and both are committed together.
    """
    is_readable = col("is_readable")
    parsed_df = (
        parse_json_lines(repartition_if_small(lines), schema)
        .withColumn("line", when(~is_readable, col("line")))
        .withColumn("status", when(is_readable, "landed").otherwise("rejected"))
        .drop("is_readable")
    )
    return land_dataframe(parsed_df, path, partition_by=["status"], overwrite=overwrite)


def _read_source(
    spark: SparkSession, table: Table, source_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the validated rows of ``table`` and its rejected lines (``None`` unless the source is JSON Lines)."""
    prefix = f"{table.name}.jsonl"
    if exists(spark, table.path(source_dir)) or not any(
        name.startswith(prefix) for name in list_dir(spark, source_dir)
    ):
        return table.read(spark, source_dir), None
    lines = spark.read.text(join_path(source_dir, f"{prefix}*")).select(
        col("_metadata.file_name").alias("source_file"), col("value").alias("line")
    )
    parsed_df = parse_json_lines(lines, table.record)
    is_readable = col("is_readable")
    valid_df = table.conform(parsed_df.filter(is_readable).select(table.record.names))
    return valid_df, parsed_df.filter(~is_readable).select(lines.columns)


def land_tables(
    spark: SparkSession,
    tables: Sequence[Table],
    source_dir: str,
    landing_dir: str,
    *,
    overwrite: bool = False,
) -> list[DataFrame]:
    """Land any ``tables`` missing from ``landing_dir``, then read all of them from there.

    ``source_dir`` holds each as ``<name>.parquet`` or ``<name>.jsonl``, which may be compressed or a directory.
    Malformed lines are written to ``<name>_rejected.parquet``. All sources are validated before any write
    starts. Sources of already landed tables are not opened unless ``overwrite`` is set.
    """
    pending_tables = [
        table
        for table in tables
        if overwrite or not is_write_complete(spark, table.path(landing_dir))
    ]
    if pending_tables and is_same_path(spark, source_dir, landing_dir):
        raise ValueError(f"Tables cannot be landed onto their own source {source_dir}")
    sources_by_name = {
        table.name: _read_source(spark, table, source_dir) for table in pending_tables
    }

    def land_table(table: Table) -> None:
        valid_df, rejected_df = sources_by_name[table.name]
        if rejected_df is not None:
            write_table(
                rejected_df, join_path(landing_dir, f"{table.name}_rejected.parquet")
            )
        write_table(valid_df, table.path(landing_dir))

    map_concurrently(spark, land_table, pending_tables)
    return [table.read(spark, landing_dir) for table in tables]
