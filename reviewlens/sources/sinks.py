"""Writers for tables and small report files. Most read the output back and return it as a DataFrame."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    input_file_name,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructType

from reviewlens.sources import files


def _create_overwrite_writer(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrameWriter:
    if files.has_non_spark_files(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    return (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and write a success marker.

    Raises ``FileExistsError`` if the directory contains anything other than Spark output.
    """
    _create_overwrite_writer(df, path, file_format).partitionBy(*partition_by).save(
        path
    )
    return df.sparkSession.read.format(file_format).schema(df.schema).load(path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Spark's bucketing requires a catalog table."""
    table_name = f"reviewlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed_table(
    df: DataFrame, path: str, bucket_columns: Sequence[str], num_buckets: int
) -> None:
    """Overwrite a table like ``write_table``, bucketed by ``bucket_columns`` with one file per bucket."""
    spark = df.sparkSession
    writer = _create_overwrite_writer(
        df.repartition(num_buckets, *bucket_columns), path
    ).bucketBy(num_buckets, *bucket_columns)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, path=files.qualify_path(spark, path))


def read_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``write_bucketed_table`` output so that joins and aggregations on ``bucket_columns`` avoid a shuffle."""
    bucket_clause = f"CLUSTERED BY ({', '.join(f'`{column}`' for column in bucket_columns)}) INTO {num_buckets} BUCKETS"
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def _write_single_file(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str, file_name: str
) -> str:
    """Save single-partition output as ``file_name``, replacing an existing file only after the write completes."""
    path = files.join_path(output_dir, file_name)
    with files.staging_folder(spark, output_dir) as staging_dir:
        writer.option("maxRecordsPerFile", 0).save(staging_dir)
        (part_file,) = (
            name
            for name in files.list_dir(spark, staging_dir)
            if name.startswith("part-")
        )
        files.publish(spark, files.join_path(staging_dir, part_file), path)
    return path


def write_csv_report(
    report: DataFrame, output_dir: str, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Write an aggregated report as ``<name>.csv`` with a header, sorted ascending by ``order_by``.

    The returned DataFrame includes ``row_no``, each row's 1-based position in the file.
    """
    spark = report.sparkSession
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    path = _write_single_file(
        spark,
        sorted_df.write.format("csv").options(**csv_options),
        output_dir,
        f"{name}.csv",
    )
    # Override nullValue so that quoted empty strings are not read as null.
    written_df = (
        spark.read.schema(report.schema)
        .options(**csv_options, multiLine=True, nullValue="\0")
        .csv(path)
    )
    indexed_df = written_df.withColumns(
        {"_file": input_file_name(), "row_no": monotonically_increasing_id()}
    )
    file_order_window = Window.partitionBy("_file").orderBy("row_no")
    return indexed_df.withColumn("row_no", row_number().over(file_order_window)).drop(
        "_file"
    )


def write_parquet_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write an aggregated report as the single file ``<name>.parquet``."""
    spark = report.sparkSession
    writer = report.repartition(1).write.format("parquet")
    return spark.read.schema(report.schema).parquet(
        _write_single_file(spark, writer, output_dir, f"{name}.parquet")
    )


def write_json_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write an aggregated report as ``<name>.json`` in JSON Lines format, with one flat object per row."""
    spark = report.sparkSession
    writer = (
        report.repartition(1).write.format("json").option("ignoreNullFields", False)
    )
    return spark.read.schema(report.schema).json(
        _write_single_file(spark, writer, output_dir, f"{name}.json")
    )
