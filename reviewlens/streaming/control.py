"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewlens.sources.files import join_path
from reviewlens.sources.sinks import write_parquet_report

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingResult:
    """A running query and a function that reads its output as of the last completed micro-batch.

    ``feeder`` is an optional upstream query that writes the input of ``query``.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read its output. An upstream failure stops both queries."""
        try:
            while not self.query.awaitTermination(1):
                if self.feeder and (error := self.feeder.exception()):
                    raise error
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the query and its upstream query, if any."""
        if self.feeder:
            self.feeder.stop()
        self.query.stop()


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block. Intended for state that grows with the data.

    Existing session settings take precedence, and the original configuration is restored on exit.
    """
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def append_to_table(
    df: DataFrame, folder: str, interval: str | None, *partition_by: str
) -> StreamingResult:
    """Append a stream to ``<folder>/table``. The sink's commit log hides files from uncommitted micro-batches."""
    table_path = join_path(folder, "table")
    writer = df.writeStream.format("parquet").option("path", table_path)
    query = start(
        writer.partitionBy(*partition_by) if partition_by else writer, folder, interval
    )
    return StreamingResult(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
    )


def write_streaming_report(
    summary: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingResult:
    """Apply ``build_report`` to a small streaming aggregate and overwrite ``<folder>/report.parquet`` every batch."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_parquet_report(build_report(batch_df), folder, "report")

    query = start(
        summary.writeStream.outputMode("complete").foreachBatch(write_batch),
        folder,
        interval,
    )
    return StreamingResult(
        query,
        lambda: summary.sparkSession.read.parquet(join_path(folder, "report.parquet")),
    )
