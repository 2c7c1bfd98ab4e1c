"""Spark session utilities for shared storage, checkpointing and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.files import join_path

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

# Spark does not split files below this size, although much less text justifies a separate task.
_MIN_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="reviewlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, *subdirs: str
) -> str:
    """Return the path of ``subdirs`` under ``output_dir``, which defaults to a new directory on shared storage."""
    path = join_path(
        output_dir
        or join_path(get_checkpoint_dir(spark), f"reviewlens-{uuid.uuid4().hex}"),
        *subdirs,
    )
    log.info("Output folder: %s", path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(
    frame: DataFrame, base_dir: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``frame`` as a new Parquet table under ``base_dir`` (default: the checkpoint directory).

    Like a checkpoint, it survives executor loss, but it also has size statistics and supports column pruning.
    ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = join_path(base_dir or get_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    frame.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_shuffle_cleanup(
    frame: DataFrame, base_dir: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Run ``materialize_to_parquet`` and remove its shuffle files without waiting for garbage collection."""
    conf = frame.sparkSession.conf
    with _cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return materialize_to_parquet(frame, base_dir, options)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def estimate_size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table with too few splits to use every core, before expensive per-row work.

    A table with enough splits is returned unchanged, so at most a few megabytes per core are shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * max(size_bytes // _MIN_BYTES_PER_SPLIT, 1)
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
