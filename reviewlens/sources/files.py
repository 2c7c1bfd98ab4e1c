"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Matches part files, partition directories, markers, checksums and staging directories from interrupted writes.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|.+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def join_path(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with a scheme and an absolute path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, resolve to the same location."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, path),
            _resolve_hadoop_path(spark, other_path),
        )
    )
    return first.equals(second)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the success marker of a completed Spark write."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, as fetching thousands of entries one by one over Py4J is slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def has_non_spark_files(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has entries whose names do not match Spark's output patterns."""
    return not all(map(_SPARK_OUTPUT_PATTERN.fullmatch, list_dir(spark, directory)))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files under ``directory``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Rename a staged file to ``target_path`` so that readers never see a partial write.

    Falls back to a copy where rename with overwrite is unsupported. Object stores expose it only once complete.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    fs, hadoop_path = _resolve_hadoop_path(spark, target_path)
    if not conf.get(f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"):
        hadoop.FileUtil.copy(
            fs, hadoop.Path(staged_path), fs, hadoop_path, False, True, conf
        )
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(
        hadoop.Path(staged_path), hadoop_path, options
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path for a hidden staging directory under ``parent``, and delete it on exit."""
    staging_dir = join_path(parent, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)
