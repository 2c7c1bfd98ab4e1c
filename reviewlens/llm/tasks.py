"""Shared helpers for corpus operators: shipping the package to executors and processing bounded Arrow batches."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.runtime import get_checkpoint_dir
from reviewlens.sources.files import join_path, write_bytes

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

BLOCK_SIZE = 2**22

# Fixed per-row overhead counted towards the block size, so that blocks of empty rows are bounded too.
_ROW_OVERHEAD_SIZE = 256
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = weakref.WeakSet()
_shipping_lock = threading.Lock()


def sanitise_text(column: Column | str) -> Column:
    """Replace nulls in ``column`` with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = join_path(
            get_checkpoint_dir(spark), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_package.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema`` as arrays or lists."""
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_bounded_blocks(
    batches: Batches, column: str = "text", size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with at most ``size`` bytes or elements in ``column``, plus one row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(batch[column]).to_numpy() + _ROW_OVERHEAD_SIZE
        )
        starts = np.flatnonzero(np.diff(cumulative_sizes // size, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to blocks of whole texts, returning ``passthrough_cols`` followed by its ``schema`` columns."""
    input_df = df.select(*passthrough_cols, sanitise_text(text_col).alias("text"))

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for block in iter_bounded_blocks(batches):
            yield [*block.columns[:-1], *func(block["text"])]

    return map_batches(
        input_df,
        process_batches,
        StructType(input_df.schema.fields[:-1] + StructType.fromDDL(schema).fields),
    )


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily yield ``(group key, batch slices)`` pairs. The input must be sorted by ``keys``, which must be non-null."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            columns = [batch[key] for key in keys]
            changes = [
                pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                for column in columns
            ]
            starts = [0, *np.flatnonzero(np.any(changes, axis=0)) + 1]
            group_keys = zip(*(column.take(starts).to_pylist() for column in columns))
            for group_key, (start, stop) in zip(
                group_keys, pairwise([*starts, len(batch)])
            ):
                yield group_key, batch.slice(start, stop - start)

    for group_key, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield group_key, map(itemgetter(1), group)


def concat_lists(lists: pa.ListArray, bounds: pa.Array | list[int]) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``bounds`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
