"""Sort-based grouping and binary serialisation of large numeric arrays within a Spark task.

Arrays are passed as bytes because Spark copies binary values in bulk but converts arrays element-wise at every step.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def packed(
    values: np.ndarray, dtype: DTypeLike, bounds: Sequence[int] | None = None
) -> pa.BinaryArray:
    """Pack ``values`` into a binary column with one row per pair of adjacent ``bounds``, or a single row by default."""
    values = np.ascontiguousarray(values, dtype)
    offsets = (
        np.asarray([0, len(values)] if bounds is None else bounds, np.int64)
        * values.itemsize
    )
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_array(column: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Unpack all rows of a ``packed`` column into one flat array."""
    offsets, data = _get_offsets_and_data(column)
    return np.frombuffer(data[offsets[0] : offsets[-1]], dtype)


def get_row_offsets(column: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Return each row's start offset in the ``unpack_array`` result, followed by the last row's end offset."""
    offsets, _ = _get_offsets_and_data(column)
    return (offsets - offsets[0]) // np.dtype(dtype).itemsize


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = find_run_starts(sorted_values)
    return starts, np.diff(starts, append=len(sorted_values))


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    starts, lengths = runs(sorted_values := np.sort(values))
    return sorted_values[starts], lengths


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit ``values`` in ascending order, and their original indices.

    NumPy's sort is several times faster than argsort, so the indices are packed into the low bits. If that overwrites
    bits needed to distinguish two values, a second sort of the nearly sorted array corrects the order.
    """
    index_bits = len(values).bit_length()
    spare_bits = (
        63 - int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
    )
    sort_keys = values << min(spare_bits, index_bits)
    sort_keys &= -1 << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    order = sort_keys & ~(-1 << index_bits)
    if spare_bits >= index_bits:
        return np.right_shift(sort_keys, index_bits, out=sort_keys), order
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fixup_order = np.argsort(sorted_values, kind="stable")
        return sorted_values[fixup_order], order[fixup_order]
    return sorted_values, order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit ``values`` in ascending order, and each input value's index into them."""
    if values.min(initial=0) == 0 and (max_value := values.max(initial=0)) < 2 * len(
        values
    ):
        seen = np.zeros(max_value + 1, bool)
        seen[values] = True
        return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]
    sorted_values, order = sort_with_indices(values)
    (starts, lengths), inverse = runs(sorted_values), np.empty_like(order)
    inverse[order] = expand_run_ids(lengths)
    return sorted_values[starts], inverse


def expand_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run ``lengths`` into one run id per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _get_offsets_and_data(column: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    return (
        np.frombuffer(offsets, np.int32, column.offset + len(column) + 1)[
            column.offset :
        ],
        data,
    )
