"""Vectorised conversion between NumPy arrays and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from houselights.llm.arrays import slice_by_weight

ArrowColumn = pa.Array | pa.ChunkedArray
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def pack(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string column whose rows are the slices of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_values_and_offsets(
    column: ArrowColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and row offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``target_bytes`` in a string or binary column, preserving row order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = (
            np.diff(to_values_and_offsets(batch[column])[1]) + 8 * batch.num_columns
        )
        for chunk in slice_by_weight(row_sizes, max(1, target_bytes // 4)):
            buffered.append(batch[chunk])
            buffered_bytes += row_sizes[chunk].sum()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
