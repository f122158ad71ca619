"""Conversions between Arrow columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

_CACHE_LINE = 64
_MIN_ALIGNED_BYTES = 1 << 19


def list_column_to_matrix(column: pa.Array, width: int, fill: float = 0) -> np.ndarray:
    """One matrix row per non-null list of ``width`` values; null values become ``fill``."""
    values = column.flatten()
    if values.null_count:
        values = values.fill_null(fill)
    return values.to_numpy(zero_copy_only=False).reshape(
        len(column) - column.null_count, width
    )


def matrix_to_list_column(matrix: np.ndarray, missing: np.ndarray) -> pa.Array:
    """One list per matrix row, with nulls where values are ``missing``."""
    rows, width = matrix.shape
    values = pa.array(matrix.ravel(), mask=missing.ravel())
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values)


def binary_column_to_matrix(column: pa.Array) -> np.ndarray:
    """One matrix row per value of a non-empty binary column whose values are equally long, without a copy."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[
        column.offset :
    ]
    if column.null_count or np.ptp(np.diff(bounds)):
        raise ValueError(
            "the values of a binary column must all be present and equally long"
        )
    matrix = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].reshape(
        len(column), -1
    )
    matrix.flags.writeable = False
    return matrix


def pack_singles(column: pa.Array) -> pa.Array:
    """Each list of numbers as the bytes of its values in single precision; null values become 0."""
    values = column.flatten().cast(pa.float32()).fill_null(0).to_numpy()
    bounds = (
        np.append(0, column.value_lengths().fill_null(0).to_numpy().cumsum())
        * values.itemsize
    )
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(column),
        [None, pa.py_buffer(bounds), pa.py_buffer(values)],
    )
    return packed.cast(pa.binary())


def to_numeric_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Like :func:`list_matrix`, also for lists that went through :func:`pack_singles`."""
    if pa.types.is_nested(column.type):
        return list_column_to_matrix(column, width)
    return binary_column_to_matrix(column).view(np.float32).reshape(len(column), width)


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Each run of rows with the same integer ``key``, which may span batches. Only one run is held at a time."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in itertools.pairwise([0, *changes.tolist(), len(batch)]):
                yield batch[start:end]

    for value, run in itertools.groupby(pieces(), lambda piece: piece[key][0].as_py()):
        yield value, pa.Table.from_batches(run)


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Like ``np.empty``, but a large array starts on a cache line, so that a wide load does not straddle two."""
    size = math.prod(shape) * dtype.itemsize
    if size < _MIN_ALIGNED_BYTES:
        return np.empty(shape, dtype)
    space = np.empty(size + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, space, -space.ctypes.data % _CACHE_LINE)


def raise_mmap_threshold() -> None:
    """Call before a loop that makes many temporary arrays.

    Once glibc has freed one large block it reuses blocks up to that size, instead of returning each to
    the system and faulting it in again. That can halve the time of such a loop.
    """
    np.empty(30 << 20, np.uint8)


@contextmanager
def short_buffers() -> Iterator[None]:
    """Let NumPy work directly on runs of a few hundred values, which it would otherwise copy into longer buffers."""
    with np.errstate():
        np.setbufsize(256)
        yield
