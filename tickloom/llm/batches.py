"""Arrow columns of texts as flat NumPy buffers, for use inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the bounds of its values in them, from 0."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring bounds, without copying the values."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def split_ranges_by_size(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut the items between ``bounds`` into runs that exceed ``size`` by less than their last item."""
    firsts = np.unique(bounds[:-1] // size, return_index=True)[1]
    return itertools.pairwise([*firsts.tolist(), len(bounds) - 1])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the column ``text`` of each holds about ``text_bytes`` at most."""
    for batch in batches:
        for first, end in split_ranges_by_size(
            flatten_binary_column(batch["text"])[1], text_bytes
        ):
            yield batch.slice(first, end - first)


def rebatch_by_row_count(
    batches: Iterable[pa.RecordBatch], rows: float
) -> Iterator[pa.Table]:
    """Regroup batches into consecutive tables of so many rows; the last may be shorter but is never empty."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        while len(table) >= rows:
            yield table[:rows]
            table = table[rows:]
        held = table.to_batches() if len(table) else []
    if held:
        yield pa.Table.from_batches(held)
