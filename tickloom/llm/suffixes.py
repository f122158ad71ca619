"""Task-local suffix operations: sampling suffixes from texts, sorting them and detecting duplicates.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the position, at least *lead*
bytes before its end, whose byte n-gram has the smallest hash. Equal windows have their anchors at the same offset,
so only the suffixes at anchors (about 1 in 160) need sorting, and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowShape:
    length: int

    @property
    def lead(self) -> int:
        """The minimum number of bytes from a window's anchor to its end."""
        return max(self.length // 5, min(self.length, 8))

    @property
    def max_back(self) -> int:
        """The maximum number of bytes from a window's start to its anchor."""
        return self.length - self.lead


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> dict[str, np.ndarray]:
    """Return the anchors of concatenated texts as columns. Each text must be at least one window long.

    An ``anchor`` in a ``text`` is shared by the windows starting from ``first`` to ``last``. In periodic text such as
    "ha ha ha ...", each anchor's windows repeat the bytes one period earlier. Each run of such anchors is collapsed
    into one row and flagged as ``repeated`` immediately, so it does not need sorting.
    """
    first, anchor = _find_minimizers(data, offsets, shape)
    text_index = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(
        np.append(first[1:], len(data)) - 1, offsets[text_index + 1] - shape.length
    )
    text_index, anchor, first, last = (
        column[first <= last] for column in (text_index, anchor, first, last)
    )

    raw, lead = data.tobytes(), shape.lead
    lead_hash = np.fromiter(
        (xxh3_64_intdigest(raw[pos : pos + lead]) for pos in anchor.tolist()),
        np.uint64,
        len(anchor),
    )
    period = np.diff(anchor, prepend=0)
    candidates = (
        np.flatnonzero(
            (lead_hash[1:] == lead_hash[:-1]) & (text_index[1:] == text_index[:-1])
        )
        + 1
    )
    # The earlier occurrence must be in the same text, not in the preceding text in the buffer.
    candidates = candidates[
        first[candidates] - period[candidates] >= offsets[text_index[candidates]]
    ]
    spans = zip(
        first[candidates].tolist(),
        (last[candidates] + shape.length).tolist(),
        period[candidates].tolist(),
    )
    is_periodic = np.zeros(len(anchor) + 1, bool)
    is_periodic[candidates] = [
        raw[start:end] == raw[start - shift : end - shift]
        for start, end, shift in spans
    ]

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_periodic, prepend=False)).reshape(-1, 2).T
    )
    first[run_starts] -= period[run_starts]
    last[run_starts] = last[run_ends - 1]
    selected = np.union1d(np.flatnonzero(~is_periodic[:-1]), run_starts)
    positions = {"anchor": anchor, "first": first, "last": last}
    metadata = {
        "text": text_index[selected],
        "lead_hash": lead_hash[selected].view(np.int64),
        "repeated": is_periodic[selected],
    }
    return {
        name: (column - offsets[text_index])[selected]
        for name, column in positions.items()
    } | metadata


def _find_minimizers(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor positions of each window where a text begins or the anchor changes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    ngrams = np.ndarray(len(data), "<u8", padded, strides=1)
    multiplier = _HASH_MULTIPLIER << np.uint64(8 * max(8 - shape.lead, 0))
    position_mask = np.uint64(0xFFFFFFFF)
    num_candidates = shape.max_back + 1
    window_starts, anchors = [], []
    for start in range(0, len(data) - shape.length + 1, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, len(data) - shape.length + 1)
        overlap = min(start, 1)
        # Pack the hash into the high 32 bits and the position into the low 32, so ties go to the leftmost position.
        minima = (
            ngrams[start - overlap : end + num_candidates - 1] * multiplier
            & ~position_mask
        )
        minima |= np.arange(start - overlap, end + num_candidates - 1, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        is_run_start = np.append(True, minima[1:] != minima[:-1])[overlap:]
        is_run_start[
            offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)]
            - start
        ] = True
        window_starts.append(start + np.flatnonzero(is_run_start))
        anchors.append(
            (minima[overlap:][is_run_start] & position_mask).astype(np.int64)
        )
    return np.concatenate(window_starts), np.concatenate(anchors)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each range of rows with a common prefix is partitioned three ways around a pivot in the next column, and only the
    equal partition advances by a column. All active ranges are partitioned in the same vectorized operations.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    low, size, column = np.array([[0], [len(keys)], [0]])
    while (is_active := (size > 1) & (column < keys.shape[1])).any():
        low = low[is_active]
        size = size[is_active]
        column = column[is_active]
        offsets = np.cumsum(size) - size
        range_ids = np.repeat(np.arange(len(size)), size)
        rows = order[np.arange(len(range_ids)) + (low - offsets)[range_ids]]
        values = keys[rows, column[range_ids]]
        pivots = values[offsets + rng.integers(size)][range_ids]
        partitions = []
        for mask, column_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets)
            order[
                np.arange(counts.sum())
                + np.repeat(low - np.cumsum(counts) + counts, counts)
            ] = rows[mask]
            partitions.append((low, counts, column + column_step))
            low = low + counts
        low, size, column = np.concatenate(partitions, axis=1)
    return order


class SortedStrings:
    """Each string's sort ``rank``, and in ``shared``, by rank, its longest common prefix length with its predecessor."""

    def __init__(self, strings: pa.ChunkedArray, max_length: int):
        width = max_length // 8 * 8 + 8
        matrix = (
            strings.to_numpy()
            .astype(f"S{width}")
            .view(np.uint8)
            .reshape(len(strings), width)
        )
        order = multikey_quicksort(matrix.view(">u8").astype(np.uint64))
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        mismatches = matrix[order[1:]] != matrix[order[:-1]]
        mismatches[:, max_length] = True
        self.shared = np.append(max_length, mismatches.argmax(axis=1))

    def classes(
        self, prefix_length: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return class ids grouping rows by their first ``prefix_length`` bytes, and a first-or-last-class mask."""
        class_ids_by_rank = np.cumsum(self.shared < prefix_length)
        class_ids = class_ids_by_rank[self.rank[rows]]
        return class_ids, (class_ids == 0) | (class_ids == class_ids_by_rank[-1])


def iter_window_equivalence_classes(
    bucket: pa.Table, side: str, shape: WindowShape
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each offset back from the anchor, the rows with a window there, their class ids and a boundary mask.

    Windows share a class id if they match both ``after`` the anchor and, in reverse, ``before`` the end of the lead.
    The mask flags windows that match, on the given ``side``, the first or last row in that side's sort order.
    """
    after = SortedStrings(bucket["after"], shape.length)
    before = SortedStrings(bucket["before"], shape.length)
    min_back = bucket["min_back"].to_numpy()
    max_back = bucket["max_back"].to_numpy()
    for offset in range(min_back.min(), max_back.max() + 1):
        rows = np.flatnonzero((min_back <= offset) & (offset <= max_back))
        classes = {
            "after": after.classes(shape.length - offset, rows),
            "before": before.classes(shape.lead + offset, rows),
        }
        yield offset, rows, classes["after"][0] * len(bucket) + classes["before"][
            0
        ], classes[side][1]
