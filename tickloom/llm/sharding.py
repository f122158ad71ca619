"""Contiguous sharding that minimizes the largest shard without splitting document groups."""

from __future__ import annotations

import bisect
import functools
import itertools
import operator
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tickloom.functions.frames import aggregate, with_columns
from tickloom.llm.documents import doc_id, scan_width, text_bytes
from tickloom.llm.prefix_sums import with_prefix_sums
from tickloom.sources.store import materialize, release, scratch_scope

_GROUPS_PER_PAGE = 128
_MAX_PUSHDOWN_RANGES = 64

Result = TypeVar("Result")


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = 8, group_by: str = "text"
) -> DataFrame:
    """Return one row per document with its ``shard`` and its ``slot`` in that shard, both consecutive from 0.

    A document's ``size`` is its UTF-8 byte length plus ``row_overhead``; ``text_crc32`` is a checksum for readers. Rows
    with the same ``group_by`` value form a group that is never split, and null and empty values share one group.
    Groups are ordered by their SHA-256 ``digest``, so each shard is a random sample. A binary search finds the
    minimum ``capacity`` at which greedy packing needs at most ``num_shards`` shards, and the ordered groups are split
    as evenly as that capacity allows.

    Shards are empty only if there are fewer groups than shards. Duplicate rows and null ids get their own slots.
    """
    if num_shards < 1 or row_overhead < 1:
        raise ValueError(
            "the number of shards and the overhead of a row must be positive"
        )
    sizes = docs.select(
        doc_id(),
        (length(text_bytes()).cast("bigint") + row_overhead).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        _group_digest(group_by),
    )
    sizes = materialize(sizes)
    doc_offsets = materialize(
        with_prefix_sums(
            sizes, ["digest", "doc_id"], bytes_before="size", rows_before="1"
        )
    )
    groups = aggregate(
        doc_offsets,
        ["digest"],
        low="min(bytes_before)",
        high="max(bytes_before + size)",
        first_row="min(rows_before)",
    )
    pages = aggregate(
        with_columns(
            groups, page=f"first_row div {_GROUPS_PER_PAGE}"
        ).repartitionByRange("page"),
        ["page"],
        low="min(low)",
        high="max(high)",
        largest="max(high - low)",
        starts="sort_array(collect_list(low))",
    )
    pages = materialize(pages.sortWithinPartitions("page"))
    boundaries = _GroupBoundaries(pages)
    capacity = _find_min_capacity(boundaries, num_shards)
    split_points = boundaries.settle(
        lambda: _find_balanced_split_points(boundaries, num_shards, capacity)
    )
    release(sizes, pages)

    sharded = doc_offsets.withColumn(
        "shard", _count_split_points_up_to(col("bytes_before"), split_points)
    )
    first_rows = broadcast(aggregate(sharded, ["shard"], first_row="min(rows_before)"))
    assignments = with_columns(
        sharded.join(first_rows, "shard"),
        slot="rows_before - first_row",
        capacity=f"{capacity}L",
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", "shard", "slot", "capacity", "digest"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    row_overhead: int = 8,
    group_by: str = "text",
) -> None:
    """Write the rows, with all columns, to a new Parquet directory, sharded by :func:`assign_shards`.

    Each shard is a ``shard=N`` partition, replacing any existing ``shard`` column. Multiple tasks write each shard,
    and reading its files in name order gives its rows in slot order. Texts are shuffled once and never joined,
    because a row's shard can be derived from the starting digest of each shard.
    """
    with scratch_scope():
        shard_starts = aggregate(
            assign_shards(docs, num_shards, row_overhead, group_by),
            ["shard"],
            digest="min(digest)",
        )
        split_points = sorted(row.digest for row in shard_starts.collect())[1:]
    keyed_docs = docs.select(
        _group_digest(group_by), doc_id(), struct("*").dropFields("shard").alias("row")
    )
    partitioned = keyed_docs.repartitionByRange(scan_width(docs), "digest", "doc_id")
    sharded = partitioned.withColumn(
        "shard", _count_split_points_up_to(col("digest"), split_points)
    )
    ordered = sharded.sortWithinPartitions("shard", "digest", "doc_id")
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _group_digest(group_by: str) -> Column:
    return unhex(sha2(coalesce(col(group_by).cast("string"), lit("")), 256)).alias(
        "digest"
    )


class _GroupBoundaries:
    """A lazily loaded index of group boundaries, the byte offsets that are valid split points.

    Boundaries stay in Spark as sorted pages of adjacent groups. Only pages containing a candidate split point are
    fetched, so reads and driver memory scale with the number of shards rather than the number of documents.
    """

    def __init__(self, pages: DataFrame):
        self._pages = pages
        self._fetched: list[list[int]] = []
        self._missed: set[int] = set()
        self.total, self.largest_group = (
            value or 0 for value in pages.agg(F.max("high"), F.max("largest")).first()
        )

    def around(self, offset: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of ``offset``. On a cache miss, record it and return it as both."""
        if not 0 < offset < self.total:
            return (0, 0) if offset <= 0 else (self.total, self.total)
        index = bisect.bisect_right(self._fetched, offset, key=lambda page: page[0])
        if not index or offset > (page := self._fetched[index - 1])[-1]:
            self._missed.add(offset)
            return offset, offset
        return (
            page[bisect.bisect_right(page, offset) - 1],
            page[bisect.bisect_left(page, offset)],
        )

    def settle(self, compute: Callable[[], Result]) -> Result:
        """Rerun ``compute`` until it has no cache misses, fetching each attempt's missing pages in a single job."""
        while True:
            self._missed = set()
            result = compute()
            if not self._missed:
                return result
            new_pages = (
                self._pages.where(_page_contains_any_offset(sorted(self._missed)))
                .select("starts", "high")
                .collect()
            )
            self._fetched = sorted(
                self._fetched + [[*page.starts, page.high] for page in new_pages]
            )


def _page_contains_any_offset(offsets: Sequence[int]) -> Column:
    """Build a filter for pages containing any of the sorted offsets. Range predicates are pushed down to skip files."""
    chunk_size = -(-len(offsets) // _MAX_PUSHDOWN_RANGES)
    chunks = [
        offsets[start : start + chunk_size]
        for start in range(0, len(offsets), chunk_size)
    ]
    in_range = functools.reduce(
        operator.or_,
        (expr(f"low <= {chunk[-1]}L AND high > {chunk[0]}L") for chunk in chunks),
    )
    if chunk_size == 1:
        return in_range
    return in_range & (
        _count_split_points_up_to(col("high") - 1, offsets)
        > _count_split_points_up_to(col("low") - 1, offsets)
    )


def _find_min_capacity(boundaries: _GroupBoundaries, num_shards: int) -> int:
    def pack_greedily(capacity: int) -> int:
        packed_bytes = 0
        for _ in range(num_shards):
            packed_bytes = boundaries.around(packed_bytes + capacity)[0]
        return packed_bytes

    def is_feasible(capacity: int) -> bool:
        return boundaries.settle(lambda: pack_greedily(capacity)) == boundaries.total

    # Packing wastes less than one group per shard, so the mean size plus the largest group is always feasible.
    mean_size = -(-boundaries.total // num_shards)
    candidates = range(
        max(mean_size, boundaries.largest_group),
        mean_size + boundaries.largest_group + 1,
    )
    # Try the lower bound first: a group far larger than the mean determines the capacity on its own.
    return candidates[
        (
            0
            if is_feasible(candidates[0])
            else bisect.bisect_left(candidates, True, key=is_feasible)
        )
    ]


def _find_balanced_split_points(
    boundaries: _GroupBoundaries, num_shards: int, capacity: int
) -> list[int]:
    """Return balanced start offsets for all shards but the first. Greedy packing would underfill the last shards."""
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.around(min_starts[-1] - capacity)[1])

    def find_nearest_boundary(offset: int) -> int:
        return min(
            boundaries.around(offset), key=lambda boundary: abs(boundary - offset)
        )

    bounds = [0]
    for remaining in range(num_shards, 0, -1):
        even_split = find_nearest_boundary(
            bounds[-1] + (boundaries.total - bounds[-1]) // remaining
        )
        bounds.append(
            min(
                max(even_split, min_starts[remaining - 1]),
                boundaries.around(bounds[-1] + capacity)[0],
            )
        )

    # Split points coincide around a very large group. Use the spare shards to bisect the largest splittable ones.
    bounds = sorted(set(bounds))
    while len(bounds) <= num_shards:
        candidate_splits = [
            (high - low, -abs(low + high - 2 * split_point), split_point)
            for low, high in itertools.pairwise(bounds)
            for split_point in boundaries.around((low + high) // 2)
            if low < split_point < high
        ]
        if not candidate_splits:
            break
        bisect.insort(bounds, max(candidate_splits)[2])
    return bounds[1:-1]


def _count_split_points_up_to(
    offset: Column, split_points: Sequence[int | bytes], base_count: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted split points at or below ``offset``."""
    if not split_points:
        return lit(base_count)
    middle = len(split_points) // 2
    below = _count_split_points_up_to(offset, split_points[:middle], base_count)
    above = _count_split_points_up_to(
        offset, split_points[middle + 1 :], base_count + middle + 1
    )
    return when(offset < split_points[middle], below).otherwise(above)
