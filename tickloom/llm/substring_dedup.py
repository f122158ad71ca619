"""Exact deduplication of long substrings using a distributed sparse suffix array.

1. Extract anchors from each text (see :mod:`tickloom.llm.suffixes`). A suffix whose prefix occurs at no other anchor
   cannot be a duplicate, so counting prefix hashes filters those out before any text is shuffled.
2. Range-partition the remaining suffixes by prefix, using sampled split points. Each bucket is sorted with multikey
   quicksort, and duplicates are found from the longest common prefixes of adjacent suffixes.
3. A window that matches its bucket's first or last suffix may have a duplicate in another bucket. Those windows are
   repartitioned by the bytes before their anchors, so that even a passage found in most documents is spread across
   many buckets. The few that fall on a bucket boundary again are compared in full.

Hashes are only used to prune candidates: every removal is verified by comparing the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    over,
    select_columns,
    union_all,
)
from tickloom.llm.batches import (
    split_batches_by_bytes,
    flatten_binary_column,
    rebatch_by_row_count,
)
from tickloom.llm.documents import ROW_KEY_TYPE, row_key, text_bytes
from tickloom.llm.skew import select_hot_keys, salted_join
from tickloom.llm.suffixes import (
    WindowShape,
    find_anchors,
    iter_window_equivalence_classes,
)
from tickloom.sources.store import materialize, release

_ANCHOR_BATCH_BYTES = 1 << 20
_MOST_RANGES = 1000

_ANCHOR_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, segment bigint, anchor bigint, first bigint, last bigint, lead_hash bigint,"
    " repeated boolean"
)

# A bucket outputs duplicate spans (``start`` to ``end``) and suffixes with unresolved windows for the next pass.
_BUCKET_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, start bigint, end bigint, anchor bigint, min_back bigint, max_back bigint,"
    " after binary, before binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 1 << 15,
    segment_bytes: int = 1 << 16,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs at another position in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may split a character.
    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows match
    each other. Rows are never merged by id, so ids may be null. ``bucket_rows`` and ``segment_bytes`` only control the
    size of each unit of work.
    """
    if min(min_bytes, bucket_rows, segment_bytes) < 1:
        raise ValueError("lengths and sizes must be positive")
    texts = docs.select(row_key(), text_bytes().alias("text"))
    spans = _find_duplicate_spans(
        texts, WindowShape(min_bytes), bucket_rows, segment_bytes
    )
    texts_with_spans = texts.join(spans, "row_key", "left")
    deduplicated_text = arrow_udf(_remove_spans, "binary")(
        expr("IF(spans IS NULL, NULL, text)"), "spans"
    )
    return select_columns(
        texts_with_spans.withColumn("kept", coalesce(deduplicated_text, "text")),
        *(
            "row_key.doc_id",
            "bigint(length(text)) AS n_bytes",
            "coalesce(spans, array()) AS spans",
            "kept",
        ),
    )


def _find_duplicate_spans(
    texts: DataFrame, shape: WindowShape, bucket_rows: int, segment_bytes: int
) -> DataFrame:
    """Return the materialized ``spans`` of each document that contains a duplicate window."""
    eligible_texts = texts.where(f"length(text) >= {shape.length}")
    segments = with_columns(
        eligible_texts,
        segment=f"explode(sequence(0L, length(text) - {shape.length}, {segment_bytes}))",
    )
    segments = with_columns(
        segments,
        text=f"substring(text, int(segment + 1), {segment_bytes + shape.length - 1})",
    )
    anchors = materialize(_extract_anchors(segments, shape), "zstd")
    periodic_spans = select_columns(
        anchors.where("repeated"),
        "row_key",
        start="segment + first",
        end=f"segment + last + {shape.length}",
    )

    suffixes = materialize(
        _suffixes_with_shared_prefixes(segments, anchors.where("NOT repeated"), shape),
        "zstd",
    )
    forward_pass = _range_partition_suffixes(suffixes, "after", shape, bucket_rows)
    release(suffixes)
    backward_pass = _range_partition_suffixes(
        forward_pass.where("anchor IS NOT NULL"), "before", shape, bucket_rows
    )

    boundary_windows = select_columns(
        backward_pass.where("anchor IS NOT NULL"),
        "row_key",
        start="anchor - min_back",
        end=f"anchor - min_back + {shape.length}",
        twins=f"count(*) {over(['after', 'before'])}",
    )
    span_sources = [
        periodic_spans,
        forward_pass,
        backward_pass,
        boundary_windows.where("twins > 1"),
    ]
    raw_spans = union_all(
        df.select("row_key", "start", "end") for df in span_sources
    ).where("start IS NOT NULL")
    spans = materialize(_merge_spans(raw_spans))
    release(anchors, forward_pass, backward_pass)
    return spans


def _extract_anchors(segments: DataFrame, shape: WindowShape) -> DataFrame:
    def iter_anchor_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _ANCHOR_BATCH_BYTES):
            anchors = find_anchors(*flatten_binary_column(batch["text"]), shape)
            text_indices = anchors.pop("text")
            yield pa.record_batch(
                {
                    name: batch[name].take(text_indices)
                    for name in ("row_key", "segment")
                }
                | anchors
            )

    return segments.mapInArrow(iter_anchor_batches, _ANCHOR_SCHEMA)


def _suffixes_with_shared_prefixes(
    segments: DataFrame, anchors: DataFrame, shape: WindowShape
) -> DataFrame:
    """Extract the bytes covered by the windows of each anchor whose lead hash occurs more than once.

    ``after`` starts at the anchor, and ``up_to_lead`` runs from the first window's start to the end of the lead.
    """
    hash_counts = materialize(
        aggregate(anchors, ["lead_hash"], count="count(*)").where("count > 1")
    )
    joined = salted_join(
        anchors,
        hash_counts,
        "lead_hash",
        "row_key, anchor",
        select_hot_keys(hash_counts, "lead_hash", anchors.count()),
    )
    candidates = aggregate(
        joined.where("count IS NOT NULL"),
        ["row_key", "segment"],
        places="collect_set(struct(anchor, first, last))",
    )
    return select_columns(
        segments.join(candidates, ["row_key", "segment"]).selectExpr(
            "*", "inline(sort_array(places))"
        ),
        "row_key",
        anchor="segment + anchor",
        min_back="anchor - last",
        max_back="anchor - first",
        after=f"substring(text, int(anchor + 1), int(last + {shape.length} - anchor))",
        up_to_lead=f"substring(text, int(first + 1), int(anchor + {shape.lead} - first))",
    )


def _range_partition_suffixes(
    suffixes: DataFrame, side: str, shape: WindowShape, bucket_rows: int
) -> DataFrame:
    """Range-partition suffixes by the bytes on one side of their anchors, and find the duplicates in each bucket.

    The partition key includes tiebreakers so that duplicates cannot skew a bucket. The partition count is capped so
    that the split point sample does not grow with the corpus. If more buckets are needed than the cap allows, Spark
    sorts each partition on disk and its task processes one bucket at a time.
    """
    spark_schema = StructType.fromDDL(_BUCKET_SCHEMA)
    sort_keys = (side, "row_key", "anchor")
    arrow_schema = to_arrow_schema(spark_schema)
    parallelism = suffixes.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(-(-suffixes.count() // bucket_rows), parallelism)
    max_partitions = max(_MOST_RANGES, 2 * parallelism)
    partitioned, batch_rows = (
        suffixes.repartitionByRange(min(num_buckets, max_partitions), *sort_keys),
        math.inf,
    )
    if num_buckets > max_partitions:
        partitioned, batch_rows = (
            partitioned.sortWithinPartitions(*sort_keys),
            bucket_rows,
        )

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in rebatch_by_row_count(batches, batch_rows):
            for columns in _find_bucket_duplicates(bucket, side, shape):
                num_rows = len(columns["row_key"])
                arrays = [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in arrow_schema
                ]
                yield from pa.table(arrays, schema=arrow_schema).to_batches()

    return materialize(
        partitioned.mapInArrow(find_partition_duplicates, spark_schema), "zstd"
    )


def _find_bucket_duplicates(
    bucket: pa.Table, side: str, shape: WindowShape
) -> Iterator[dict]:
    """Yield the duplicate spans in a bucket partitioned by ``side``, then the rows to compare across buckets."""
    if side == "after":
        bucket = bucket.append_column(
            "before", pc.binary_reverse(bucket["up_to_lead"])
        ).drop_columns("up_to_lead")
    anchors = bucket["anchor"].to_numpy()

    # An anchor's windows overlap, so its nearest and furthest duplicate windows cover all those in between.
    nearest, first_unresolved = np.full((2, len(bucket)), shape.length)
    furthest = np.full(len(bucket), -1)
    unresolved_windows = []
    for offset, rows, class_ids, at_boundary in iter_window_equivalence_classes(
        bucket, side, shape
    ):
        _, first_indices, inverse, counts = np.unique(
            class_ids, return_index=True, return_inverse=True, return_counts=True
        )
        duplicate_rows = rows[counts[inverse] > 1]
        nearest[duplicate_rows], furthest[duplicate_rows] = (
            np.minimum(nearest[duplicate_rows], offset),
            offset,
        )
        first_unresolved[rows[at_boundary]] = np.minimum(
            first_unresolved[rows[at_boundary]], offset
        )
        if side == "before":
            unresolved_windows += [
                (row, offset)
                for row in rows[first_indices[at_boundary[first_indices]]].tolist()
            ]

    matched_rows = np.flatnonzero(furthest >= 0)
    spans = {
        "start": (anchors - furthest)[matched_rows],
        "end": (anchors - nearest)[matched_rows] + shape.length,
    }
    yield {"row_key": bucket["row_key"].take(matched_rows)} | spans

    if side == "after":
        rows = np.flatnonzero(first_unresolved < shape.length)
        passthrough_columns = ("row_key", "anchor", "max_back", "after", "before")
        yield {name: bucket[name].take(rows) for name in passthrough_columns} | {
            "min_back": first_unresolved[rows]
        }
    elif unresolved_windows:
        rows, offsets = np.array(unresolved_windows).T
        yield {name: bucket[name].take(rows) for name in ("row_key", "anchor")} | {
            "min_back": offsets,
            "after": [
                bucket["after"][row].as_py()[: shape.length - offset]
                for row, offset in unresolved_windows
            ],
            "before": [
                bucket["before"][row].as_py()[: shape.lead + offset]
                for row, offset in unresolved_windows
            ],
        }


def _merge_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted array per document."""
    starts_new_span = f"coalesce(start > max(end) {over(['row_key'], 'start, end', PRECEDING_FRAME)}, true)"
    flagged = with_columns(raw_spans, run_start=f"IF({starts_new_span}, start, NULL)")
    grouped = with_columns(
        flagged, start=f"max(run_start) {over(['row_key'], 'start, end')}"
    )
    merged = aggregate(grouped, ["row_key", "start"], end="max(end)")
    return aggregate(
        merged, ["row_key"], spans="sort_array(collect_list(struct(start, end)))"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            text_spans and remove_from_text(text, text_spans)
            for text, text_spans in pairs
        ],
        pa.binary(),
    )
