"""Sum model-sized vectors across partitions, the reduce step in each iteration of model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PartialSums = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]]

BLOCK_SCHEMA = "number bigint, start bigint, block binary"

_VALUES_PER_BLOCK = 1 << 14

# Up to this many values (4 MB), collecting to the driver is faster than launching an aggregation stage.
_MAX_FETCHED_VALUES = 1 << 19


def vector_to_blocks(vector_id: int, vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a vector into :data:`BLOCK_SCHEMA` rows, with ``vector_id`` in the ``number`` column."""
    offsets = range(0, len(vector), _VALUES_PER_BLOCK)
    blocks = [
        vector[offset : offset + _VALUES_PER_BLOCK].astype(np.float64).tobytes()
        for offset in offsets
    ]
    return pa.record_batch(
        {"number": [vector_id] * len(offsets), "start": list(offsets), "block": blocks}
    )


def sum_blocks(blocks: DataFrame, values: int | None = None) -> dict[int, np.ndarray]:
    """Sum vectors by ID. Blocks are aggregated in a shuffle, so the driver receives each block only once.

    Shuffle files are cleaned up immediately. Spark would otherwise keep them until its next garbage collection,
    by which time a long iterative fit could have filled the disks. If the total number of ``values`` is known
    to be small, the blocks are collected without a shuffle and summed on the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (vector_id, offset), total in _sum_blocks(rows).items():
            yield pa.record_batch(
                {"number": [vector_id], "start": [offset], "block": [total.tobytes()]}
            )

    if values is not None and values <= _MAX_FETCHED_VALUES:
        collected = blocks.collect()
    else:
        summed_rdd = (
            blocks.repartition("number", "start")
            .mapInArrow(sum_partition, BLOCK_SCHEMA)
            .rdd
        )
        collected = summed_rdd.collect()
        summed_rdd.cleanShuffleDependencies(blocking=True)
    blocks_by_id: dict[int, list[np.ndarray]] = {}
    for (vector_id, _), total in _sum_blocks(sorted(collected)).items():
        blocks_by_id.setdefault(vector_id, []).append(total)
    return {
        vector_id: np.concatenate(vector_blocks)
        for vector_id, vector_blocks in blocks_by_id.items()
    }


def _sum_blocks(
    blocks: Iterable[tuple[int, int, bytes]],
) -> dict[tuple[int, int], np.ndarray]:
    totals: dict[tuple[int, int], np.ndarray] = {}
    for vector_id, offset, block in blocks:
        key = (vector_id, offset)
        values = np.frombuffer(block)
        totals[key] = totals[key] + values if key in totals else values
    return totals


def sum_vectors(df: DataFrame, partial_sums: PartialSums) -> dict[int, np.ndarray]:
    """Apply ``partial_sums`` to each partition and sum the resulting vectors by ID."""

    def serialize_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vector_id, vector in partial_sums(batches):
            yield vector_to_blocks(vector_id, vector)

    return sum_blocks(df.mapInArrow(serialize_partial_sums, BLOCK_SCHEMA))
