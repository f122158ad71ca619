"""Hamming distance search over 64-bit fingerprints using meet-in-the-middle ball hashing.

Two fingerprints within distance ``d`` share a variant that lies within half of ``d`` of both. Each fingerprint emits
all variants in that half-radius Hamming ball, variants are shuffled, and colliding fingerprints are verified.

The shuffle key is a variant's bit prefix, its *cell*. All of a fingerprint's variants in one cell are shuffled as a
single row, and the receiving task enumerates their suffixes. At distance 4, 79 rows represent the 2,081 variants.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, expr, lit

from tickloom.functions.frames import aggregate, union_all
from tickloom.sources.store import materialize

_MIN_CELL_BITS = 12
_BITS_PER_SPLIT = 8
_VARIANTS_PER_TASK = 1 << 25


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, variants_per_cell: int = 1 << 21
) -> DataFrame:
    """Return distinct edges ``a``-``b`` within ``max_distance`` bits, enough to transitively connect all such pairs.

    The ``fingerprint`` column must be unique. Fingerprints that share a variant are linked to one representative
    rather than pairwise. A cell that exceeds ``variants_per_cell``, for example around a large cluster of
    near-duplicates, is split on a longer prefix until it fits or is a single variant.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "the distance must be from 0 to 8 bits; larger half balls have millions of variants"
        )
    radius = (max_distance + 1) // 2
    num_variants = fingerprints.count() * _hamming_ball_size(64, radius)
    prefix_bits = min(
        max((4 * num_variants // variants_per_cell).bit_length(), _MIN_CELL_BITS), 64
    )

    assignments = _refine_cells(
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("cell")),
        0,
        prefix_bits,
        radius,
    )
    final_assignments = []
    while prefix_bits < 64:
        ball_sizes = lit(
            [_hamming_ball_size(64 - prefix_bits, flips) for flips in range(radius + 1)]
        )
        cells = assignments.groupBy("cell").agg(
            F.sum(ball_sizes[_remaining_flips(prefix_bits, radius)]).alias("load")
        )
        hot_cells = materialize(
            cells.where(col("load") > variants_per_cell).select("cell")
        )
        if hot_cells.isEmpty():
            break
        final_assignments.append(
            assignments.join(hot_cells, "cell", "left_anti").withColumn(
                "bits", lit(prefix_bits)
            )
        )
        new_prefix_bits = min(prefix_bits + _BITS_PER_SPLIT, 64)
        assignments, prefix_bits = (
            _refine_cells(
                materialize(assignments.join(hot_cells, "cell", "left_semi")),
                prefix_bits,
                new_prefix_bits,
                radius,
            ),
            new_prefix_bits,
        )
    final_assignments.append(assignments.withColumn("bits", lit(prefix_bits)))

    def find_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask_cache: dict[int, np.ndarray] = {}
        for batch in batches:
            edge_arrays = [np.empty((2, 0), np.uint64)]
            for cell, cell_bits, members in zip(
                batch["cell"].to_numpy().view(np.uint64),
                batch["bits"],
                batch["members"],
            ):
                suffix_bits = 64 - cell_bits.as_py()
                if suffix_bits not in mask_cache:
                    mask_cache[suffix_bits] = np.array(
                        _hamming_ball_masks(suffix_bits, radius), np.uint64
                    )
                collisions = _find_collisions(
                    cell,
                    members.values.to_numpy().view(np.uint64),
                    suffix_bits,
                    mask_cache[suffix_bits],
                    radius,
                )
                edge_arrays.append(_build_verified_edges(*collisions, max_distance))
            a, b = np.hstack(edge_arrays).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})

    num_partitions = max(
        num_variants // _VARIANTS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    shuffled = union_all(final_assignments).repartition(num_partitions, "cell")
    cells = aggregate(
        shuffled, ["cell", "bits"], members="collect_list(fingerprint)"
    ).where("size(members) > 1")
    return cells.mapInArrow(find_cell_edges, "a bigint, b bigint")


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``num_bits`` with at most ``radius`` bits set, in ascending popcount order."""
    bit_combinations = (
        itertools.combinations(range(num_bits), flips) for flips in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in positions)
        for positions in itertools.chain.from_iterable(bit_combinations)
    ]


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(radius + 1))


def _leading_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND(
        lit(-(1 << 64 - num_bits) if num_bits else 0).cast("bigint")
    )


def _remaining_flips(prefix_bits: int, radius: int) -> Column:
    """Return the bit flips left within ``radius`` after matching a fingerprint's prefix to its cell."""
    return radius - bit_count(
        _leading_bits(col("fingerprint"), prefix_bits).bitwiseXOR(col("cell"))
    )


def _refine_cells(
    assignments: DataFrame, prefix_bits: int, new_prefix_bits: int, radius: int
) -> DataFrame:
    """Extend cell prefixes to ``new_prefix_bits``, emitting a row for each subcell where a fingerprint has variants."""
    masks = (
        (
            np.array(
                _hamming_ball_masks(new_prefix_bits - prefix_bits, radius), np.uint64
            )
            << np.uint64(64 - new_prefix_bits)
        )
        .view(np.int64)
        .tolist()
    )
    masks_by_flips = (
        ", ".join(
            f"{mask}L"
            for mask in masks[
                : _hamming_ball_size(new_prefix_bits - prefix_bits, flips)
            ]
        )
        for flips in range(radius + 1)
    )
    allowed_masks = array(*(expr(f"array({literals})") for literals in masks_by_flips))[
        _remaining_flips(prefix_bits, radius)
    ]
    next_bits = _leading_bits(col("fingerprint"), new_prefix_bits).bitwiseXOR(
        _leading_bits(col("fingerprint"), prefix_bits)
    )
    exploded = assignments.select(
        "fingerprint", "cell", explode(allowed_masks).alias("flip")
    )
    return exploded.select(
        "fingerprint",
        col("cell").bitwiseOR(next_bits.bitwiseXOR(col("flip"))).alias("cell"),
    )


def _find_collisions(
    cell: np.uint64,
    fingerprints: np.ndarray,
    suffix_bits: int,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of a cell's colliding variants and the fingerprints that generated them."""
    nearest_variants = cell | fingerprints & np.uint64((1 << suffix_bits) - 1)
    remaining_flips = radius - np.bitwise_count(nearest_variants ^ fingerprints)
    balls = [
        (remaining_flips == flips, masks[: _hamming_ball_size(suffix_bits, flips)])
        for flips in range(radius + 1)
    ]
    variants = np.concatenate(
        [(nearest_variants[selected, None] ^ ball).ravel() for selected, ball in balls]
    )
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not len(duplicates):
        return duplicates, duplicates
    source_fingerprints = np.concatenate(
        [np.repeat(fingerprints[selected], len(ball)) for selected, ball in balls]
    )
    is_collision = (
        duplicates.take(np.searchsorted(duplicates, variants), mode="clip") == variants
    )
    return variants[is_collision], source_fingerprints[is_collision]


def _build_verified_edges(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each variant's fingerprints to a representative: the nearest one, with ties broken by smallest value.

    A pair collides on several variants but is emitted only at its midpoint: the smaller fingerprint with the lower
    half of the differing bits flipped. If a third fingerprint is the representative there, it forms a nearer or
    smaller pair with each of the two, so by induction they are still connected.
    """
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    representatives = fingerprints[np.searchsorted(variants, variants)]
    low = np.minimum(fingerprints, representatives)
    high = np.maximum(fingerprints, representatives)
    distance = np.bitwise_count(low ^ high)
    low_flips = low ^ variants
    high_flips = high ^ variants
    at_midpoint = (np.bitwise_count(low_flips) == distance // 2) & (
        low_flips < high_flips & -high_flips
    )
    return np.stack([low, high])[
        :, (low != high) & (distance <= max_distance) & at_midpoint
    ]
