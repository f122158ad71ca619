"""Tests for summing vectors across partitions."""

import numpy as np
import pytest

from tickloom.operators.reduce import BLOCK_SCHEMA, vector_to_blocks, sum_blocks


@pytest.mark.parametrize("length, shuffled", [(20_000, False), (200_000, True)])
def test_sum_blocks_shuffles_only_large_inputs(spark, length, shuffled):
    def generate_blocks(batches):
        for batch in batches:
            for value in batch["id"].to_pylist():
                yield vector_to_blocks(value % 2, value * np.arange(length))

    sc = spark.sparkContext
    job_group = f"sum-{length}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        totals = sum_blocks(
            spark.range(6, numPartitions=3).mapInArrow(generate_blocks, BLOCK_SCHEMA),
            6 * length,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert np.array_equal([totals[0], totals[1]], np.outer([6, 9], np.arange(length)))
    assert (len(sc.statusTracker().getJobIdsForGroup(job_group)) > 1) == shuffled
