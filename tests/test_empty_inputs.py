"""Tests that empty input tables produce empty results or nulls rather than errors."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tickloom.plans import backtests, profiles, regressions, training


@pytest.fixture(scope="module")
def no_rows(odd_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for path in Path(odd_data).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "model_weights" else table.slice(0, 0),
            data_dir / path.name,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        backtests.backtest_summary,
        training.walk_forward_experiment,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_fixed_shape_reports_keep_all_rows_on_empty_input(spark, no_rows):
    assert [
        row.mean_corr
        for row in regressions.signal_characteristic_corr(spark, no_rows).collect()
    ] == [None] * 117
    assert [
        row.row_count for row in profiles.missing_return_audit(spark, no_rows).collect()
    ] == [0] * 22
