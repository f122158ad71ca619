"""Tests for panel calculations on hand-calculated and extreme return series, and for incremental upserts."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    bars_with_returns,
    collect_column,
    list_data_files,
    run_sql_definition,
    run_sql,
    weekdays,
)
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.operators import incremental, returns
from tickloom.operators.dedupe import keep_last
from tickloom.plans.ingest import apply_corrections
from tickloom.sources.store import materialize
from tickloom.sources.tables import load_table


def panel(spark, daily_returns, every_day_is_period_end=False):
    dates = weekdays("1950-01-02", len(daily_returns) * every_day_is_period_end)
    calendar_df = create_small_df(
        spark, [("week", date) for date in dates], "freq string, date date"
    )
    return returns.build_panel(
        bars_with_returns(spark, daily_returns, "1950-01-02"), calendar_df
    )


def test_variance_uses_only_earlier_rows(spark):
    assert collect_column(
        panel(spark, [0.1, -0.1, 0.05, 0.0]), "ewma_var"
    ) == pytest.approx([None, 0.01, 0.01, 0.00737073])


def test_variance_matches_pandas_over_long_history(spark):
    daily_returns = pd.Series(np.random.default_rng(0).normal(0, 0.02, 26_000))
    expected = (daily_returns**2).ewm(alpha=0.05).mean()[:-1]
    assert collect_column(panel(spark, daily_returns.tolist()), "ewma_var")[
        1:
    ] == pytest.approx(expected.tolist(), rel=1e-11)


def test_total_loss_affects_only_return_windows_containing_it(spark):
    panel_df = panel(spark, [0.0, -1.0, 0.1, 0.0, 0.0, 0.0, 0.0])
    assert collect_column(panel_df, "ret_5d") == pytest.approx([-1, 0.1] + [None] * 5)
    assert collect_column(panel_df, "cum_log_ret") == [0] + [None] * 6


def test_offsetting_returns_compound_to_exactly_zero(spark):
    assert (
        collect_column(panel(spark, [0.3, 0.25, -0.2, 0.6, -0.375, 0.0]), "ret_5d")[0]
        == 0
    )


@pytest.mark.parametrize(
    "skip_periods, expected", [(1, [-0.1, 0.1, None]), (0, [0.1, -0.1, 0.1])]
)
def test_next_return_is_offset_by_skip_periods(spark, skip_periods, expected):
    returns_df = returns.period_returns(
        panel(spark, [0.0, 0.1, -0.1, 0.1], True), skip_periods, delays=[0]
    )
    assert collect_column(returns_df, "period_ret") == pytest.approx([0.1, -0.1, 0.1])
    assert (
        collect_column(returns_df, "next_ret")
        == collect_column(returns_df, "next_ret_delay0")
        == pytest.approx(expected)
    )


@pytest.mark.parametrize(
    "forward, expected", [(False, 1.01**-14 - 1), (True, 1.01**15 - 1)]
)
def test_segment_returns(spark, forward, expected):
    segments_df = returns.with_segment_returns(panel(spark, [0.01] * 21), forward)
    assert collect_column(segments_df, "ret_6_20d")[:2] == pytest.approx(
        [expected, None]
    )


def test_period_returns_rejects_out_of_range_delay(spark):
    with pytest.raises(ValueError, match="between 0 and 5"):
        returns.period_returns(panel(spark, [0.0]), delays=[6])


def test_corrections_are_order_independent_and_idempotent(spark, odd_data):
    raw_df = load_table(spark, odd_data, "us_daily")
    batches = [
        raw_df.limit(0),
        *(raw_df.where(f"line_no % 3 = {remainder}") for remainder in (2, 0, 2, 1)),
    ]
    expected_sql = """
        SELECT *, min(line_no) OVER day AS first_line_no FROM usable
        WINDOW day AS (PARTITION BY stock_id, date) QUALIFY line_no = max(line_no) OVER day
    """
    assert_same_rows(
        apply_corrections(spark, batches),
        run_sql(expected_sql, usable=run_sql_definition("usable_us_lines", odd_data)),
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_upsert_shuffles_once_when_batch_is_too_large_to_broadcast(
    spark, workspace, monkeypatch, broadcast_keys
):
    def upsert_range(start, end, line_no):
        batch_df = spark.range(start, end).selectExpr(
            "id AS stock_id",
            "date_add(DATE'2024-01-01', int(id % 50)) AS date",
            f"{line_no} AS line_no",
        )
        incremental.upsert(
            table,
            materialize(batch_df),
            key_cols,
            lambda df: keep_last(df, key_cols, ["line_no"]),
        )

    def spy_write_parts(df, partitions):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_parts(df, partitions)

    table = workspace.table("lines", "period")
    key_cols = ["stock_id", "date"]
    plans = []
    original_write_parts = table.write_parts
    monkeypatch.setattr(table, "write_parts", spy_write_parts)
    monkeypatch.setattr(
        incremental, "_MAX_BROADCAST_KEYS", broadcast_keys, raising=False
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        upsert_range(0, 100, 1)
        upsert_range(90, 200, 2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [plan.count("- Exchange ") for plan in plans] == [1, 1]
    assert collect_column(table.read(), "line_no", "stock_id") == [1] * 90 + [2] * 110


def rewritten_periods(directory, files_before):
    return {
        path.parent.name.removeprefix("period=")
        for path in list_data_files(directory) - files_before
    }


def test_single_day_correction_rewrites_one_monthly_partition(
    spark, odd_data, tmp_path
):
    raw_df = load_table(spark, odd_data, "us_daily")
    apply_corrections(spark, [raw_df], str(tmp_path))
    files_before = list_data_files(tmp_path)
    restated_df = with_columns(
        raw_df.where("trade_date = '2023-05-10'"),
        line_no="line_no + 1000000",
        ret="'0.5'",
    )
    corrected_df = apply_corrections(spark, [restated_df], str(tmp_path))
    assert rewritten_periods(tmp_path, files_before) == {"2023-05-01"}
    assert set(collect_column(corrected_df.where("date = '2023-05-10'"), "ret")) == {
        0.5
    }
