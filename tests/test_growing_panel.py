"""Tests that incremental panel loads avoid unnecessary shuffles and rewrites of wide rows."""

import pytest

from tests.support import assert_same_rows, bars_with_returns, weekdays
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.operators import incremental
from tickloom.operators.returns import PANEL_COLUMNS, build_panel


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_incremental_load_writes_only_changed_partitions_without_repartitioning(
    spark, workspace, monkeypatch, broadcast_keys
):
    dates = weekdays("2023-01-02", 330)
    single_stock_df = bars_with_returns(spark, [0.01, -0.02, 0.015] * 110)
    bars_df = with_columns(
        single_stock_df, stock_id="explode(array('steady', 'delisted', 'new'))"
    ).where(
        f"CASE stock_id WHEN 'delisted' THEN date < '{dates[300]}' WHEN 'new' THEN date > '{dates[328]}' ELSE true END"
    )
    period_ends = [
        ("quarter", dates[20]),
        ("quarter", dates[329]),
        ("month", dates[200]),
        ("month", dates[328]),
    ]
    calendar_df = create_small_df(spark, period_ends, "freq string, date date")
    table = workspace.table("panel", "period")
    writes = []
    original_write_parts = table.write_parts

    def spy_write_parts(df, partitions):
        writes.append(
            (df._jdf.queryExecution().executedPlan().toString(), set(partitions))
        )
        return original_write_parts(df, partitions)

    monkeypatch.setattr(table, "write_parts", spy_write_parts)
    monkeypatch.setattr(incremental, "_MAX_BROADCAST_KEYS", broadcast_keys)
    incremental.initialize_panel(
        table, bars_df.where(f"date < '{dates[328]}'"), calendar_df, "week"
    )
    initial_rows = set(table.read().collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        incremental.merge_into_panel(
            table, bars_df.where(f"date >= '{dates[328]}'"), calendar_df, "week"
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    assert_same_rows(
        *(
            df.select(*PANEL_COLUMNS)
            for df in (table.read(), build_panel(bars_df, calendar_df))
        )
    )
    assert writes[1][1] == {
        row.period for row in set(table.read().collect()) - initial_rows
    }
    assert not any("hashpartitioning(period" in plan for plan, _ in writes)
    if broadcast_keys:
        assert "SortMergeJoin" not in writes[1][0]
