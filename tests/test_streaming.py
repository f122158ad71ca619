"""Tests that streaming feeds converge to the batch result regardless of file order or interruptions."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    collect_column,
    list_data_files,
    run_sql_definition,
    run_sql,
)
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.operators.charts import ChartSpec, draw_charts
from tickloom.operators.evaluation import monthly_accuracy
from tickloom.operators.incremental import period_start_sql
from tickloom.operators.returns import with_return_index
from tickloom.plans.backtests import signal_returns, us_period_returns
from tickloom.plans.markets import cn_market
from tickloom.sources.formats import CSV_WRITE_OPTIONS
from tickloom.sources.store import Table
from tickloom.sources.tables import LAYOUTS, load_table
from tickloom.streaming import monitors
from tickloom.streaming.feeds import read_csv_stream


@pytest.fixture
def deliver(spark, odd_data, tmp_path):
    """Return a function that appends a table's matching rows to the input directory and opens a new stream on it."""

    def append_and_read_stream(table_name, predicate):
        input_dir = str(tmp_path / "incoming")
        load_table(spark, odd_data, table_name).where(predicate).coalesce(
            1
        ).write.options(**CSV_WRITE_OPTIONS).csv(input_dir, "append")
        return read_csv_stream(spark, input_dir, table_name, files_per_batch=1)

    return append_and_read_stream


def ingest_in_two_runs(feed, deliver, table_name):
    feed.catch_up(deliver(table_name, "line_no % 2 = 1"))
    return feed.catch_up(deliver(table_name, "line_no % 2 = 0 OR line_no < 100"))


def test_bar_feed_recovers_from_mid_batch_failure(
    odd_data, workspace, deliver, monkeypatch
):
    feed = monitors.cn_bar_feed(workspace)
    original_write_parts = Table.write_parts
    feed.catch_up(deliver("cn_daily", "shard = 'é.csv'"))

    def fail_after_first_write(table, df, partitions):
        original_write_parts(table, df, partitions)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "write_parts", fail_after_first_write)
        feed.catch_up(deliver("cn_daily", "shard = 'a.csv'"))
    assert_same_rows(
        feed.catch_up(deliver("cn_daily", "shard = 'B.csv'")),
        run_sql_definition("cn_bars_with_origin", odd_data),
    )


def test_earlier_record_with_invalid_return_removes_bar(spark, workspace, tmp_path):
    def make_raw_df(*records):
        rows = [
            (shard, 1, "01", date, *[1.0] * 6, ret, 1.0, 1.0, 1.0)
            for shard, date, ret in records
        ]
        return create_small_df(spark, rows, LAYOUTS["cn_daily"].schema)

    feed = monitors.cn_bar_feed(workspace, "month")
    feed.merge(make_raw_df(("b", "2024-01-02", "0.1"), ("c", "2024-02-02", "0.2")))
    january_files = list_data_files(tmp_path, "period=2024-01")
    feed.merge(make_raw_df(("a", "2024-02-02", "--")))
    assert collect_column(feed.current(), "ret") == [0.1]
    assert (
        january_files and list_data_files(tmp_path, "period=2024-01") == january_files
    )


def test_feed_without_input_files_is_empty(spark, workspace, tmp_path):
    (tmp_path / "incoming").mkdir()
    assert (
        monitors.volatility_feed(workspace)
        .catch_up(read_csv_stream(spark, str(tmp_path / "incoming"), "us_daily"))
        .isEmpty()
    )


def test_volatility_feed_matches_batch(odd_data, workspace, deliver):
    expected_sql = """
        SELECT stock_id, count(*) AS days, max(date) AS last_date, weighted_avg(ret * ret, weight) AS next_ewma_var,
               product(1 + ret) - 1 AS total_ret, arg_max(close, date) AS last_close
        FROM (SELECT *, pow(0.95, row_number() OVER (PARTITION BY stock_id ORDER BY date DESC)) AS weight FROM bars)
        GROUP BY stock_id
    """
    actual_df = ingest_in_two_runs(
        monitors.volatility_feed(workspace), deliver, "us_daily"
    )
    assert_same_rows(
        actual_df, run_sql(expected_sql, bars=run_sql_definition("us_bars", odd_data))
    )


def test_latest_chart_feed_matches_batch(spark, odd_data, workspace, deliver):
    history_df = with_columns(
        with_return_index(cn_market(spark, odd_data).bars),
        latest="max(date) OVER (PARTITION BY stock_id)",
    )
    actual_df = ingest_in_two_runs(
        monitors.latest_chart_feed(workspace, ChartSpec(20)), deliver, "cn_daily"
    )
    assert_same_rows(
        actual_df,
        draw_charts(history_df, "date = latest", ChartSpec(20)).select(
            actual_df.columns
        ),
    )


def test_accuracy_feed_matches_batch(spark, odd_data, workspace, deliver):
    feed = monitors.accuracy_feed(
        workspace, workspace.save("returns", us_period_returns(spark, odd_data))
    )
    assert_same_rows(
        ingest_in_two_runs(feed, deliver, "predictions"),
        monthly_accuracy(signal_returns(spark, odd_data), ["model_id"]),
    )


@pytest.mark.parametrize("unit, shuffles", [("month", False), ("quarter", True)])
def test_trimming_shuffles_only_when_period_exceeds_chart_window(
    spark, odd_data, workspace, unit, shuffles
):
    spec = ChartSpec(20)
    feed = monitors.latest_chart_feed(workspace, spec, unit)
    deduplicated_df = with_columns(
        feed.resolve(feed.parse(load_table(spark, odd_data, "cn_daily"))),
        period=period_start_sql(unit),
    )
    trimmed_df = feed.digest(workspace.save("lines", deduplicated_df))
    assert (
        "Exchange" in trimmed_df._jdf.queryExecution().executedPlan().toString()
    ) == shuffles
    assert (
        max(
            collect_column(
                trimmed_df.groupBy("stock_id", "period").count(), "count", "period"
            )
        )
        <= spec.rows_needed
    )
