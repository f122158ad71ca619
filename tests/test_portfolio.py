"""Tests for portfolios and forecast metrics using hand-calculated expected values."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import collect_column, list_data_files, weekdays
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.operators import curves, evaluation
from tickloom.operators.portfolio import Portfolios, assign_buckets
from tickloom.plans import backtests

DATES = weekdays("2024-01-01", 6)


def signals(spark, *cross_sections):
    """Build a signals DataFrame from one cross-section of (stock_id, up_prob, next_ret) tuples per date."""
    rows = [
        ("m", date, *row, 1.0)
        for date, cross_section in zip(DATES, cross_sections)
        for row in cross_section
    ]
    return create_small_df(
        spark,
        rows,
        "model string, date date, stock_id string, up_prob double, next_ret double, market_cap double",
    )


def test_ties_share_a_bucket(spark):
    signals_df = signals(
        spark,
        [
            (stock_id, value, 0.0)
            for stock_id, value in zip("ABCDEF", [1, 1, 1, 2, 3, 4])
        ],
    )
    assert collect_column(
        assign_buckets(signals_df, ["model"], 3), "bucket", "stock_id"
    ) == [0, 0, 0, 1, 2, 2]


def test_turnover_carries_positions_over_skipped_dates(spark):
    tied = [("A", 0.5, 0.3), ("B", 0.5, 0.1)]
    total_loss = [("A", 0.9, -0.5), ("C", 0.1, 0.5)]
    signals_df = signals(
        spark, tied, [("A", 0.9, 0.1), ("B", 0.1, -0.05)], tied, total_loss, total_loss
    )
    long_short_df = (
        Portfolios.form(signals_df, ["model"])
        .periods()
        .where("weighting = 'ew' AND bucket = 'H-L'")
    )
    assert collect_column(long_short_df, "ret") == pytest.approx([0, 0.15, 0, -1, -1])
    assert collect_column(long_short_df, "turnover") == pytest.approx(
        [None, 0, 0, 0.934783, None]
    )


def test_backtest_accepts_custom_signal_table(spark, workspace, tmp_path):
    signals_df = signals(
        spark,
        *([("A", 3, gain), ("B", 2, 0.0), ("C", 1, -0.01)] for gain in (0.01, 0.03))
    )
    summary_df = backtests.run_backtest(
        signals_df, ["model"], workspace, "month", buckets=3
    ).summary.where("weighting = 'vw'")
    assert collect_column(summary_df, "bucket", "bucket") == ["0", "1", "2", "H-L"]
    assert collect_column(summary_df, "ann_ret", "bucket") == pytest.approx(
        [-0.12, 0, 0.24, 0.36]
    )
    assert collect_column(summary_df, "sharpe", "bucket") == pytest.approx(
        [None, None, math.sqrt(24), math.sqrt(54)]
    )
    assert {
        path.parts[-5] for path in list_data_files(tmp_path, "model=m/weighting=vw")
    } == {"returns.csv", "summary.csv"}


def test_backtest_rejects_invalid_arguments(spark, workspace, odd_data):
    signals_df = signals(spark, [("A", 0.5, 0.0)])
    with pytest.raises(ValueError, match="unknown frequency"):
        backtests.run_backtest(signals_df, [], workspace, "day")
    with pytest.raises((PySparkException, Py4JJavaError), match="unknown frequency"):
        backtests.run_backtest(with_columns(signals_df, freq="'day'"), [], workspace)
    with pytest.raises(ValueError, match="up_prob"):
        backtests.run_backtest(signals_df.drop("up_prob"), [], workspace, "week")
    with pytest.raises(ValueError, match="transaction_fee"):
        backtests.run_backtest(signals_df, [], workspace, "week", fee="transaction_fee")
    with pytest.raises(ValueError, match="ret_7d"):
        backtests.backtest_return_segments(
            spark, odd_data, segments={"month": ["ret_7d"]}
        )


def test_signal_returns_filters_by_year_range(spark, odd_data):
    filtered_df = backtests.signal_returns(spark, odd_data, years=(2023, 2023))
    assert filtered_df.selectExpr("year(date)").distinct().collect() == [(2023,)]


def test_cumulative_returns_preserve_sign_after_total_loss(spark):
    returns_df = create_small_df(
        spark,
        [("s", *point) for point in zip(DATES, [1.0, -1.5, 1.0])],
        "series string, date date, ret double",
    )
    cumulative_df = curves.with_cumulative_returns(returns_df, ["series"])
    assert collect_column(cumulative_df, "cum_ret") == [1, -2, -3]
    assert collect_column(cumulative_df, "cum_log_ret") == pytest.approx(
        [math.log(2), None, None]
    )


def test_forecast_metrics(spark):
    signals_df = signals(
        spark, list(zip("ABCD", [0.9, 0.6, 0.5, 0.2], [0.1, 0.0, 0.1, -0.1]))
    )
    metrics = evaluation.forecast_metrics(signals_df, ["model"]).first()
    assert (metrics.tp, metrics.tn, metrics.fp, metrics.fn) == (1, 1, 1, 1)
    assert (metrics.accuracy, metrics.diff, metrics.mcc, metrics.loss) == pytest.approx(
        (0.5, 0, 0, 0.4844855)
    )


@pytest.mark.parametrize("clip, loss", [(None, None), (0.01, -math.log(0.01))])
def test_loss_of_fully_confident_wrong_forecast_is_null_unless_clipped(
    spark, clip, loss
):
    metrics = evaluation.forecast_metrics(
        signals(spark, [("A", 1.0, -0.1)]), ["model"], clip
    ).first()
    assert (metrics.loss, metrics.mcc, metrics.spearman) == pytest.approx(
        (loss, None, None)
    )


def test_epochs_after_early_stopping_are_ignored(spark):
    margins = {0: {0: 1.0, 1: 2.0, 2: 2.0, 3: 0.0, 4: 9.0}, 1: {0: 1.0, 5: 2.0, 6: 1.0}}
    rows = [
        ("m", member, epoch, margin, 1)
        for member, epochs in margins.items()
        for epoch, margin in epochs.items()
    ]
    outputs_df = create_small_df(
        spark,
        rows,
        "model_id string, member_no int, epoch_no int, margin double, label int",
    )
    assert collect_column(
        evaluation.best_epochs(outputs_df), "best_epoch", "member_no"
    ) == [1, 5]
