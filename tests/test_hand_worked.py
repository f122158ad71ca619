"""Tests against hand-calculated expected values, independent of any reference implementation."""

import math

import pytest

from tests.support import BAR_SCHEMA, bars_with_returns, collect_column, day, weekdays
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.operators import curves, evaluation, profiling, returns, windows
from tickloom.operators.portfolio import Portfolios

FIRST, SECOND, THIRD = weekdays("2024-01-01", 3)
SIGNAL_SCHEMA = "stock_id string, date date, up_prob double, next_ret double, market_cap double, fee double"
SHARPE_SCHEMA = "country string, regime string, sharpe double"


def assert_rows_approx_equal(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-12)


def counts(spark, **counts_by_country):
    schema = "country string, " + ", ".join(
        f"y{year} int" for year in range(1993, 2002)
    )
    return create_small_df(
        spark,
        [
            (country, *yearly_counts)
            for country, yearly_counts in counts_by_country.items()
        ],
        schema,
    )


def test_round_trip_fees_apply_only_to_long_and_short_legs(spark):
    rets = [0.1, 0.2, 0.0, 0.1, 0.3, 0.1]
    caps = [1, 3, 1, 1, 4, 1]
    fees = [0.01, 0.03, 0.5, 0.5, 0.02, 0.04]
    rows = [
        (str(i), FIRST, i, *values) for i, values in enumerate(zip(rets, caps, fees))
    ]
    returns_df = Portfolios.form(
        create_small_df(spark, rows, SIGNAL_SCHEMA), [], 3, "fee"
    ).returns()
    equal_weighted = [0.15 + 0.04, 0.05, 0.2 - 0.06, 0.14 - 0.19]
    value_weighted = [0.175 + 0.05, 0.05, 0.26 - 0.048, 0.212 - 0.225]
    assert collect_column(returns_df, "ret", ["weighting", "bucket"]) == pytest.approx(
        equal_weighted + value_weighted
    )


def test_trades_use_drifted_weights_from_previous_rebalance(spark):
    # The initial portfolio grows to 1 + 0.5 - 0.25. The second date is skipped because all its signals are equal.
    initial_rows = [("a", FIRST, 0.1, 0.25), ("b", FIRST, 0.9, 0.5)]
    later_rows = [
        ("a", SECOND, 0.5, 9.0),
        ("b", SECOND, 0.5, 9.0),
        ("b", THIRD, 0.2, 0.0),
        ("c", THIRD, 0.7, 0.0),
    ]
    signals_df = create_small_df(
        spark, [(*row, 1, 0) for row in initial_rows + later_rows], SIGNAL_SCHEMA
    )
    trades_df = (
        Portfolios.form(signals_df, [])
        .latest_trades()
        .where(f"weighting = 'ew' AND date = '{THIRD}'")
    )
    assert_rows_approx_equal(
        collect_column(trades_df, "(target, held, trade)", "stock_id"),
        [(0, -1, 1), (-1, 1.2, -2.2), (1, 0, 1)],
    )

    opening_trades_df = (
        Portfolios.form(signals_df.where(f"date < '{THIRD}'"), [])
        .latest_trades()
        .where("weighting = 'vw'")
    )
    assert collect_column(opening_trades_df, "(date, target, held)", "stock_id") == [
        (FIRST, -1, 0),
        (FIRST, 1, 0),
    ]
    total_loss_trades_df = Portfolios.form(
        with_columns(signals_df, next_ret="IF(stock_id = 'a', 1D, 0D)"), []
    ).latest_trades()
    assert collect_column(total_loss_trades_df, "held") == [None] * 6


def test_delay_shifts_holding_period_start_and_end(spark):
    # Weeks end on rows 0, 2 and 4, so the first signal's holding period is rows 3-4, or rows 8-9 with a delay of 5.
    bars_df = bars_with_returns(
        spark, [9, 9, 9, 0.1, 0.2, -0.5, 1.0, 0.3, 0.0, -0.1], "2024-01-01"
    )
    calendar_df = create_small_df(
        spark,
        [("week", date) for date in weekdays("2024-01-01", 7)[::2]],
        "freq string, date date",
    )
    returns_df = returns.period_returns(
        returns.build_panel(bars_df, calendar_df), delays=range(6)
    )
    actual = collect_column(
        returns_df, f"({', '.join(f'next_ret_delay{delay}' for delay in range(6))})"
    )
    assert_rows_approx_equal(
        actual[:2], [(0.32, -0.4, 0, 1.6, 0.3, -0.1), (0, 1.6, 0.3, -0.1, None, None)]
    )


def test_resampled_bars(spark):
    daily_values = [(1, 4, 1, 2, 10, 0.1), (2, 3, None, None, None, 0.1)]
    daily_values += [(None, None, 5, 6, None, -0.5), (7, None, 4, 8, None, 0.2)]
    rows = [
        ("A", date, *values[:5], 1, values[5], 1)
        for date, values in zip(weekdays("2024-01-01", 4), daily_values)
    ]
    history_df = returns.with_return_index(create_small_df(spark, rows, BAR_SCHEMA))
    actual = collect_column(
        windows.resample_bars(history_df, "true", 4, 2),
        "(bar, open, high, low, close, vol, ret)",
        "bar",
    )
    assert_rows_approx_equal(
        actual, [(0, 1, 4, 1, None, 10, 0.21), (1, None, None, 4, 8, 0, -0.4)]
    )


def test_back_adjustment_handles_split_and_stops_at_total_loss(spark):
    daily_values = [(5, 5, 0.0), (90, 100, -1.0), (1, None, 0.25), (44, 50, -0.2)]
    rows = [
        ("A", date, o, o, o, c, 1, 1, ret, 1)
        for date, (o, c, ret) in zip(weekdays("2024-01-01", 4), daily_values)
    ]
    adjusted_df = returns.back_adjust_prices(
        create_small_df(spark, [*rows, ("B", *rows[2][1:])], BAR_SCHEMA)
    )
    assert_rows_approx_equal(
        collect_column(adjusted_df, "(adj_open, adj_close)"),
        [(None, None), (45, 50), (None, 62.5), (44, 50)],
    )


def test_stock_is_delisted_after_more_than_180_inactive_days(spark):
    rows = [
        ("US", "a", "2024-01-01"),
        ("US", "a", "2024-06-30"),
        ("US", "b", "2024-01-02"),
        ("US", "c", "2024-01-01"),
    ]
    rows = [
        (market, stock, day(date))
        for market, stock, date in [*rows, ("CN", "d", "2020-01-01")]
    ]
    coverage_df = profiling.listing_coverage(
        create_small_df(spark, rows, "market string, stock_id string, date date")
    )
    actual = collect_column(coverage_df, "(status, status_count)", "stock_id")
    assert actual == [("active", 2), ("active", 2), ("delisted", 1), ("active", 1)]


def test_reconciles_vendor_returns_with_price_changes(spark):
    # A missing close is forward-filled, so the discrepancies are 0.1, 0 and 0.5 (at the split).
    daily_values = [(None, 0.0), (10, 0.3), (None, 0.1), (12, 0.2), (6, 0.0)]
    rows = [
        ("A", date, *values)
        for date, values in zip(weekdays("2024-01-01", 5), daily_values)
    ]
    discrepancies_df = profiling.reconcile_returns(
        create_small_df(
            spark, rows, "stock_id string, date date, close double, ret double"
        )
    )
    assert_rows_approx_equal(
        discrepancies_df.collect(),
        [("A", 3, 0.2, math.sqrt(0.07), 0, 0.05, 0.1, 0.3, 0.5)],
    )


def test_extreme_bucket_correlations(spark):
    rows = [
        ("a", 0, 0.1, 0.1, 1.0),
        ("b", 5, 0.15, 9.0, 1.0),
        ("c", 9, 0.2, 0.6, 0.5),
        ("d", 9, 0.3, 0.4, 0.5),
    ]
    df = create_small_df(
        spark,
        rows,
        "stock_id string, bucket int, up_prob double, next_ret double, ew_weight double",
    )
    # Equal-weighted return contributions are 0.1, 0.3 and 0.2; the value-weighted ones are constant.
    holdings_df = with_columns(df, date=f"DATE'{FIRST}'", vw_weight="0D")
    actual = collect_column(
        evaluation.extreme_bucket_correlations(holdings_df, []),
        "(dates, spearman, pearson)",
        "weighting",
    )
    assert_rows_approx_equal(actual, [(1, 0.5, 0.5), (0, None, None)])


def test_yearly_report_weights_years_equally(spark):
    rows = [
        (2022, 0.9, 0.1),
        (2022, 0.6, 0.0),
        (2022, 0.5, -0.1),
        (2022, 0.8, 0.2),
        (2023, 0.2, 0.1),
        (2024, 0.7, 0.1),
    ]
    df = create_small_df(spark, rows, "year int, up_prob double, next_ret double")
    signals_df = with_columns(df, date="make_date(year, 1, 1)")
    assert_rows_approx_equal(
        evaluation.yearly_report(signals_df, []).orderBy("period").collect(),
        [
            ("2022", 4, 0.5, 0.75, 0.7, 0.75, 2 / 3, 1),
            ("2023", 1, 1, 0, 0.2, 0, None, 0),
            ("2024", 1, 1, 1, 0.7, 1, 1, None),
            ("IS mean", 2.5, 0.75, 0.375, 0.45, 0.375, 2 / 3, 0.5),
            ("OOS mean", 1, 1, 1, 0.7, 1, 1, None),
        ],
    )


def test_roc_auc_counts_ties_as_half(spark):
    rows = [("a", 0.1, 0), ("a", 0.5, 0), ("a", 0.5, 1), ("a", 0.9, 1), ("b", 0.3, 1)]
    signals_df = with_columns(
        create_small_df(spark, rows, "model string, up_prob double, label int"),
        stock_id="''",
        date="0",
    )
    assert collect_column(
        evaluation.roc_areas(signals_df, ["model"]), "roc_area", "model"
    ) == [3.5 / 4, None]


def test_curves_are_scaled_to_benchmark_volatility(spark):
    series = {"9": [0.4, -0.4], "H-L": [0.1, 0.1], "benchmark": [0.1, -0.1]}
    rows = [
        (name, date, ret)
        for name, rets in series.items()
        for date, ret in zip((FIRST, SECOND), rets)
    ]
    scaled_df = curves.scale_to_benchmark_volatility(
        create_small_df(spark, rows, "series string, date date, ret double"), []
    )
    actual = collect_column(
        scaled_df.where(f"date = '{SECOND}'"),
        "(scale, scaled_ret, cum_log_ret)",
        "series",
    )
    assert_rows_approx_equal(
        actual,
        [(0.25, -0.1, math.log(0.99)), (None, None, None), (1, -0.1, math.log(0.99))],
    )
