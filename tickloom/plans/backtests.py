"""Jobs that build decile portfolios from signals and report their performance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import frequency_attribute_sql, get_frequency
from tickloom.functions.frames import (
    drop_null_rows,
    with_columns,
    explode_structs_sql,
    struct_sql,
    require_columns,
)
from tickloom.operators import curves, returns
from tickloom.operators.portfolio import (
    Portfolios,
    assign_buckets,
    returns_by_date,
    summarize,
)
from tickloom.operators.signals import join_returns, filter_largest_stocks, load_signals
from tickloom.plans.markets import Market, for_both_markets, us_market
from tickloom.sources.store import Workspace, scratch_scope
from tickloom.sources.tables import load_table

MODEL_KEYS = ("model_id", "freq")

ALL_DELAYS = range(returns.MAX_DELAY + 1)

# Return columns for the first week and the remainder of each horizon.
SEGMENTS = {"month": ("ret_5d", "ret_6_20d"), "quarter": ("ret_5d", "ret_6_60d")}


@dataclass(frozen=True)
class Backtest:
    """Saved backtest results: returns by bucket and date, and their annualized summary."""

    periods: DataFrame
    summary: DataFrame


@scratch_scope()
def run_backtest(
    signals: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    freq: str | None = None,
    buckets: int = 10,
    fee: str | None = None,
    period_returns: DataFrame | None = None,
) -> Backtest:
    """Backtest a table of ``up_prob`` signals by ``stock_id`` and ``date``; ``keys`` identify each strategy.

    ``freq`` is required unless ``signals`` has that column. Returns and market caps are joined from
    ``period_returns`` if provided; otherwise ``signals`` must contain ``next_ret`` and ``market_cap``.
    """
    if freq is not None:
        signals = with_columns(signals, freq=f"'{get_frequency(freq).name}'")
    require_columns(
        signals, ["freq", "up_prob", *([fee] if fee else [])], "the signal table"
    )
    error_expr = "raise_error('unknown frequency ' || coalesce(freq, 'NULL'))"
    signals = with_columns(
        signals,
        freq=f"IF({frequency_attribute_sql('horizon')} IS NULL, {error_expr}, freq)",
    )
    if period_returns is not None:
        signals = join_returns(signals, period_returns)
    portfolios = Portfolios.form(
        signals, list(dict.fromkeys([*keys, "freq"])), buckets, fee
    )
    return store_backtest(portfolios.periods(), keys, workspace)


@scratch_scope()
def run_delayed_backtests(
    signals: DataFrame,
    period_returns: DataFrame,
    delays: Sequence[int],
    workspace: Workspace,
    traded: str = "true",
) -> Backtest:
    """Backtest each ``model_id`` and ``delay`` matching the ``traded`` filter, ranking stocks once for all delays."""
    cols_by_delay = {delay: f"next_ret_delay{delay}" for delay in delays}
    return_cols = list(cols_by_delay.values())
    joined_df = drop_null_rows(
        join_returns(signals, period_returns, return_cols), return_cols
    )
    ranked_df = assign_buckets(
        joined_df.selectExpr(
            *MODEL_KEYS, "stock_id", "date", "up_prob", "market_cap", *return_cols
        ),
        MODEL_KEYS,
    )
    unpivot_expr = explode_structs_sql(
        struct_sql(delay=str(delay), next_ret=column)
        for delay, column in cols_by_delay.items()
    )
    portfolios = Portfolios(
        ranked_df.selectExpr("*", unpivot_expr).where(traded), [*MODEL_KEYS, "delay"]
    )
    return store_backtest(
        portfolios.periods(), ["model_id", "delay"], workspace, layout=["delay"]
    )


def store_backtest(
    periods: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    layout: Sequence[str] = (),
) -> Backtest:
    """Write the return series and their summary as CSV, partitioned by strategy and weighting by default."""
    layout = layout or [*keys, "weighting"]
    periods = workspace.save("returns", periods, *layout, file_format="csv")
    summary = summarize(periods, list(dict.fromkeys([*keys, "freq"]))).drop(
        *{"freq"}.difference(keys)
    )
    return Backtest(
        periods, workspace.save("summary", summary, *layout, file_format="csv")
    )


def stored_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored US predictions as a long-format signal table."""
    return load_signals(load_table(spark, data_dir, "predictions"))


def us_period_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the US period-return table from the workspace, building it from vendor data if it is missing."""
    return us_market(spark, data_dir).return_table(Workspace(spark, out_dir))


def signal_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Join each stored US signal to its forward return and the stock's current market cap."""
    period_returns = us_period_returns(spark, data_dir, out_dir)
    if years is not None:
        period_returns = period_returns.where(f"year BETWEEN {years[0]} AND {years[1]}")
    joined_df = join_returns(
        stored_signals(spark, data_dir), period_returns, years=years
    )
    return joined_df.selectExpr(
        *MODEL_KEYS,
        "stock_id",
        "date",
        "up_prob",
        "next_ret",
        "market_cap",
        "transaction_fee",
    )


def stored_signal_portfolios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 10
) -> Portfolios:
    """Build bucket portfolios for every stored US signal."""
    return Portfolios.form(
        signal_returns(spark, data_dir, out_dir), MODEL_KEYS, buckets
    )


def decile_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 10
) -> DataFrame:
    """Return the holdings of each signal decile on each rebalancing date, with equal and value weights."""
    holdings = stored_signal_portfolios(spark, data_dir, out_dir, buckets).holdings()
    return holdings.selectExpr(
        "model_id",
        "date",
        "stock_id",
        "up_prob",
        "bucket",
        "ew_weight",
        "vw_weight",
        "next_ret",
    )


def decile_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 10
) -> DataFrame:
    """Compute the decile and long-short return series, and save a copy pivoted to one column per bucket."""
    series = (
        stored_signal_portfolios(spark, data_dir, out_dir, buckets)
        .returns()
        .drop("freq")
    )
    table = Workspace(spark, out_dir).table(
        "decile_returns", "model_id", "weighting", file_format="csv"
    )
    table.write(
        returns_by_date(series, ["model_id"], buckets).sortWithinPartitions(
            "model_id", "weighting", "date"
        )
    )
    return series


def portfolio_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the turnover of each long-short portfolio on each rebalancing date."""
    return stored_signal_portfolios(spark, data_dir, out_dir).turnover().drop("freq")


def backtest_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 10
) -> DataFrame:
    """Compute annualized return, volatility, Sharpe ratio and turnover per decile for every stored signal."""
    folder = Workspace(spark, out_dir).folder("backtests/gross")
    return run_backtest(
        signal_returns(spark, data_dir, out_dir), ["model_id"], folder, buckets=buckets
    ).summary


def backtest_net_of_fees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the stored signals net of transaction costs for opening and closing each long and short position."""
    folder = Workspace(spark, out_dir).folder("backtests/net")
    return run_backtest(
        signal_returns(spark, data_dir, out_dir),
        ["model_id"],
        folder,
        fee="transaction_fee",
    ).summary


def backtest_immediate_entry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the stored signals on the immediately following period, which the models were trained to forecast."""
    workspace = Workspace(spark, out_dir)
    period_returns = us_market(spark, data_dir).return_table(workspace, skip_periods=0)
    folder = workspace.folder("backtests/immediate")
    return run_backtest(
        stored_signals(spark, data_dir),
        ["model_id"],
        folder,
        period_returns=period_returns,
    ).summary


def backtest_delayed_entry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delays: Sequence[int] = ALL_DELAYS,
) -> DataFrame:
    """Measure signal decay by backtesting the same deciles at each entry delay, in days."""
    workspace = Workspace(spark, out_dir)
    period_returns = us_market(spark, data_dir).return_table(workspace, delays=delays)
    folder = workspace.folder("backtests/delayed")
    return run_delayed_backtests(
        stored_signals(spark, data_dir), period_returns, delays, folder
    ).summary


@scratch_scope()
def backtest_return_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: Mapping[str, Sequence[str]] = SEGMENTS,
) -> DataFrame:
    """Split monthly and quarterly performance into the first five days and the rest of the horizon."""
    return_cols = sorted(
        {column for segment_cols in segments.values() for column in segment_cols}
    )
    joined_df = join_returns(
        stored_signals(spark, data_dir),
        us_period_returns(spark, data_dir, out_dir),
        return_cols,
    )
    unpivot_expr = explode_structs_sql(
        struct_sql(
            _freq=f"'{get_frequency(freq).name}'",
            segment=f"'{column}'",
            next_ret=column,
        )
        for freq, segment_cols in segments.items()
        for column in segment_cols
    )
    portfolios = Portfolios.form(
        joined_df.drop("next_ret").selectExpr("*", unpivot_expr).where("freq = _freq"),
        [*MODEL_KEYS, "segment"],
    )
    folder = Workspace(spark, out_dir).folder("backtests/segments")
    return store_backtest(
        portfolios.periods(), ["model_id", "segment"], folder, layout=["segment"]
    ).summary


@scratch_scope()
def backtest_largest_stocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = (500, 20),
) -> DataFrame:
    """Backtest the stored signals on the N largest stocks per date, for each N in ``sizes``."""
    top_n_signals = filter_largest_stocks(
        stored_signals(spark, data_dir), ["model_id"], sizes
    )
    joined_df = join_returns(top_n_signals, us_period_returns(spark, data_dir, out_dir))
    folder = Workspace(spark, out_dir).folder("backtests/largest")
    periods = Portfolios.form(joined_df, [*MODEL_KEYS, "top_n"]).periods()
    return store_backtest(
        periods, ["model_id", "top_n"], folder, layout=["top_n"]
    ).summary


def reversal_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest a five-day reversal signal in both markets at every frequency. No model is required."""

    def build_signals(market: Market) -> DataFrame:
        period_returns = returns.period_returns(
            returns.with_reversal_signal(market.panel), keep=["reversal"]
        )
        return period_returns.selectExpr(
            "freq", "stock_id", "date", "reversal AS up_prob", "next_ret", "market_cap"
        )

    folder = Workspace(spark, out_dir).folder("backtests/reversal")
    return run_backtest(
        for_both_markets(spark, data_dir, build_signals), ["market", "freq"], folder
    ).summary


def _returns_with_us_benchmark(
    spark: SparkSession, data_dir: str, signals: DataFrame
) -> DataFrame:
    benchmark = curves.benchmark_by_weighting(
        load_table(spark, data_dir, "us_benchmark"), "period_end", "ewretx", "vwretx"
    )
    return curves.align_with_benchmark(
        Portfolios.form(signals, MODEL_KEYS).returns(), benchmark, ["model_id"]
    )


def benchmark_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute cumulative return curves for every decile portfolio and the market benchmark."""
    series = _returns_with_us_benchmark(
        spark, data_dir, signal_returns(spark, data_dir, out_dir)
    )
    return curves.with_cumulative_returns(series, ["model_id", "weighting", "series"])


def vol_adjusted_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the weekly equal-weight portfolios to the benchmark's volatility for comparison at equal risk."""
    weekly_signals = signal_returns(spark, data_dir, out_dir).where("freq = 'week'")
    series = _returns_with_us_benchmark(spark, data_dir, weekly_signals)
    return curves.scale_to_benchmark_volatility(
        series.where("weighting = 'ew'"), ["model_id"]
    )
