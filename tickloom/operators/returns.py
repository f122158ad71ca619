"""Build the daily panel and its derived tables, with returns for every horizon and lagged variance.

Horizons are measured in rows per stock, so they skip trading halts. Every step is a window partitioned
by stock, so the whole panel needs only one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.conventions import FORWARD_HORIZONS, FREQUENCIES
from tickloom.functions.frames import (
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    with_columns,
    explode_structs_sql,
    over,
    select_columns,
    struct_sql,
)
from tickloom.functions.numeric import snap_to_zero
from tickloom.operators.calendars import mark_period_ends
from tickloom.operators.cleaning import BAR_COLUMNS

EWMA_DECAY = 0.95
MAX_DELAY = 5

HORIZON_RETURNS = tuple(f"ret_{days}d" for days in FORWARD_HORIZONS)
PERIOD_RETURNS = tuple(f"ret_{name}" for name in FREQUENCIES)
FORWARD_RETURNS = HORIZON_RETURNS + PERIOD_RETURNS
PANEL_COLUMNS = (
    *BAR_COLUMNS,
    "market_cap",
    "log_ret",
    "cum_log_ret",
    "ewma_var",
    *FORWARD_RETURNS,
)

STOCK_WINDOW = over(["stock_id"], "date")
IS_PERIOD_END = " OR ".join(f"ends_{name}" for name in FREQUENCIES)


def with_return_index(
    bars: DataFrame, keys: Sequence[str] = ("stock_id",), order_by: str = "date"
) -> DataFrame:
    """Add a 1-based ``row_no`` and a cumulative ``index`` for computing the return between any two rows.

    The log return is undefined for a return of -1, so ``index.log`` sums the other log returns and
    ``index.wipeouts`` counts total losses. This keeps later returns well-defined if the stock continues trading.
    """
    cumulative_window = over(keys, order_by, CUMULATIVE_FRAME)
    index = struct_sql(
        log=f"sum(IF(ret > -1, log1p(ret), 0D)) {cumulative_window}",
        wipeouts=f"sum(IF(ret > -1, 0, 1)) {cumulative_window}",
    )
    return with_columns(
        bars, row_no=f"row_number() {over(keys, order_by)}", index=index
    )


def growth_factor_sql(start: str, end: str) -> str:
    """Return SQL for the product of (1 + ret) from index ``start`` (exclusive) to index ``end`` (inclusive)."""
    return f"IF({end}.wipeouts > {start}.wipeouts, 0D, exp({end}.log - {start}.log))"


def compound_return_sql(start: str, end: str) -> str:
    """Return SQL for the compound return between two index values."""
    return snap_to_zero(f"({growth_factor_sql(start, end)} - 1)")


def decay_weight_sum_sql(num_terms: str, decay: float = EWMA_DECAY) -> str:
    """Return SQL for the geometric series 1 + decay + decay^2 + ... with ``num_terms`` terms."""
    return f"((1 - pow({decay!r}D, {num_terms})) / {1 - decay!r}D)"


def with_ewma_variance(indexed: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Add ``ewma_var``, the exponentially weighted mean of squared returns over all preceding rows.

    Dividing by ``decay ** age`` turns the recursion into a running sum. That factor overflows on long
    histories, so rows are split into chunks (``_era``) that reset the age and carry over the previous chunk's
    final sum. Chunks are long enough that any older row has a weight below 1e-170.
    """
    chunk_size = int(400 / -math.log(decay))
    weight = f"pow({decay!r}D, _age)"
    df = with_columns(
        indexed,
        _era=f"(row_no - 1) div {chunk_size}",
        _age=f"(row_no - 1) % {chunk_size}",
    )
    df = with_columns(
        df,
        _sum=f"{weight} * sum(ret * ret / {weight}) {over(['stock_id', '_era'], 'row_no', CUMULATIVE_FRAME)}",
    )
    chunk_sum = f"IF(_age = 0, 0D, lag(_sum) {over(['stock_id'], '_era, row_no')})"
    prev_chunk_sum = f"last(IF(_age = {chunk_size - 1}, _sum, NULL), true) {over(['stock_id'], '_era, row_no', PRECEDING_FRAME)}"
    variance = f"try_divide({chunk_sum} + {weight} * coalesce({prev_chunk_sum}, 0D), {decay_weight_sum_sql('row_no - 1', decay)})"
    return select_columns(df, *indexed.columns, ewma_var=variance)


def with_forward_returns(indexed: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``ret_<N>d`` for each horizon where ``condition`` holds, and the next period's return at period ends."""
    end_indices = {
        f"ret_{days}d": f"lead(index, {days}) {STOCK_WINDOW}"
        for days in FORWARD_HORIZONS
    }
    conditions = dict.fromkeys(end_indices, condition)
    for name in FREQUENCIES:
        end_indices[f"ret_{name}"] = (
            f"lead(IF(ends_{name}, index, NULL)) IGNORE NULLS {STOCK_WINDOW}"
        )
        conditions[f"ret_{name}"] = f"ends_{name}"
    # snap_to_zero references its argument twice, so apply it in a separate projection. Otherwise the generated
    # code for ten returns is too large for the JVM to compile.
    raw_returns = {
        column: f"IF({conditions[column]}, {growth_factor_sql('index', column)} - 1, NULL)"
        for column in end_indices
    }
    return with_columns(
        with_columns(with_columns(indexed, **end_indices), **raw_returns),
        **{column: snap_to_zero(column) for column in end_indices},
    )


def with_market_cap_and_log_returns(indexed: DataFrame) -> DataFrame:
    """Add ``market_cap``, ``log_ret`` and ``cum_log_ret``. The last is null from the first total loss onward."""
    return with_columns(
        indexed,
        market_cap="close * shares",
        log_ret="log1p(ret)",
        cum_log_ret="IF(index.wipeouts = 0, index.log, NULL)",
    )


def build_panel(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``PANEL_COLUMNS`` for every bar, retaining the row number, return index and period-end flags."""
    indexed = with_return_index(mark_period_ends(bars, calendar))
    return with_market_cap_and_log_returns(
        with_ewma_variance(with_forward_returns(indexed))
    )


def build_period_panel(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Like :func:`build_panel`, with forward returns only at period ends. Downstream date windows reuse the sort."""
    indexed = with_return_index(mark_period_ends(bars, calendar))
    return with_market_cap_and_log_returns(
        with_forward_returns(with_ewma_variance(indexed), IS_PERIOD_END)
    )


def by_period(panel: DataFrame, freqs: Sequence[str] = tuple(FREQUENCIES)) -> DataFrame:
    """Explode each panel row into one row per period ending on its date, adding ``freq`` and ``period_ret``."""
    explode_expr = explode_structs_sql(
        struct_sql(freq=f"'{name}'", _ends=f"ends_{name}", period_ret=f"ret_{name}")
        for name in freqs
    )
    return panel.selectExpr("*", explode_expr).where("_ends").drop("_ends")


def with_segment_returns(panel: DataFrame, forward: bool = False) -> DataFrame:
    """Add ``ret_6_20d`` and ``ret_6_60d``, the returns over each horizon excluding its first week.

    By convention they are inverted: 1 / growth - 1 over rows 7 to N. If ``forward`` is set, they are the
    ordinary return over rows 6 to N.
    """
    df = with_columns(
        panel,
        _start=f"lead(index, {5 if forward else 6}) {STOCK_WINDOW}",
        **{
            f"ret_6_{days}d": f"lead(index, {days}) {STOCK_WINDOW}" for days in (20, 60)
        },
    )
    segment_returns = {
        end: (
            compound_return_sql("_start", end)
            if forward
            else snap_to_zero(
                f"(try_divide(1D, {growth_factor_sql('_start', end)}) - 1)"
            )
        )
        for end in ("ret_6_20d", "ret_6_60d")
    }
    return with_columns(df, **segment_returns).drop("_start")


def check_delays(delays: Sequence[int]) -> None:
    if not set(delays) <= set(range(MAX_DELAY + 1)):
        raise ValueError(
            f"delays must lie between 0 and {MAX_DELAY} days, not {list(delays)}"
        )


def period_returns(
    panel: DataFrame,
    skip_periods: int = 1,
    delays: Sequence[int] = (),
    forward_segments: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the backtest input table: one row per frequency, stock and period end with a non-null ``period_ret``.

    ``next_ret`` is the return earned by a signal on that date. By convention it skips one period
    (``skip_periods=1``); 0 uses the period that starts immediately. For each D in ``delays``,
    ``next_ret_delay<D>`` covers the same holding period with entry and exit delayed by D rows.
    """
    check_delays(delays)
    df = with_segment_returns(panel, forward_segments)
    delayed_indices = {
        f"next_ret_delay{delay}": f"lead(index, {delay}) {STOCK_WINDOW}"
        for delay in delays
    }
    period_ends = by_period(
        with_columns(df, **delayed_indices) if delayed_indices else df
    )
    period_window = over(["stock_id", "freq"], "date")
    holding_periods = {
        name: struct_sql(
            entry=f"lead({name}, {skip_periods}) {period_window}",
            exit=f"lead({name}, {skip_periods + 1}) {period_window}",
        )
        for name in delayed_indices
    }
    period_ends = with_columns(
        period_ends,
        next_ret=f"lead(period_ret, {skip_periods}) {period_window}",
        **holding_periods,
    )
    return select_columns(
        period_ends.where("period_ret IS NOT NULL"),
        *(
            "freq",
            "stock_id",
            "date",
            "market_cap",
            "log_ret",
            "ret_5d",
            "ret_20d",
            "ret_60d",
        ),
        *("ret_6_20d", "ret_6_60d", "period_ret", "next_ret", *keep),
        **{
            name: compound_return_sql(f"{name}.entry", f"{name}.exit")
            for name in delayed_indices
        },
    )


def index_period_returns(
    daily_returns: DataFrame, calendar: DataFrame, skip_periods: int = 1
) -> DataFrame:
    """Compound daily index returns between period ends; ``next_ret`` is aligned with :func:`period_returns`."""
    indexed = with_return_index(mark_period_ends(daily_returns, calendar), ["index_id"])
    explode_expr = explode_structs_sql(
        struct_sql(freq=f"'{name}'", _ends=f"ends_{name}") for name in FREQUENCIES
    )
    period_window = over(["index_id", "freq"], "date")
    period_ends = with_columns(
        indexed.selectExpr("*", explode_expr).where("_ends"),
        _previous=f"lag(index) {period_window}",
    )
    trailing_returns = select_columns(
        period_ends,
        "index_id",
        "freq",
        "date",
        trailing_ret=f"{growth_factor_sql('_previous', 'index')} - 1",
    )
    return with_columns(
        trailing_returns,
        next_ret=f"lead(trailing_ret, {skip_periods + 1}) {period_window}",
    )


def with_reversal_signal(indexed: DataFrame, days: int = 5) -> DataFrame:
    """Add ``reversal``, the negated return over the last ``days`` rows, rounded so that equal returns tie."""
    trailing_window = over(
        ["stock_id"], "date", f"ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
    )
    trailing_growth = f"IF(min(ret) {trailing_window} > -1, exp(sum(log1p(ret)) {trailing_window}), 0D)"
    return with_columns(
        indexed,
        reversal=f"IF(row_no >= {days}, round(1 - {trailing_growth}, 10), NULL)",
    )


def back_adjust_prices(bars: DataFrame) -> DataFrame:
    """Back-adjust prices relative to each stock's last close, dropping stocks whose last close is null."""
    df = with_columns(
        with_return_index(bars),
        _last=f"last(struct(close, index)) {over(['stock_id'], 'date', UNBOUNDED_FRAME)}",
    )
    df = with_columns(
        df,
        adj_close=f"try_divide(_last.close, {growth_factor_sql('index', '_last.index')})",
    )
    adjusted_prices = {
        f"adj_{name}": f"try_divide({name} * adj_close, close)"
        for name in ("open", "high", "low")
    }
    return select_columns(
        df.where("_last.close IS NOT NULL"),
        "stock_id",
        "date",
        **adjusted_prices,
        adj_close="adj_close",
    )
