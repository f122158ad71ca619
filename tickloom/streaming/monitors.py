"""Streaming feeds for cleaned bars, volatility, latest charts and hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    drop_null_rows,
    with_columns,
    over,
)
from tickloom.operators import cleaning, signals
from tickloom.operators.charts import ChartSpec, draw_charts
from tickloom.operators.dedupe import keep_first
from tickloom.operators.evaluation import monthly_accuracy
from tickloom.operators.incremental import MAX_DAYS_PER_UNIT, period_start_sql
from tickloom.operators.ranking import top_rows
from tickloom.operators.returns import (
    STOCK_WINDOW,
    EWMA_DECAY,
    decay_weight_sum_sql,
    with_return_index,
)
from tickloom.sources.store import Workspace
from tickloom.streaming.feeds import Feed


def _parse_cn_lines(raw: DataFrame) -> DataFrame:
    """Parse Chinese records and drop those with a null key.

    Records with an invalid return are kept because a day's first record still takes precedence in deduplication.
    """
    return drop_null_rows(cleaning.parse_cn_rows(raw), cleaning.CN_KEY)


def _deduplicate_cn_lines(lines: DataFrame) -> DataFrame:
    return keep_first(lines, cleaning.CN_KEY, cleaning.CN_ORDER)


def cn_bar_feed(workspace: Workspace, unit: str = "month") -> Feed:
    """Build a feed of cleaned Chinese bars, each with its source shard and line number."""

    def clean_bars(lines: DataFrame) -> DataFrame:
        return cleaning.clean_cn_daily(lines, keep=(*cleaning.CN_ORDER, "period"))

    return Feed(
        workspace,
        unit,
        cleaning.CN_KEY,
        _parse_cn_lines,
        _deduplicate_cn_lines,
        clean_bars,
    )


def latest_chart_feed(
    workspace: Workspace, spec: ChartSpec, unit: str = "month"
) -> Feed:
    """Build a feed of each Chinese stock's chart as of its latest date, or the reason it cannot be drawn."""

    def get_latest_bars(bars_df: DataFrame, *keys: str) -> DataFrame:
        return top_rows(bars_df, keys, "date DESC", spec.rows_needed, "_age").drop(
            "_age"
        )

    def get_latest_bars_per_period(lines: DataFrame) -> DataFrame:
        bars_df = cleaning.clean_cn_daily(lines, keep=("period",))
        # A stock has at most one bar per day, so skip the shuffle when the period fits within the lookback window.
        return (
            bars_df
            if MAX_DAYS_PER_UNIT[unit] <= spec.rows_needed
            else get_latest_bars(bars_df, "stock_id", "period")
        )

    def draw_latest_charts(bars_df: DataFrame) -> DataFrame:
        history_df = with_columns(
            with_return_index(get_latest_bars(bars_df, "stock_id")),
            is_latest=f"lead(date) {STOCK_WINDOW} IS NULL",
        )
        return draw_charts(history_df, "is_latest", spec).selectExpr(
            "stock_id", "date", "image", "lit_count", "image_md5", "reason"
        )

    return Feed(
        workspace,
        unit,
        cleaning.CN_KEY,
        _parse_cn_lines,
        _deduplicate_cn_lines,
        get_latest_bars_per_period,
        draw_latest_charts,
    )


def volatility_feed(workspace: Workspace, unit: str = "month") -> Feed:
    """Build a feed of each US stock's variance forecast, total return and last close.

    Daily bars are reduced to partial aggregates per stock and period. These merge exactly, so a late-arriving row
    only requires recomputing its own period.
    """

    def parse_bars(raw: DataFrame) -> DataFrame:
        return cleaning.parse_valid_us_rows(raw).selectExpr(
            *cleaning.BAR_KEY, "close", "ret", "line_no"
        )

    def merge_partial_aggregates(partials_df: DataFrame, *keys: str) -> DataFrame:
        later_days_sql = (
            f"coalesce(sum(days) {over(keys, 'last_date DESC', PRECEDING_FRAME)}, 0)"
        )
        return aggregate(
            with_columns(partials_df, weight=f"pow({EWMA_DECAY}D, {later_days_sql})"),
            keys,
            days="sum(days)",
            last_date="max(last_date)",
            squares="sum(squares * weight)",
            log_growth="sum(log_growth)",
            last_close="max_by(last_close, IF(last_close IS NULL, NULL, last_date))",
        )

    def aggregate_by_period(bars_df: DataFrame) -> DataFrame:
        log_growth_sql = "IF(ret > -1, log1p(ret), double('-infinity'))"
        # Repartition before adding the derived columns to reduce shuffle size.
        bars_df = bars_df.repartition("stock_id", "period")
        daily_df = with_columns(
            bars_df,
            days="1L",
            last_date="date",
            squares="ret * ret",
            log_growth=log_growth_sql,
            last_close="close",
        )
        return merge_partial_aggregates(daily_df, "stock_id", "period")

    def aggregate_by_stock(period_stats_df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(period_stats_df, "stock_id").selectExpr(
            *(
                "stock_id",
                "days",
                "last_date",
                f"squares / {decay_weight_sum_sql('days')} AS next_ewma_var",
            ),
            *("expm1(log_growth) AS total_ret", "last_close"),
        )

    key = cleaning.BAR_KEY
    return Feed(
        workspace,
        unit,
        key,
        parse_bars,
        lambda lines: keep_first(lines, key, ["line_no"]),
        aggregate_by_period,
        aggregate_by_stock,
    )


def accuracy_feed(
    workspace: Workspace, period_returns_df: DataFrame, unit: str = "month"
) -> Feed:
    """Build a feed of each model's monthly hit rate by joining streamed predictions to stored period returns."""

    def compute_hit_rates(lines: DataFrame) -> DataFrame:
        joined_df = signals.join_returns(
            signals.unpivot_predictions(lines), period_returns_df
        )
        return with_columns(
            monthly_accuracy(joined_df, ["model_id"]),
            period=period_start_sql(unit, "month"),
        )

    if unit in ("day", "week"):
        raise ValueError("monthly hit rates need periods of whole months")
    key = ("stock_id", "date", "freq")
    return Feed(
        workspace,
        unit,
        key,
        signals.parse_predictions,
        signals.first_predictions,
        compute_hit_rates,
    )
