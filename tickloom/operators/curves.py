"""Cumulative return curves. Each series has one row per rebalancing date, so window partitions are small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from tickloom.conventions import WEIGHTINGS
from tickloom.functions.frames import (
    CUMULATIVE_FRAME,
    with_columns,
    explode_structs_sql,
    over,
    struct_sql,
)
from tickloom.functions.numeric import MIN_DEVIATION, finite
from tickloom.operators.portfolio import LONG_SHORT

BENCHMARK = "benchmark"


def benchmark_by_weighting(
    df: DataFrame, date_col: str, ew_col: str, vw_col: str
) -> DataFrame:
    """Unpivot one return column per weighting into (freq, date, weighting, benchmark_ret) rows."""
    unpivot_sql = explode_structs_sql(
        struct_sql(weighting=f"'{name}'", benchmark_ret=finite(ret))
        for name, ret in zip(WEIGHTINGS, (ew_col, vw_col))
    )
    return df.selectExpr("freq", f"{date_col} AS date", unpivot_sql).where(
        "benchmark_ret IS NOT NULL"
    )


def align_with_benchmark(
    bucket_returns: DataFrame, benchmark: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each bucket and the benchmark as a ``series`` of ``ret``, restricted to their common dates."""
    joined_df = bucket_returns.join(benchmark, ["freq", "date", "weighting"])
    series_sql = explode_structs_sql(
        [
            struct_sql(series="bucket", ret="ret"),
            struct_sql(series=f"'{BENCHMARK}'", ret="benchmark_ret"),
        ]
    )
    series_df = joined_df.selectExpr(*keys, "weighting", "date", "bucket", series_sql)
    deduplicated_df = series_df.where(
        f"series != '{BENCHMARK}' OR bucket = '{LONG_SHORT}'"
    )
    return deduplicated_df.selectExpr(*keys, "weighting", "series", "date", "ret")


def _cumulative_log_return_sql(ret_col: str, keys: Sequence[str]) -> str:
    cumulative_window = over(keys, "date", CUMULATIVE_FRAME)
    return f"IF(min({ret_col}) {cumulative_window} > -1, sum(log1p({ret_col})) {cumulative_window}, NULL)"


def with_cumulative_returns(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``cum_ret`` and ``cum_log_ret``; the latter is null from the first return of -1 or less onward."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compounded_df = series_df.withColumn(
        "cum_ret", product(expr("1 + ret")).over(cumulative_window) - 1
    )
    return with_columns(
        compounded_df, cum_log_ret=_cumulative_log_return_sql("ret", keys)
    )


def scale_to_benchmark_volatility(
    series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Scale each series to the volatility of its strategy's benchmark and compute cumulative log returns."""
    series_keys = [*keys, "series"]
    volatility_df = with_columns(
        series_df,
        _target=f"stddev_samp(IF(series = '{BENCHMARK}', ret, NULL)) {over(keys)}",
        _own=f"stddev_samp(ret) {over(series_keys)}",
    )
    scaled_df = with_columns(
        with_columns(
            volatility_df, scale=f"IF(_own >= {MIN_DEVIATION}, _target / _own, NULL)"
        ),
        scaled_ret="ret * scale",
    )
    return scaled_df.selectExpr(
        *series_keys,
        "date",
        "scale",
        "scaled_ret",
        f"{_cumulative_log_return_sql('scaled_ret', series_keys)} AS cum_log_ret",
    )
