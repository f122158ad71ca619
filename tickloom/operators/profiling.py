"""Profiling and data quality checks for daily data, plus extracts for manual inspection."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, count

from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    drop_null_rows,
    with_columns,
    over,
    select_columns,
    struct_sql,
)
from tickloom.operators.ranking import CrossSections

# A stock counts as delisted if its last date is more than this many calendar days before its market's last date.
DELISTED_AFTER_DAYS = 180


def listing_coverage(df: DataFrame) -> DataFrame:
    """Return each stock's first and last date, its ``status``, and the stock count for that ``market`` and status."""
    keyed_df = drop_null_rows(df, ["stock_id", "date"])
    stocks_df = aggregate(
        keyed_df, ["market", "stock_id"], first_date="min(date)", last_date="max(date)"
    )
    # At most one row per market and calendar day, so it is small enough to window over and broadcast.
    last_dates_df = aggregate(stocks_df, ["market", "last_date"], stocks="count(*)")
    days_inactive = f"datediff(max(last_date) {over(['market'])}, last_date)"
    last_dates_df = with_columns(
        last_dates_df,
        status=f"IF({days_inactive} > {DELISTED_AFTER_DAYS}, 'delisted', 'active')",
    )
    last_dates_df = with_columns(
        last_dates_df, status_count=f"sum(stocks) {over(['market', 'status'])}"
    )
    return stocks_df.join(broadcast(last_dates_df), ["market", "last_date"]).selectExpr(
        *stocks_df.columns, "status", "status_count"
    )


def universe_counts(df: DataFrame) -> DataFrame:
    """Return exact row and distinct stock counts per year and for the period ``all``, which includes null dates."""
    stock_years_df = aggregate(
        df, ["stock_id", "year(date) AS year"], row_count="count(*)"
    )
    periods_df = with_columns(
        stock_years_df, period="explode(array_compact(array(string(year), 'all')))"
    )
    default_total_df = select_columns(
        df.sparkSession.range(1, numPartitions=1), period="'all'", row_count="0L"
    )
    return aggregate(
        periods_df.unionByName(default_total_df, allowMissingColumns=True),
        ["period"],
        row_count="sum(row_count)",
        stocks="count(DISTINCT stock_id)",
    )


def approximate_universe_counts(
    df: DataFrame, keys: Sequence[str], relative_error: float = 0.0125
) -> DataFrame:
    """Count rows and estimate distinct stocks per month, per year and overall; only sketches are shuffled."""
    dated_df = with_columns(
        drop_null_rows(df, ["stock_id", "date"]), year="year(date)", month="month(date)"
    )
    grouping_sets = [[*keys, "year", "month"], [*keys, "year"], list(keys)]
    counts_df = dated_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        count("*").alias("row_count"),
        approx_count_distinct("stock_id", relative_error).alias("stocks"),
    )
    period = "IF(year IS NULL, 'all', concat_ws('-', lpad(year, 4, '0'), lpad(month, 2, '0'))) AS period"
    return counts_df.selectExpr(*keys, period, "row_count", "stocks")


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[int],
    denominator: int,
    rank_error: float,
) -> DataFrame:
    """Estimate each quantile ``level / denominator`` per group using a mergeable sketch.

    Returns one (``level``, ``size``, ``estimate``) row per group and level.
    """
    fractions = ", ".join(f"{level / denominator!r}D" for level in levels)
    percentiles_sql = (
        f"percentile_approx({value_col}, array({fractions}), {round(1 / rank_error)})"
    )
    estimates_df = aggregate(
        df, keys, size=f"count({value_col})", estimate=percentiles_sql
    )
    return with_columns(
        estimates_df, level=f"array({', '.join(map(str, levels))})"
    ).selectExpr(*keys, "size", "inline(arrays_zip(level, estimate))")


def reconcile_returns(bars: DataFrame) -> DataFrame:
    """Summarize the absolute difference between vendor and close-to-close returns for each stock."""
    lagged_df = with_columns(
        bars,
        previous=f"last(close, true) {over(['stock_id'], 'date', PRECEDING_FRAME)}",
    )
    differences_df = with_columns(
        lagged_df,
        gap="abs(ret - (try_divide(coalesce(close, previous), previous) - 1))",
    )
    quartiles = "percentile(gap, array(0.25D, 0.5D, 0.75D))"
    return aggregate(
        differences_df,
        ["stock_id"],
        gaps="count(gap)",
        mean_gap="avg(gap)",
        std_gap="stddev_samp(gap)",
        min_gap="min(gap)",
        **{
            name: f"{quartiles}[{index}]"
            for index, name in enumerate(("q1_gap", "median_gap", "q3_gap"))
        },
        max_gap="max(gap)",
    )


def audit_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row, null and exact-zero counts."""
    audit_structs = (
        struct_sql(
            column_name=f"'{name}'",
            row_count="count(*)",
            null_count=f"count(*) - count({name})",
            zero_count=f"count_if({name} = 0)",
        )
        for name in columns
    )
    return aggregate(df, [], audits=f"array({', '.join(audit_structs)})").selectExpr(
        "inline(audits)"
    )


def select_rows(
    panel: DataFrame,
    years: tuple[int, int] | None = None,
    stock_id: str | None = None,
    date: datetime.date | None = None,
) -> DataFrame:
    """Filter a panel partitioned by ``year`` to an inclusive range of years, one stock or one date."""
    if years is not None:
        panel = panel.where(col("year").between(*years))
    if date is not None:
        panel = panel.where((col("year") == date.year) & (col("date") == date))
    return panel if stock_id is None else panel.where(col("stock_id") == stock_id)


def year_slices(
    panel: DataFrame, first_year: int, last_year: int, lookback_years: int = 2
) -> DataFrame:
    """For each ``slice_year``, return that year's rows plus the preceding ``lookback_years`` that its windows need."""
    filtered_df = select_rows(panel, years=(first_year - lookback_years, last_year))
    return with_columns(
        filtered_df,
        slice_year=f"explode(sequence(greatest(year, {first_year}), least(year + {lookback_years}, {last_year})))",
    )


def ordered_chunks(bars: DataFrame, num_chunks: int) -> DataFrame:
    """Add each row's global ``position`` by date and stock, and its equal-sized ``chunk`` (null for the remainder).

    Rows are ranked within each date and offset by the cumulative row count of earlier dates. The offset
    table has at most one row per calendar day.
    """
    cross_sections = CrossSections.measure(bars, ["date"])
    counts_df = aggregate(cross_sections.rows, ["date"], size="count(*)")
    offsets_df = select_columns(
        counts_df,
        "date",
        _offset=f"coalesce(sum(size) {over([], 'date', PRECEDING_FRAME)}, 0)",
    )
    indexed_df = with_columns(
        cross_sections.ranked("stock_id").join(broadcast(offsets_df), "date"),
        position="_offset + stock_id_rank.below",
    )
    chunk_size = cross_sections.total // num_chunks
    chunk_sql = f"IF(position < {chunk_size * num_chunks}L, int(position div {max(chunk_size, 1)}L), NULL) AS chunk"
    return indexed_df.selectExpr("position", chunk_sql, *bars.columns)
