"""Period calendars: tables of (freq, date) that hold the last trading day of each period.

A calendar has at most one row per frequency and day, regardless of the number of stocks. This makes it
safe to broadcast and to number with an unpartitioned window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.conventions import FREQUENCIES
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    explode_structs_sql,
    over,
    select_columns,
    struct_sql,
)


def observed_calendar(df: DataFrame) -> DataFrame:
    """Return the latest ``date`` in each Monday-to-Sunday week, month and quarter, including incomplete periods."""
    periods_sql = explode_structs_sql(
        struct_sql(freq=f"'{freq}'", start=f"trunc(date, '{freq}')")
        for freq in FREQUENCIES
    )
    days_df = df.where("date IS NOT NULL").selectExpr("date", periods_sql)
    return aggregate(days_df, ["freq", "start"], date="max(date)").drop("start")


def benchmark_calendar(benchmark: DataFrame) -> DataFrame:
    """Build a calendar from the period end dates of a benchmark returns table."""
    return select_columns(benchmark, "freq", date="period_end")


def mark_period_ends(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``ends_week``, ``ends_month`` and ``ends_quarter``, flagging rows whose date is a period end."""
    flags_df = aggregate(
        calendar,
        ["date"],
        **{f"ends_{freq}": f"bool_or(freq = '{freq}')" for freq in FREQUENCIES},
    )
    joined_df = df.join(broadcast(flags_df), "date", "left")
    return select_columns(
        joined_df,
        *df.columns,
        **{f"ends_{freq}": f"ends_{freq} IS TRUE" for freq in FREQUENCIES},
    )


def calendar_years(calendar: DataFrame) -> list[int]:
    return sorted(
        year for (year,) in calendar.selectExpr("year(date)").distinct().collect()
    )


def every_nth_day(
    trading_days: DataFrame, anchor: datetime.date, step: int = 5
) -> DataFrame:
    """Return the anchor date and every ``step``-th trading day after it. Input dates must be distinct."""
    if trading_days.where(f"date = DATE'{anchor}'").isEmpty():
        raise ValueError(f"the anchor {anchor} is not a trading day")
    numbered_df = with_columns(
        trading_days.where(f"date >= DATE'{anchor}'"),
        day_no=f"row_number() {over([], 'date')} - 1",
    )
    return numbered_df.where(f"day_no % {step} = 0").select("date")


def compare_calendars(**calendars: DataFrame) -> DataFrame:
    """Compare two named calendars, returning one row per date with membership flags and numbered mismatches."""
    (left_name, left_df), (right_name, right_df) = calendars.items()
    union_df = select_columns(left_df, "date", side="0").unionByName(
        select_columns(right_df, "date", side="1")
    )
    flag_cols = [f"in_{left_name}", f"in_{right_name}"]
    dates_df = aggregate(
        union_df,
        ["date"],
        **{flag: f"bool_or(side = {side})" for side, flag in enumerate(flag_cols)},
    )
    in_both_sql = " AND ".join(flag_cols)
    return with_columns(
        dates_df,
        mismatch_no=f"IF({in_both_sql}, NULL, row_number() {over(flag_cols, 'date')})",
        calendars_equal=f"bool_and({in_both_sql}) {over([])}",
    )


def weekday_counts(calendars: DataFrame, key: str) -> DataFrame:
    """Count distinct dates per calendar and weekday (0 is Monday)."""
    return aggregate(
        calendars, [key, "weekday(date) AS weekday"], week_ends="count(DISTINCT date)"
    )
