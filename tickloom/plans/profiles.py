"""Jobs that check the coverage and quality of the vendor data."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import select_columns, union_all
from tickloom.operators import calendars, profiling
from tickloom.operators.cleaning import parse_cn_rows
from tickloom.operators.returns import FORWARD_RETURNS
from tickloom.plans.markets import Market, cn_market, for_both_markets, us_market
from tickloom.sources.store import materialize
from tickloom.sources.tables import load_table


def _load_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (market, stock_id, date) for every raw vendor row, including duplicates and nulls."""
    us_df = select_columns(
        load_table(spark, data_dir, "us_daily"),
        market="'US'",
        stock_id="permno",
        date="trade_date",
    )
    cn_df = select_columns(
        parse_cn_rows(load_table(spark, data_dir, "cn_daily")),
        market="'CN'",
        stock_id="stkcd",
        date="date",
    )
    return us_df.unionByName(cn_df)


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's first and last trading date, with counts of active and delisted stocks."""
    return profiling.listing_coverage(_load_raw_keys(spark, data_dir))


def universe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct stocks per market and year, before and after cleaning."""
    raw_keys = _load_raw_keys(spark, data_dir)

    def count_by_stage(market: Market) -> DataFrame:
        stages = {
            "raw": raw_keys.where(f"market = '{market.name}'"),
            "clean": market.bars,
        }
        return union_all(
            profiling.universe_counts(df).selectExpr(f"'{name}' AS stage", "*")
            for name, df in stages.items()
        )

    return for_both_markets(spark, data_dir, count_by_stage)


def approx_universe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock counts in the raw files per month, year and overall, as a cheap completeness check."""
    return profiling.approximate_universe_counts(
        _load_raw_keys(spark, data_dir), ["market"]
    )


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stock's vendor returns with close-to-close changes to detect splits, dividends and bad data."""
    return for_both_markets(
        spark, data_dir, lambda market: profiling.reconcile_returns(market.bars)
    )


def missing_return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every return column of both panels for missing values and exact zeros."""
    return for_both_markets(
        spark,
        data_dir,
        lambda market: profiling.audit_columns(market.panel, ["ret", *FORWARD_RETURNS]),
    )


def period_end_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly period ends by weekday to detect holidays and calendar errors."""
    us = us_market(spark, data_dir)
    calendars_by_name = {
        "us_benchmark": us.calendar,
        "us_observed": calendars.observed_calendar(us.bars),
        "cn_observed": cn_market(spark, data_dir).calendar,
    }
    week_end_dates = union_all(
        select_columns(df.where("freq = 'week'"), "date", calendar=f"'{name}'")
        for name, df in calendars_by_name.items()
    )
    return calendars.weekday_counts(week_end_dates, "calendar")


def fifth_day_calendar_check(
    spark: SparkSession, data_dir: str, anchor: datetime.date | None = None
) -> DataFrame:
    """Compare every fifth US trading day with the weekly calendar, anchored by default on its first trading day."""
    market = us_market(spark, data_dir)
    weekly_calendar = market.calendar.where("freq = 'week'")
    trading_days = materialize(market.bars.select("date").distinct())
    anchor = (
        anchor
        or trading_days.join(weekly_calendar, "date").selectExpr("min(date)").first()[0]
    )
    fifth_day_calendar = (
        calendars.every_nth_day(trading_days, anchor)
        if anchor
        else trading_days.limit(0)
    )
    return calendars.compare_calendars(weekly=weekly_calendar, fifth=fifth_day_calendar)
