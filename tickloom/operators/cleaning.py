"""Clean raw vendor data into daily bars: one row per stock and date, with a common schema for all markets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    with_columns,
    with_columns_evaluated_once,
    select_columns,
)
from tickloom.functions.numeric import finite
from tickloom.functions.parsing import parse_decimal, parse_iso_date, parse_percent
from tickloom.operators.dedupe import keep_first, keep_last

BAR_KEY = ("stock_id", "date")
BAR_COLUMNS = (
    *BAR_KEY,
    "open",
    "high",
    "low",
    "close",
    "vol",
    "shares",
    "ret",
    "exchange",
)
CN_KEY = ("stkcd", "date")
CN_ORDER = ("shard", "line_no")

# Vendor sentinel values for a missing price or volume.
_MISSING_PRICE = "0"
_MISSING_VOLUME = "0, -99"


def _abs_or_null(value: str, sentinels: str) -> str:
    """Return SQL for the absolute value, or null for sentinel and non-finite values.

    The sign is dropped because vendors use it to flag a price that was quoted but not traded.
    """
    return f"IF({value} IN ({sentinels}), NULL, abs({finite(value)}))"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null; Spark would otherwise sort and compare them as very large numbers."""
    return with_columns(
        df, **{name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def parse_valid_us_rows(raw_df: DataFrame) -> DataFrame:
    """Parse US vendor rows with a non-null key and a valid return into bars, retaining ``line_no`` and duplicates."""
    keyed_df = raw_df.where("permno IS NOT NULL AND trade_date IS NOT NULL")
    return select_columns(
        with_columns_evaluated_once(keyed_df, ret=parse_decimal("ret")).where(
            "ret >= -1"
        ),
        stock_id="permno",
        date="trade_date",
        open=_abs_or_null("openprc", _MISSING_PRICE),
        high=_abs_or_null("askhi", _MISSING_PRICE),
        low=_abs_or_null("bidlo", _MISSING_PRICE),
        close=_abs_or_null("prc", _MISSING_PRICE),
        vol=_abs_or_null("vol", _MISSING_VOLUME),
        shares=f"abs({finite('shrout')})" if "shrout" in raw_df.columns else "0D",
        ret="ret",
        exchange=finite("exchcd"),
        line_no="line_no",
    )


def clean_us_daily(raw_df: DataFrame) -> DataFrame:
    """Build daily bars from US vendor data: drop invalid rows, then keep the first row per stock and date."""
    return keep_first(parse_valid_us_rows(raw_df), BAR_KEY, ["line_no"]).drop("line_no")


def latest_corrections(usable: DataFrame) -> DataFrame:
    """Keep the last valid row per stock and date, with the minimum ``first_line_no``. Idempotent."""
    return keep_last(usable, BAR_KEY, ["line_no"], first_line_no="min(first_line_no)")


def parse_cn_rows(raw_df: DataFrame) -> DataFrame:
    """Parse ``date``, nullify non-finite values and trim the return in Chinese vendor rows, retaining duplicates."""
    parsed_df = with_columns(
        nullify_non_finite(raw_df),
        trddt=parse_iso_date("trddt"),
        dretwd="nullif(trim(dretwd), '')",
    )
    return parsed_df.withColumnRenamed("trddt", "date")


def merge_cn_shards(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by stock code and date, keeping the first row by shard and line number even if it is invalid."""
    return keep_first(parse_cn_rows(raw_df), CN_KEY, CN_ORDER)


def clean_cn_daily(
    merged_df: DataFrame, use_reported_cap: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build daily bars from merged Chinese rows, adjusted for splits and dividends by the vendor's factor.

    By convention the share count is divided by that factor twice, so close times shares equals the vendor's
    market cap divided by the factor. With ``use_reported_cap`` it equals the vendor's market cap.
    """
    has_adjusted_close = "adjprcwd" in merged_df.columns
    close = "adjprcwd" if has_adjusted_close else "clsprc"
    factor = "try_divide(adjprcwd, clsprc)" if has_adjusted_close else "1D"
    shares = f"try_divide(dsmvosd, {close})"
    if not use_reported_cap:
        shares = f"try_divide({shares}, {factor})"
    keyed_df = merged_df.where("stkcd IS NOT NULL AND date IS NOT NULL")
    bars = select_columns(
        with_columns_evaluated_once(keyed_df, ret=parse_decimal("dretwd")).where(
            "ret >= -1"
        ),
        *keep,
        stock_id="stkcd",
        date="date",
        open=_abs_or_null(f"opnprc * {factor}", _MISSING_PRICE),
        high=_abs_or_null(f"hiprc * {factor}", _MISSING_PRICE),
        low=_abs_or_null(f"loprc * {factor}", _MISSING_PRICE),
        close=_abs_or_null(close, _MISSING_PRICE),
        vol=_abs_or_null("dnshrtrd", _MISSING_VOLUME),
        shares=f"abs({shares})" if "dsmvosd" in merged_df.columns else "0D",
        ret="ret",
        exchange="markettype",
    )
    return bars.selectExpr(*BAR_COLUMNS, *keep)


def clean_index_daily(raw_df: DataFrame) -> DataFrame:
    """Parse percent strings into distinct (index_id, date, ret) rows, dropping unparseable returns and total losses."""
    parsed_df = select_columns(
        raw_df, "index_id", date="trade_date", ret=parse_percent("ret")
    )
    return parsed_df.where("ret > -1").distinct()


def clean_characteristics(raw_df: DataFrame) -> DataFrame:
    """Nullify non-finite monthly characteristics and keep the first row per stock and month."""
    cleaned_df = nullify_non_finite(raw_df).withColumnRenamed("month_end", "date")
    return keep_first(cleaned_df, BAR_KEY, ["line_no"]).drop("line_no")
