"""Deduplicate rows by key, using arrival order to choose which row to keep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.frames import aggregate, struct_sql


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Keep the earliest row per key, treating null as a regular key value.

    Map-side partial aggregation emits at most one row per key and task, so heavily duplicated keys
    add no shuffle cost. ``aggregations`` override individual columns with custom aggregate expressions.
    """
    return _deduplicate("min_by", df, keys, order_by, aggregations)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Keep the latest row per key. See :func:`keep_first` for details."""
    return _deduplicate("max_by", df, keys, order_by, aggregations)


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: dict,
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregations
    ]
    if len(order_by) == 1:
        # Aggregate each column separately so numeric rows can use a hash aggregate and avoid a sort.
        deduplicated_df = aggregate(
            df,
            keys,
            **{name: f"{agg_func}({name}, {order_by[0]})" for name in value_cols},
            **aggregations,
        )
        return deduplicated_df.selectExpr(*df.columns)
    deduplicated_df = aggregate(
        df,
        keys,
        _row=f"{agg_func}({struct_sql(*value_cols)}, {struct_sql(*order_by)})",
        **aggregations,
    )
    return deduplicated_df.selectExpr(
        *(f"_row.{name}" if name in value_cols else name for name in df.columns)
    )
