"""Global prefix sums in two passes: per-partition totals, then running sums within each partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    over,
    select_columns,
    struct_sql,
)
from tickloom.llm.documents import scan_width
from tickloom.sources.store import materialize


def exclusive_prefix_sum(
    value_expr: str, partition_by: Sequence[str], order_by: str
) -> str:
    """Return SQL that sums an expression over the preceding rows of a window, giving 0 for the first row."""
    return f"coalesce(sum({value_expr}) {over(partition_by, order_by, PRECEDING_FRAME)}, 0)"


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    /,
    **exprs: str,
) -> DataFrame:
    """Add a column for each named expression with its sum over all preceding rows in the same group.

    Rows are range-partitioned by the group and sort keys, so a large group is spread across many tasks. The
    partitions are materialized before summing, because their sampled bounds would otherwise differ between passes.
    """
    num_partitions = scan_width(df)
    partitioned = df.repartitionByRange(
        num_partitions, *map(F.expr, [*group_by, *order_by])
    )
    materialized = materialize(
        with_columns(partitioned, range_no="spark_partition_id()")
    )
    materialized = with_columns(
        materialized, range_group=struct_sql(*group_by) if group_by else "0"
    )

    totals = aggregate(
        materialized,
        ["range_no", "range_group"],
        **{name: f"sum({expr})" for name, expr in exprs.items()},
    )
    offsets = select_columns(
        totals,
        "range_no",
        "range_group",
        earlier_ranges=exclusive_prefix_sum("1", ["range_group"], "range_no"),
        **{
            f"{name}_base": exclusive_prefix_sum(name, ["range_group"], "range_no")
            for name in exprs
        },
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    carry_offsets = broadcast(offsets.where("earlier_ranges > 0"))

    joined = materialized.repartitionById(num_partitions, "range_no").join(
        carry_offsets, ["range_no", "range_group"], "left"
    )
    sum_exprs = {
        name: f"coalesce({name}_base, 0) + {exclusive_prefix_sum(expr, ['range_no', *group_by], ', '.join(order_by))}"
        for name, expr in exprs.items()
    }
    return select_columns(joined, *df.columns, **sum_exprs)
