"""DataFrame helpers that accept SQL expressions as keyword arguments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_INPUT_BYTES_PER_TASK = 8 << 20

# Spark reports Long.MaxValue for a source of unknown size.
_UNKNOWN_SIZE = (1 << 63) - 1


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_evaluated_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace expensive columns, evaluating each expression once per row.

    Catalyst inlines a projected expression into filters and array lambdas that use it, where it would
    be re-evaluated per filter or per element. Generator output is never inlined.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.selectExpr(*passthrough_cols, f"inline(array({struct_sql(**columns)}))")


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by computed ones."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` (column names or aliased expressions) and compute the aggregations."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(aggregations))
    )


def struct_sql(*kept: str, **fields: str) -> str:
    """Build SQL for a struct of existing columns and computed fields."""
    return f"struct({', '.join([*kept, *_alias_expressions(fields)])})"


def explode_structs_sql(structs: Iterable[str]) -> str:
    """Build a SQL generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def over(keys: Sequence[str], order_by: str | None = None, frame: str = "") -> str:
    """Build SQL for a window specification."""
    clauses = [
        f"PARTITION BY {', '.join(keys)}" if keys else "",
        f"ORDER BY {order_by}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def drop_null_rows(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default).

    ``dropna`` produces a single predicate that cannot be pushed down and from which Catalyst infers
    exponentially many constraints on a wide table.
    """
    return rows.where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns or rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def require_columns(rows: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with ``ValueError`` if the input is missing required columns."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"{input_name} lacks the column(s) {', '.join(missing)}")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files. A source of unknown size counts as ``Long.MaxValue``."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def estimate_partition_count(
    rows: DataFrame, bytes_per_task: int = _INPUT_BYTES_PER_TASK
) -> int:
    """Return a partition count of one per ``bytes_per_task`` of input, uncapped and at least one per core."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    num_tasks = (
        input_bytes // bytes_per_task
        if input_bytes < _UNKNOWN_SIZE
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, num_tasks)


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition rows across all cores before a compute-intensive transformation.

    The partition count is explicit because AQE sizes partitions by bytes and would coalesce them.
    """
    return rows.repartition(estimate_partition_count(rows), *keys)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as model coefficients, using one Arrow batch."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        schema=to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
