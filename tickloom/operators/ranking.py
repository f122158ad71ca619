"""Exact ranks, quantiles and top-N rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickloom.functions.frames import (
    UNBOUNDED_FRAME,
    aggregate,
    with_columns,
    over,
    select_columns,
    struct_sql,
    estimate_partition_count,
)
from tickloom.sources.store import materialize

# Session config key for the maximum group size that a single task may sort.
ROWS_PER_TASK = "spark.tickloom.rank.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

# Target mean number of unpivoted values per task. Kept low because hash partitioning large groups causes skew.
_VALUES_PER_TASK = 250_000


def _get_max_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class CrossSections:
    """Rows grouped by non-null keys, with the size statistics used to choose a ranking strategy.

    ``total`` is an upper bound on the row count, and ``largest`` is an upper bound on the size of any group.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    total: int
    largest: int

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], copies: int = 1
    ) -> CrossSections:
        """Materialize and count the rows, skipping per-group counts if ``copies`` of every row fit in one task."""
        rows = materialize(rows)
        max_group_size = row_count = rows.count()
        if row_count * copies > _get_max_rows_per_task(rows):
            max_group_size = (
                aggregate(rows, keys, size="count(*)")
                .selectExpr("max(size)")
                .first()[0]
            )
        return cls(rows, tuple(keys), row_count, max_group_size)

    @property
    def groups_fit(self) -> bool:
        return self.largest <= _get_max_rows_per_task(self.rows)

    def subdivide(
        self, rows: DataFrame, extra_keys: Sequence[str], copies: int
    ) -> CrossSections:
        """Wrap a derived DataFrame with up to ``copies`` rows per source row, distinguished by ``extra_keys``."""
        return CrossSections(
            rows, (*self.keys, *extra_keys), self.total * copies, self.largest
        )

    def unfold(
        self, columns: Sequence[str], position: str, value: str
    ) -> CrossSections:
        """Unpivot ``columns`` into one row per ``value``, adding the column's ``position`` as a grouping key.

        The partition count scales with the number of values. If all of a group's values fit in one task, rows
        are shuffled first and unpivoted within the task.
        """
        id_columns = [name for name in self.rows.columns if name not in columns]
        unpivot_expr = (
            f"posexplode(array({', '.join(columns)})) AS ({position}, {value})"
        )
        num_partitions = max(
            estimate_partition_count(self.rows),
            self.total * len(columns) // _VALUES_PER_TASK,
        )
        if self.largest * len(columns) <= _get_max_rows_per_task(self.rows):
            rows = self.rows.repartition(num_partitions, *self.keys).selectExpr(
                *id_columns, unpivot_expr
            )
        else:
            rows = self.rows.selectExpr(*id_columns, unpivot_expr)
            rows = (
                rows.repartition(num_partitions, *self.keys, position)
                if self.groups_fit
                else rows
            )
        return self.subdivide(rows, [position], len(columns))

    def where(self, condition: str) -> CrossSections:
        return replace(self, rows=self.rows.where(condition))

    def ranked(self, *values: str) -> DataFrame:
        """Add a ``<value>_rank`` struct for each value column; it is null where the value is null.

        Within each group, ``below`` counts strictly smaller values, ``ties`` counts equal values (including
        the current row) and ``size`` counts non-null values. If every group fits in one task, ranking uses a
        plain window. Otherwise, all groups are range-partitioned by value first.
        """
        rows = self.rows
        for value in values:
            if self.groups_fit:
                rows = _rank_by_window(rows, self.keys, value)
            else:
                parallelism = rows.sparkSession.sparkContext.defaultParallelism
                num_partitions = max(
                    self.total // _DEFAULT_ROWS_PER_TASK + 1, 2 * parallelism
                )
                rows = _rank_by_range_partition(rows, self.keys, value, num_partitions)
        return rows

    def with_totals(self, rows: DataFrame, **aggregations: str) -> DataFrame:
        """Add group-level aggregates to each row of the output of :meth:`ranked`."""
        if self.groups_fit:
            return with_columns(
                rows,
                **{
                    name: f"{expr} {over(self.keys)}"
                    for name, expr in aggregations.items()
                },
            )
        return rows.join(
            materialize(aggregate(rows, self.keys, **aggregations)), list(self.keys)
        )


def _rank_by_window(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    order_by = f"{value} NULLS LAST"
    below = f"(rank() {over(keys, order_by)} - 1L)"
    rank_struct = struct_sql(
        below=below,
        ties=f"count({value}) {over(keys, order_by)} - {below}",
        size=f"count({value}) {over(keys, order_by, UNBOUNDED_FRAME)}",
    )
    return with_columns(
        rows, **{f"{value}_rank": f"IF({value} IS NULL, NULL, {rank_struct})"}
    )


def _rank_by_range_partition(
    rows: DataFrame, keys: Sequence[str], value: str, num_partitions: int
) -> DataFrame:
    """Rank within range partitions, then offset by the group's row count in preceding partitions.

    The range key is salted with a row hash, so even a single repeated value is spread across tasks. Only a
    partition's first and last values can span partitions; their ranks are resolved in a table of boundary values.
    """
    rank = f"{value}_rank"
    is_first = f"{rank}.below = 0"
    is_last = f"{rank}.below + {rank}.ties = {rank}.size"
    partition_keys = [*keys, "_slice"]
    range_partitioned = rows.repartitionByRange(
        num_partitions, *keys, value, xxhash64(*rows.columns)
    )
    # Repartition by ID because the window's hash partitioning could assign several ranges to one task.
    partitioned = with_columns(
        range_partitioned, _slice="spark_partition_id()"
    ).repartitionById(num_partitions, "_slice")
    local_ranks = materialize(_rank_by_window(partitioned, partition_keys, value))

    boundaries = (
        local_ranks.where(f"{is_first} OR {is_last}")
        .select(*partition_keys, value, rank)
        .distinct()
    )
    size_sum = f"sum(IF({is_first}, {rank}.size, 0))"
    preceding_window = over(
        keys, "_slice", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    boundaries = with_columns(
        boundaries,
        _offset=f"coalesce({size_sum} {preceding_window}, 0)",
        _size=f"{size_sum} {over(keys)}",
    )
    tie_window = over([*keys, value])
    boundary_rank = struct_sql(
        below=f"min(_offset + {rank}.below) {tie_window}",
        ties=f"sum({rank}.ties) {tie_window}",
        size="_size",
    )
    offsets = aggregate(
        with_columns(boundaries, _whole=boundary_rank),
        partition_keys,
        _offset="max(_offset)",
        _first=f"max(IF({is_first}, _whole, NULL))",
        _last=f"max(IF({is_last}, _whole, NULL))",
    )
    interior_rank = struct_sql(
        below=f"_offset + {rank}.below", ties=f"{rank}.ties", size="_first.size"
    )
    global_rank = f"CASE WHEN {is_first} THEN _first WHEN {is_last} THEN _last WHEN {value} IS NOT NULL THEN {interior_rank} END"
    return select_columns(
        local_ranks.join(materialize(offsets), partition_keys, "left"),
        *rows.columns,
        **{rank: global_rank},
    )


def mean_rank_sql(value: str) -> str:
    """Return SQL for the 1-based rank of a ranked value, with ties assigned their mean rank."""
    return f"({value}_rank.below + ({value}_rank.ties + 1) / 2)"


def quantile(value: str, fraction: float) -> str:
    """Return a SQL aggregate for the exact, linearly interpolated quantile of a group of ranked rows."""
    position = f"({fraction!r}D * ({value}_rank.size - 1))"
    lower = f"max(IF({value}_rank.below <= floor({position}), {value}, NULL))"
    upper = f"max(IF({value}_rank.below <= ceil({position}), {value}, NULL))"
    return f"({lower} + ({upper} - {lower}) * max({position} % 1))"


def rank_normalize(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    within: CrossSections | None = None,
) -> DataFrame:
    """Replace each column with its mean rank within the group, scaled to [-1, 1].

    Nulls and constant groups map to 0. The remaining columns must uniquely identify a row. All columns are ranked
    in one sort, as (column, value) pairs. If ``within`` shows that the groups fit in one task, the rows are not
    materialized or counted.
    """
    id_columns = [name for name in rows.columns if name not in columns]
    if within and within.groups_fit:
        sections = within.subdivide(rows, [], 1)
    else:
        sections = CrossSections.measure(rows, keys, len(columns))
    unpivoted = sections.unfold(columns, "_column", "_value")
    ranks = select_columns(
        unpivoted.ranked("_value"),
        *id_columns,
        "_column",
        _rank=mean_rank_sql("_value"),
    )
    ranks = unpivoted.with_totals(ranks, _low="min(_rank)", _high="max(_rank)")
    scaled = with_columns(
        ranks, _value="coalesce(try_divide(2 * (_rank - _low), _high - _low) - 1, 0)"
    )
    pivot_exprs = {
        name: f"max(IF(_column = {position}, _value, NULL))"
        for position, name in enumerate(columns)
    }
    return aggregate(scaled, id_columns, **pivot_exprs).selectExpr(*rows.columns)


def top_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows per group, numbered from 1 in ``rank``. ``order_by`` must be a total order.

    For small counts, Spark applies the limit map-side before the shuffle. For larger counts, a salted
    first pass serves the same purpose.
    """

    def limit_per_group(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return with_columns(
            candidates, **{rank: f"row_number() {over(group_keys, order_by)}"}
        ).where(f"{rank} <= {count}")

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, [*keys, f"pmod(xxhash64({', '.join(rows.columns)}), 256)"]
        )
    return limit_per_group(rows, keys)
