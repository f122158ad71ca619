"""Merge incremental loads into date-partitioned tables, rewriting only the affected partitions.

Every merge is idempotent, so a load that may have failed can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickloom.conventions import FORWARD_HORIZONS, FREQUENCIES
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    over,
    select_columns,
    struct_sql,
    estimate_partition_count,
)
from tickloom.operators import returns
from tickloom.operators.calendars import mark_period_ends
from tickloom.operators.cleaning import BAR_COLUMNS, BAR_KEY
from tickloom.operators.dedupe import keep_last
from tickloom.sources.store import Table, materialize, scratch_scope

# Supported partition granularities and the maximum number of days in each.
MAX_DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 31, "quarter": 92, "year": 366}

_MAX_BROADCAST_KEYS = 1_000_000

# Minimum and maximum panel rows per task. Each task sorts its rows in memory and writes one file per period.
_PANEL_ROWS_PER_TASK = (50_000, 500_000)

# One bit for each forward return that is still null.
_NULL_RETURNS_BITMASK = " + ".join(
    f"IF({name} IS NULL, {1 << bit}, 0)"
    for bit, name in enumerate(returns.FORWARD_RETURNS)
)

CHANGE_TYPE_SQL = (
    "CASE WHEN open_at_start IS NULL THEN 'inserted'"
    f" WHEN (open_at_start & ~({_NULL_RETURNS_BITMASK})) != 0 THEN 'updated' ELSE 'unchanged' END"
)


def with_year(rows: DataFrame) -> DataFrame:
    return with_columns(rows, year="year(date)")


def period_start_sql(unit: str, date: str = "date") -> str:
    """Return SQL for a date's partition value: the first day of its period, as a string."""
    if unit not in MAX_DAYS_PER_UNIT:
        raise ValueError(
            f"tables are kept by {', '.join(MAX_DAYS_PER_UNIT)}, not by {unit!r}"
        )
    return f"string({date})" if unit == "day" else f"string(trunc({date}, '{unit}'))"


def _collect_periods(rows: DataFrame, unit: str) -> list[str]:
    return [
        period
        for (period,) in rows.selectExpr(period_start_sql(unit)).distinct().collect()
    ]


def _panel_task_count(*dfs: DataFrame) -> int:
    """Return the task count for partitioning by stock. Tasks write their own output, so wide rows are never shuffled."""
    row_count, (min_rows, max_rows) = (
        sum(df.count() for df in dfs),
        _PANEL_ROWS_PER_TASK,
    )
    return max(
        min(row_count // min_rows, dfs[0].sparkSession.sparkContext.defaultParallelism),
        row_count // max_rows + 1,
    )


@scratch_scope()
def upsert(
    table: Table,
    load: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    unit: str = "month",
) -> list[str]:
    """Upsert dated rows into a table partitioned by ``period`` and return the affected periods.

    ``resolve`` deduplicates rows by ``key``. It must depend only on row values, not on which load a row came
    from, so that the result is independent of load order and batching. ``load`` is scanned several times, so it
    should be a stored table. Unless the updated keys exceed the broadcast limit, the other rows in the affected
    partitions are copied without a shuffle. ``unit`` must stay the same for the lifetime of the table.
    """

    def deduplicate(rows: DataFrame, num_partitions: int) -> DataFrame:
        # A single range shuffle, ordered by date first, co-locates duplicate keys and limits the files per task.
        partitioned_df = rows.repartitionByRange(
            num_partitions, *sorted(key, key=lambda name: name != "date")
        )
        return with_columns(resolve(partitioned_df), period=period_start_sql(unit))

    periods = _collect_periods(load, unit)
    if not table.exists():
        table.write_parts(deduplicate(load, estimate_partition_count(load)), periods)
    elif periods:
        existing_df = table.read(periods)
        matched_keys_df = materialize(
            existing_df.select(*key).join(load.select(*key), list(key), "left_semi")
        )
        if matched_keys_df.count() <= _MAX_BROADCAST_KEYS:
            matched_df, unmatched_df = (
                existing_df.join(broadcast(matched_keys_df), list(key), how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = deduplicate(
                load.unionByName(matched_df.select(*load.columns)),
                estimate_partition_count(load),
            ).unionByName(unmatched_df)
        else:
            versions_df = load.unionByName(existing_df.select(*load.columns))
            merged_df = deduplicate(versions_df, estimate_partition_count(versions_df))
        table.write_parts(merged_df, periods)
    return periods


def _with_tail_flags(panel: DataFrame) -> DataFrame:
    return with_columns(
        panel, in_tail=f"row_no >= {_tail_start_row_sql(over(['stock_id']))}"
    )


def _tail_start_row_sql(window: str = "") -> str:
    """Return aggregate SQL for a stock's first ``row_no`` whose forward returns can extend past its last row."""
    last_period_ends = ", ".join(
        f"max(IF(ends_{name}, row_no, NULL)) {window}" for name in FREQUENCIES
    )
    return (
        f"least(max(row_no) {window} - {max(FORWARD_HORIZONS) - 1}, {last_period_ends})"
    )


def initialize_panel(
    table: Table, bars: DataFrame, calendar: DataFrame, unit: str = "month"
) -> None:
    """Write an initial panel that :func:`merge_into_panel` can extend."""
    panel = returns.build_panel(
        bars.repartition(_panel_task_count(bars), "stock_id"), calendar
    )
    flagged_df = _with_tail_flags(
        with_columns(panel, open_at_start=_NULL_RETURNS_BITMASK)
    )
    table.write_parts(
        with_columns(flagged_df, period=period_start_sql(unit)),
        _collect_periods(bars, unit),
    )


@scratch_scope()
def merge_into_panel(
    table: Table, bars: DataFrame, calendar: DataFrame, unit: str = "month"
) -> None:
    """Upsert bars into a stored panel and recompute all values derived from them.

    A stock's running sums resume from its last stored row before the load. Earlier rows are recomputed only
    if their forward returns can extend into the load. An append-only load needs only the stored rows flagged
    ``in_tail``. Only partitions with changed values are rewritten. Unless the number of stocks exceeds the
    broadcast limit, the other rows in those partitions are copied without a shuffle.
    """
    (first_period,) = bars.selectExpr(period_start_sql(unit, "min(date)")).first()
    if first_period is None:
        return
    start_dates_df = materialize(aggregate(bars, ["stock_id"], _since="min(date)"))
    maybe_broadcast = (
        broadcast if start_dates_df.count() <= _MAX_BROADCAST_KEYS else lambda df: df
    )
    affected_df = table.read().join(maybe_broadcast(start_dates_df), "stock_id")
    overlap_df = affected_df.where(f"period >= '{first_period}' AND date >= _since")
    history_df = affected_df.where("date < _since")
    replay_df = select_columns(bars, *BAR_COLUMNS, open_at_start="int(NULL)")
    if is_append_only := overlap_df.isEmpty():
        history_df = history_df.where("in_tail")
    else:
        versions_df = select_columns(
            overlap_df, *replay_df.columns, _new="0"
        ).unionByName(with_columns(replay_df, _new="1"))
        replay_df = keep_last(
            versions_df, BAR_KEY, ["_new"], open_at_start="max(open_at_start)"
        ).drop("_new")

    state_df = aggregate(
        history_df,
        ["stock_id"],
        _rows="max(row_no)",
        _log="max_by(index.log, row_no)",
        _wipeouts="max(index.wipeouts)",
        _squares=f"max_by(ret * ret + coalesce(ewma_var, 0) * ({returns.decay_weight_sum_sql('row_no')} - 1), row_no)",
        _reopen=_tail_start_row_sql(),
    )
    state_df = maybe_broadcast(materialize(state_df))
    tail_df = history_df.join(state_df, "stock_id").where("row_no >= _reopen")
    num_partitions = _panel_task_count(replay_df, tail_df)
    resumed_df = _resume_from_state(
        state_df,
        mark_period_ends(replay_df.repartition(num_partitions, "stock_id"), calendar),
    )
    tracked_struct = struct_sql(*returns.FORWARD_RETURNS, "in_tail")
    lookback_df = select_columns(
        tail_df, *resumed_df.columns, _outlook=tracked_struct
    ).repartition(num_partitions, "stock_id")
    combined_df = lookback_df.unionByName(resumed_df, allowMissingColumns=True)
    recomputed_df = _with_tail_flags(
        returns.with_market_cap_and_log_returns(
            returns.with_forward_returns(combined_df)
        )
    )
    if is_append_only:
        changed_df = bars.select("date").union(
            _find_rows_to_update(resumed_df, tail_df, maybe_broadcast).select("date")
        )
    else:
        changed_df = recomputed_df.where(f"_outlook IS DISTINCT FROM {tracked_struct}")

    periods = _collect_periods(changed_df, unit)
    updates_df = with_columns(
        recomputed_df.drop("_outlook"), period=period_start_sql(unit)
    ).where(col("period").isin(periods))
    existing_df = table.read(periods)
    unchanged_df = existing_df.join(
        maybe_broadcast(start_dates_df), "stock_id", "left"
    ).join(state_df, "stock_id", "left")
    unchanged_df = unchanged_df.where(
        "(date >= _since OR row_no >= _reopen) IS NOT TRUE"
    ).select(*existing_df.columns)
    table.write_parts(unchanged_df.unionByName(updates_df), periods)


def _find_rows_to_update(
    appended_df: DataFrame,
    tail_df: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Use row numbers to find the stored rows that gain a forward return or leave the tail after an append."""
    position_cols = ["stock_id", "row_no", *(f"ends_{name}" for name in FREQUENCIES)]
    bounds_df = aggregate(
        tail_df.select(*position_cols).union(appended_df.select(*position_cols)),
        ["stock_id"],
        _tail_start=_tail_start_row_sql(),
        _last_row="max(row_no)",
        **{
            f"_last_{name}": f"max(IF(ends_{name}, row_no, NULL))"
            for name in FREQUENCIES
        },
    )
    update_conditions = [
        "row_no < _tail_start",
        *(
            f"ret_{days}d IS NULL AND row_no + {days} <= _last_row"
            for days in FORWARD_HORIZONS
        ),
        *(
            f"ret_{name} IS NULL AND ends_{name} AND row_no < _last_{name}"
            for name in FREQUENCIES
        ),
    ]
    return tail_df.join(maybe_broadcast(bounds_df), "stock_id").where(
        " OR ".join(update_conditions)
    )


def _resume_from_state(state_df: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Compute the row number, return index and EWMA variance of new rows, resuming each stock from ``state_df``."""
    batch_df = returns.with_ewma_variance(returns.with_return_index(marked_df))
    weighted_squares = (
        f"coalesce(ewma_var, 0) * {returns.decay_weight_sum_sql('row_no - 1')}"
        f" + _squares * pow({returns.EWMA_DECAY}D, row_no - 1)"
    )
    return select_columns(
        batch_df.join(state_df, "stock_id", "left").fillna(
            0, ["_rows", "_log", "_wipeouts", "_squares"]
        ),
        *marked_df.columns,
        row_no="row_no + _rows",
        index=struct_sql(log="index.log + _log", wipeouts="index.wipeouts + _wipeouts"),
        ewma_var=f"try_divide({weighted_squares}, {returns.decay_weight_sum_sql('row_no + _rows - 1')})",
    )
