"""Trailing windows over a price history, with one row per anchor and one array column per channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    over,
    select_columns,
    struct_sql,
)

PRICES = ("open", "high", "low", "close")

# Rejection reason codes for anchors that produce no sample.
NO_ROW = 0
SHORT_HISTORY = 1
NO_FIRST_CLOSE = 2
ZERO_START_VALUE = 3
FLAT_PRICES = 5

# Minimum price range required for scaling.
MIN_RANGE = 1e-9

_BLOCK_ROWS = 512
_MAX_LAGGED_ROWS = 5


def moving_average_channels(lengths: Sequence[int]) -> dict[str, int]:
    """Map channel names (``ma``, ``ma2``, ``ma3``, ...) to the given moving average lengths."""
    return {
        "ma" if number == 1 else f"ma{number}": length
        for number, length in enumerate(lengths, 1)
    }


def trailing_rows(
    df: DataFrame,
    anchor_condition: str,
    length: int,
    channels: Sequence[str],
    passthrough_cols: Sequence[str],
    keys: Sequence[str] = ("stock_id",),
    order_by: str = "row_no",
) -> DataFrame:
    """Collect up to ``length`` trailing values per channel for each row matching ``anchor_condition``.

    A sliding ``collect_list`` would build a window for every row, even though few rows are anchors. Instead,
    each history is collected once into overlapping blocks of bounded size, which are sliced at each anchor.
    Very short windows use ``lag`` directly, so ``order_by`` must sort rows in the same order as ``row_no``.
    No additional shuffle is needed if the input is already partitioned by ``keys``.
    """
    size_expr = f"least(row_no, {length})"
    if length <= _MAX_LAGGED_ROWS:

        def lag_array_sql(name: str) -> str:
            lags = [
                f"lag({name}, {offset}) {over(keys, order_by)}"
                for offset in range(length - 1, 0, -1)
            ]
            return (
                f"slice(array({', '.join([*lags, name])}), -{size_expr}, {size_expr})"
            )

        windows = select_columns(
            df,
            *keys,
            *passthrough_cols,
            _wanted=f"({anchor_condition})",
            **{name: lag_array_sql(name) for name in channels},
        )
        return windows.where("_wanted").drop("_wanted")

    block_id = f"row_no div {_BLOCK_ROWS}"
    replicated_df = with_columns(
        df,
        _block=f"explode(sequence({block_id}, (row_no + {length - 1}) div {_BLOCK_ROWS}))",
    )
    blocks = aggregate(
        replicated_df,
        [*keys, "_block"],
        _rows=f"sort_array(collect_list({struct_sql('row_no', *channels)}))",
        _anchors=f"collect_list(IF(({anchor_condition}) AND _block = {block_id}, {struct_sql('row_no', *passthrough_cols)}, NULL))",
    )
    blocks = with_columns_evaluated_once(
        blocks, _start="_rows[0].row_no", **{name: f"_rows.{name}" for name in channels}
    )
    return select_columns(
        blocks.selectExpr(*keys, "_start", *channels, "inline(_anchors)"),
        *keys,
        *passthrough_cols,
        **{
            name: f"slice({name}, row_no - {size_expr} - _start + 2, {size_expr})"
            for name in channels
        },
    )


def price_windows(
    history: DataFrame,
    anchor_condition: str,
    days: int,
    passthrough_cols: Sequence[str] = ("date",),
    averages: Sequence[int] | None = None,
    require_averages: bool = False,
    adjust: bool = True,
    keys: Sequence[str] = ("stock_id",),
    order_by: str = "date",
) -> DataFrame:
    """Extract the trailing ``days`` bars at each anchor and rebase them so the first close is 1.

    ``history`` contains bars with a return index. If ``adjust`` is set, closes are reconstructed from returns
    to adjust for splits and dividends. Moving averages (by default, one of length ``days``) need warm-up
    rows before the window. Without them the averages are null, or the anchor is rejected if
    ``require_averages`` is set. Rejected anchors remain in the output with a ``reason`` and null channels.
    """
    ma_lengths = moving_average_channels((days,) if averages is None else averages)
    warm_up_rows = max(max(ma_lengths.values(), default=0) - require_averages, 0)
    channels = [*PRICES, *ma_lengths, "vol", "_wipeouts"]

    # Compute anchor-independent values once per row, before rebasing.
    df = with_columns(
        history,
        _level="exp(index.log)" if adjust else "close",
        _wipeouts="index.wipeouts" if adjust else "0L",
    )
    over_clause = over(keys, order_by)
    price_struct = struct_sql("close", "_level", "_wipeouts")

    def moving_average_sql(length: int) -> str:
        frame = over(
            keys, order_by, f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"
        )
        mean = f"sum(_level) {frame} / {length}"
        return mean if adjust else f"IF(count(_level) {frame} = {length}, {mean}, NULL)"

    df = with_columns(
        df,
        _anchor=anchor_condition,
        _day0=f"lag({price_struct}, {days - 1}) {over_clause}",
        _first=f"lag({price_struct}, {days + warm_up_rows - 1}) {over_clause}",
        _before=(
            f"lag(_level, {days}) {over_clause}" if warm_up_rows else "double(NULL)"
        ),
        **{name: moving_average_sql(length) for name, length in ma_lengths.items()},
        **{
            name: f"try_divide({name}, close) * _level" if adjust else name
            for name in PRICES[:-1]
        },
        close="_level",
    )
    first_row = "_first" if require_averages else "coalesce(_first, _day0)"
    reason_expr = (
        f"CASE WHEN {first_row} IS NULL THEN {SHORT_HISTORY} WHEN {first_row}.close IS NULL THEN {NO_FIRST_CLOSE}"
        f" WHEN _day0._level IS NULL OR _day0._wipeouts > {first_row}._wipeouts THEN {ZERO_START_VALUE} END"
    )
    df = with_columns(
        df, reason=reason_expr, _base="_day0._level", _warm="_first IS NOT NULL"
    )

    anchor_cols = [*passthrough_cols, "reason", "_base", "_warm", "_before"]
    windows = trailing_rows(df, "_anchor", days, channels, anchor_cols, keys, order_by)
    windows = with_columns(
        windows,
        _alive=f"coalesce(nullif(int(array_position(_wipeouts, _wipeouts[0] + 1)), 0) - 1, {days})",
    )

    def rebase_sql(channel: str, post_loss_expr: str, condition: str) -> str:
        return f"IF({condition}, transform({channel}, (v, i) -> IF(i < _alive, v, {post_loss_expr}) / _base), NULL)"

    # Prices are 0 from a total loss onward, so subtract the post-loss levels from each moving average.
    post_loss_sum = "aggregate(slice(close, _alive + 1, i + 1 - _alive), 0D, (total, level) -> total + level)"
    windows = with_columns_evaluated_once(
        windows,
        **{name: rebase_sql(name, "v * 0", "reason IS NULL") for name in PRICES},
        **{
            name: rebase_sql(
                name,
                f"IF(i + 1 - _alive < {length}, v - {post_loss_sum} / {length}, 0D)",
                "reason IS NULL AND _warm",
            )
            for name, length in ma_lengths.items()
        },
    )
    return select_columns(
        windows,
        *keys,
        *passthrough_cols,
        "reason",
        *PRICES,
        **{
            name: f"IF(reason IS NULL AND NOT _warm, array_repeat(double(NULL), {days}), {name})"
            for name in ma_lengths
        },
        prev_close=f"array(IF(_warm, try_divide(_before, _base), NULL)) || slice(close, 1, {days - 1})",
        vol="IF(reason IS NULL, vol, NULL)",
    )


def price_extremes(channels: Sequence[str]) -> dict[str, str]:
    """Return ``_lo`` and ``_hi`` expressions for a window's minimum and maximum across channels, ignoring nulls."""
    return {
        "_lo": f"least({', '.join(f'array_min({name})' for name in channels)})",
        "_hi": f"greatest({', '.join(f'array_max({name})' for name in channels)})",
    }


def explode_steps(
    windows: DataFrame,
    passthrough_cols: Sequence[str],
    channels: Sequence[str],
    step_col: str,
) -> DataFrame:
    """Explode channel arrays into one row per window and position, with the zero-based position in ``step_col``."""
    exploded_df = windows.selectExpr(
        *passthrough_cols,
        f"posexplode(arrays_zip({', '.join(channels)})) AS ({step_col}, _values)",
    )
    return exploded_df.selectExpr(*passthrough_cols, step_col, "_values.*")


def resample_bars(
    history: DataFrame,
    anchor_condition: str,
    span: int,
    num_bars: int = 5,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Resample the ``span`` rows ending at each anchor into ``num_bars`` multi-day bars, numbered from 0.

    If another ``span`` rows precede them, those become warm-up bars numbered ``-num_bars`` to -1.
    """
    if span % num_bars:
        raise ValueError(f"{span} days cannot be split into {num_bars} equal bars")
    channels = [*PRICES, "vol", "ret"]
    days_per_bar = span // num_bars
    windows = trailing_rows(
        history,
        f"({anchor_condition}) AND row_no >= {span}",
        2 * span,
        channels,
        ["date", *passthrough_cols],
    )
    exploded_df = with_columns(
        windows,
        bar=f"explode(sequence(IF(size(ret) = {2 * span}, {-num_bars}, 0), {num_bars - 1}))",
    )
    sliced_df = with_columns(
        exploded_df,
        **{
            name: f"slice({name}, (bar - {num_bars}) * {days_per_bar}, {days_per_bar})"
            for name in channels
        },
    )
    return select_columns(
        sliced_df,
        *("stock_id", "date", *passthrough_cols, "bar"),
        open="open[0]",
        high="array_max(high)",
        low="array_min(low)",
        close=f"close[{days_per_bar - 1}]",
        vol="aggregate(vol, 0D, (total, v) -> total + coalesce(v, 0D))",
        ret="aggregate(ret, 1D, (total, r) -> total * (1 + r)) - 1",
    )
