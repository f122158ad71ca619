"""Build and scale the six-channel price sequences used as input to linear and one-dimensional models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    aggregate,
    with_columns_evaluated_once,
    explode_structs_sql,
    struct_sql,
)
from tickloom.functions.numeric import MIN_DEVIATION, round_half_even
from tickloom.operators.windows import MIN_RANGE, PRICES, price_extremes, price_windows

CHANNELS = (*PRICES, "ma", "vol")

# Scaling methods used in model comparisons.
SCALINGS = ("ret_scale", "image_scale", "vol_scale")


def price_sequences(
    history: DataFrame, anchor: str, days: int, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Build rebased price windows that require a complete moving average; invalid anchors are kept with a ``reason``."""
    return price_windows(
        history, anchor, days, passthrough_columns, require_averages=True
    ).drop("prev_close")


def _identity_scale(channel: str) -> str:
    return channel


def _min_max_scale(channel: str) -> str:
    """Min-max scale to [0, 1] as on a chart: price channels share one range, and volume has its own."""
    low, high = ("_least_vol", "_most_vol") if channel == "vol" else ("_lo", "_hi")
    return f"transform({channel}, v -> IF({high} - {low} >= {MIN_RANGE}, (v - {low}) / ({high} - {low}), NULL))"


def _scale_by_volatility(channel: str, step_expr: str) -> str:
    return f"transform({channel}, (v, i) -> try_divide(IF(i = 0, 0D, {step_expr}), sqrt(ewma_var)))"


def _scale_early_step_changes(channel: str) -> str:
    """Scale by volatility. By convention only steps 1 to 4 are converted to changes from the previous step's open."""
    return _scale_by_volatility(
        channel, "IF(i <= 4, try_divide(v, open[i - 1]) - 1, v)"
    )


def _scale_step_changes(channel: str) -> str:
    """Convert each step to its relative change from the channel's previous step, scaled by volatility."""
    return _scale_by_volatility(channel, f"try_divide(v, {channel}[i - 1]) - 1")


_SCALING_FUNCTIONS = {
    "ret_scale": _identity_scale,
    "image_scale": _min_max_scale,
    "vol_scale": _scale_early_step_changes,
    "change_scale": _scale_step_changes,
}


def scale(sequences: DataFrame, scalings: Sequence[str]) -> DataFrame:
    """Return one row per sequence and scaling method, identified by the ``scaling`` column.

    ``ret_scale`` leaves the rebased values unchanged and ``image_scale`` min-max scales them to [0, 1].
    ``vol_scale`` and ``change_scale`` start at 0 and are expressed in units of the anchor's daily volatility.
    """
    unknown = set(scalings) - set(_SCALING_FUNCTIONS)
    if unknown:
        raise ValueError(
            f"unknown scaling {sorted(unknown)}; choose from {', '.join(_SCALING_FUNCTIONS)}"
        )
    passthrough_columns = [name for name in sequences.columns if name not in CHANNELS]
    if "image_scale" in scalings:
        volume_extremes = {
            "_least_vol": "array_min(vol)",
            "_most_vol": "array_max(vol)",
        }
        sequences = with_columns_evaluated_once(
            sequences, **price_extremes(CHANNELS[:-1]), **volume_extremes
        )
    scaled_structs = (
        struct_sql(
            scaling=f"'{name}'",
            **{channel: _SCALING_FUNCTIONS[name](channel) for channel in CHANNELS},
        )
        for name in scalings
    )
    return sequences.selectExpr(
        *passthrough_columns, explode_structs_sql(scaled_structs)
    )


def channel_statistics(sequences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each channel's mean and population standard deviation over a group's anchors and steps, ignoring nulls."""
    steps = sequences.selectExpr(*keys, f"inline(arrays_zip({', '.join(CHANNELS)}))")
    means = {f"{name}_mean": f"avg({name})" for name in CHANNELS}
    return aggregate(
        steps,
        keys,
        **means,
        **{f"{name}_std": f"stddev_pop({name})" for name in CHANNELS},
    )


def standardize(
    sequences: DataFrame, statistics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Convert values to z-scores; nulls and constant channels become 0."""

    def z_score_sql(name: str) -> str:
        score = f"IF(v IS NULL OR {name}_std < {MIN_DEVIATION}, 0D, (v - {name}_mean) / {name}_std)"
        return f"transform({name}, v -> {score})"

    scores = {name: z_score_sql(name) for name in CHANNELS}
    return with_columns_evaluated_once(
        sequences.join(statistics, list(keys)), **scores
    ).selectExpr(*sequences.columns)


def lag_features(days: int) -> dict[str, str]:
    """Return SQL for the ``<channel>_lag<N>`` columns of a scaled sequence, where lag 1 is the anchor day.

    The oldest close is omitted because it is collinear with the other closes and the latest moving average.
    Values are rounded so that equal prices tie.
    """
    return {
        f"{name}_lag{lag}": round_half_even(f"{name}[{days - lag}]", 9)
        for name in CHANNELS
        for lag in range(1, days + 1)
        if (name, lag) != ("close", days)
    }
