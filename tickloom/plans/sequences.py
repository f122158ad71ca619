"""Jobs that build and scale six-channel price sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import FREQUENCIES, out_of_sample
from tickloom.functions.frames import with_columns, select_columns
from tickloom.operators import sequences
from tickloom.operators.sequences import CHANNELS
from tickloom.operators.windows import explode_steps
from tickloom.plans.datasets import (
    build_sequence_dataset,
    kept,
    sequence_anchors,
    standardized_sequences,
)
from tickloom.plans.markets import Market, cn_market, us_market
from tickloom.sources.store import Workspace

SEQUENCE_DAYS = 20
LAG_DAYS = 5


def _explode_sequence_steps(samples: DataFrame, *leading_cols: str) -> DataFrame:
    return explode_steps(samples, [*leading_cols, "stock_id", "date"], CHANNELS, "step")


def _weekly_cn_sequences(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return kept(
        sequence_anchors(
            cn_market(spark, data_dir), SEQUENCE_DAYS, ["week"], extra_cols
        )
    )


def sequence_dataset_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save labelled 20-day sequences for every Chinese stock and week, and return one row per time step."""
    samples = build_sequence_dataset(
        cn_market(spark, data_dir), SEQUENCE_DAYS, ["week"], Workspace(spark, out_dir)
    )
    label_cols = ("ret_week", "ewma_var")
    return _explode_sequence_steps(samples, *label_cols).selectExpr(
        "stock_id", "date", "step", *CHANNELS, *label_cols
    )


def sequence_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the weekly Chinese sequences to [0, 1], matching the scaling used for charts."""
    return _explode_sequence_steps(
        sequences.scale(_weekly_cn_sequences(spark, data_dir), ["image_scale"])
    )


def sequence_vol_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the weekly Chinese sequences by each stock's recent volatility."""
    return _explode_sequence_steps(
        sequences.scale(
            _weekly_cn_sequences(spark, data_dir, "ewma_var"), ["vol_scale"]
        )
    )


def sequence_standardization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the weekly Chinese sequences per year and channel under each scaling method, for model input."""
    market = cn_market(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    return _explode_sequence_steps(
        standardized_sequences(
            market, SEQUENCE_DAYS, ["week"], list(sequences.SCALINGS), workspace
        ),
        "scaling",
    )


def lag_features(market: Market, days: int = LAG_DAYS) -> DataFrame:
    """Flatten the min-max scaled window at each period end into one column per channel and lag."""
    scaled_df = sequences.scale(
        kept(sequence_anchors(market, days, list(FREQUENCIES))), ["image_scale"]
    )
    return select_columns(
        scaled_df,
        "freq",
        "stock_id",
        "date",
        "period_ret",
        **sequences.lag_features(days),
    )


def lag_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the 29 lag features of 5-day US windows, partitioned by frequency and in-sample/out-of-sample split."""
    features = with_columns(
        lag_features(us_market(spark, data_dir)),
        sample=f"IF({out_of_sample()}, 'out', 'in')",
    )
    return (
        Workspace(spark, out_dir)
        .save("US/lag_features", features, "freq", "sample")
        .drop("sample")
    )
