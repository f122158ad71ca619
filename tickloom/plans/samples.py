"""Jobs that label, filter and split the US chart samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import FREQUENCIES, frequency_attribute_sql
from tickloom.functions.frames import select_columns
from tickloom.operators import samples
from tickloom.operators.charts import ChartSpec
from tickloom.operators.profiling import approximate_quantiles
from tickloom.operators.signals import expand_by_top_n
from tickloom.plans.datasets import chart_anchors, kept
from tickloom.plans.markets import us_market
from tickloom.sources.store import Workspace, materialize

WEEK_CHART = ChartSpec(5)


def _training_samples(
    spark: SparkSession,
    data_dir: str,
    freqs: Sequence[str],
    allow_list: DataFrame | None,
) -> DataFrame:
    charts = kept(
        chart_anchors(us_market(spark, data_dir), WEEK_CHART, freqs, ["ewma_var"])
    )
    return samples.with_targets(
        samples.filter_usable_samples(charts, allow_list).where(
            samples.before_embargo()
        )
    )


def _scored_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    charts = kept(
        chart_anchors(us_market(spark, data_dir), WEEK_CHART, ["week"], ["ewma_var"])
    )
    return samples.with_move_scores(charts).selectExpr(
        "year", "stock_id", "date", "score"
    )


def sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, label (up, down or missing) and scaled return for each weekly US sample date and horizon."""
    return samples.labels_by_horizon(
        us_market(spark, data_dir).panel.where("ends_week")
    )


def training_set_build(
    spark: SparkSession, data_dir: str, allow_list: DataFrame | None = None
) -> DataFrame:
    """Build the in-sample 5-day US charts for each horizon, with classification and regression targets."""
    train_df = select_columns(
        _training_samples(spark, data_dir, list(FREQUENCIES), allow_list),
        f"{frequency_attribute_sql('horizon')} AS pw",
        *("stock_id", "date", "image_md5", "label", "raw_ret", "vol_adjust_ret"),
    )
    return samples.validate_samples(train_df, ["stock_id", "date", "pw"])


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Split the weekly training set exactly 70/30 per ensemble member, and save the splits and their class balance."""
    labels = materialize(
        _training_samples(spark, data_dir, ["week"], None).selectExpr(
            "stock_id", "date", "label"
        )
    )
    workspace = Workspace(spark, out_dir)
    splits = samples.split_by_member(
        workspace.save(
            "US/splits", samples.with_training_flags(labels, members, seed=seed)
        )
    )
    workspace.table("US/split_balance", file_format="csv").write(
        samples.class_balance(splits, ["member", "split"])
    )
    return splits.selectExpr("member", "stock_id", "date", "label", "split")


def annual_top_universe(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1000, 20),
    allow_list: DataFrame | None = None,
) -> DataFrame:
    """Filter each year's weekly US samples to the largest stocks by market cap in June of that year."""
    market = us_market(spark, data_dir)
    charts = kept(chart_anchors(market, WEEK_CHART, ["week"], ["market_cap"]))
    market_caps = charts.selectExpr("stock_id", "date", "market_cap")
    universe = samples.annual_universe(
        market_caps, market.calendar.where("freq = 'week'"), max(sizes), allow_list
    )
    return expand_by_top_n(universe, sizes).selectExpr(
        "top_n", "stock_id", "date", "selection_date", "size_rank"
    )


def tstat_sample_filter(
    spark: SparkSession, data_dir: str, percentile: float = 25
) -> DataFrame:
    """Filter out the weekly US samples with each year's smallest volatility-adjusted forward moves."""
    large_moves = samples.keep_large_moves(_scored_moves(spark, data_dir), percentile)
    return large_moves.selectExpr("stock_id", "date", "score", "threshold")


def approx_tstat_thresholds(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate yearly percentiles of weekly volatility-adjusted US moves, as a cheap way to pick a filter threshold."""
    estimates = approximate_quantiles(
        _scored_moves(spark, data_dir), ["year"], "score", percentiles, 100, 0.0005
    )
    return select_columns(
        estimates, "year", percentile="level", samples="size", threshold="estimate"
    )


def thinned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the monthly 60-day US samples to quarter ends and year ends, with the matching target return."""
    monthly_df = kept(
        chart_anchors(
            us_market(spark, data_dir),
            ChartSpec(60),
            ["month"],
            ["ret_quarter", "ret_260d"],
        )
    )
    return samples.downsample_monthly_samples(monthly_df).selectExpr(
        "freq", "stock_id", "date", "target_ret"
    )
