"""Jobs that extract price windows, render charts and import pre-rendered charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import FREQUENCIES
from tickloom.functions.frames import union_all
from tickloom.functions.images import to_png
from tickloom.operators import charts, windows
from tickloom.operators.charts import ChartSpec
from tickloom.plans.datasets import (
    ARCHIVE_CHART,
    load_archive_charts,
    build_chart_dataset,
    build_chart_datasets,
    chart_anchors,
    kept,
)
from tickloom.plans.markets import Market, cn_market, for_both_markets, us_market
from tickloom.sources.archive import unsound_shards
from tickloom.sources.store import Workspace
from tickloom.sources.tables import load_table

MONTH_CHART = ChartSpec(20)
DEFAULT_MARKER_SEGMENTS = ((None, 4), ("rise", 6), (None, 3), ("fall", 7))

_DIGEST_COLUMNS = ("stock_id", "date", "lit_count", "image_md5")


def _weekly_cn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.price_windows(
        cn_market(spark, data_dir).histories, "ends_week", MONTH_CHART.days
    )


def price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Chinese stock's 20-day window at each week end, rebased to a first close of 1, one row per day."""
    channels = [*windows.PRICES, "ma", "prev_close", "vol"]
    return windows.explode_steps(
        kept(_weekly_cn_windows(spark, data_dir)), ["stock_id", "date"], channels, "day"
    )


def chart_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume panel pixel heights for the weekly Chinese windows, one row per day."""
    height_cols = [*(f"y_{name}" for name in MONTH_CHART.price_channels), "vol_height"]
    coordinates = kept(
        charts.compute_chart_coordinates(
            _weekly_cn_windows(spark, data_dir), MONTH_CHART
        )
    )
    daily_df = windows.explode_steps(
        coordinates, ["stock_id", "date"], height_cols, "day"
    )
    return daily_df.selectExpr(
        "stock_id", "date", "day", *(f"int({name}) AS {name}" for name in height_cols)
    )


def chart_dataset_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save labelled 20-day bar charts with volume and a moving average for every Chinese stock and week."""
    samples = build_chart_dataset(
        cn_market(spark, data_dir), MONTH_CHART, ["week"], Workspace(spark, out_dir)
    )
    return samples.selectExpr(*_DIGEST_COLUMNS, "ret_week", "ewma_var", "market_cap")


def chart_dataset_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save US bar charts for every lookback window and rebalancing frequency."""
    specs = [ChartSpec(days) for days in charts.IMAGE_HEIGHTS]
    datasets = build_chart_datasets(
        us_market(spark, data_dir), specs, list(FREQUENCIES), Workspace(spark, out_dir)
    )
    return union_all(
        samples.selectExpr(
            f"{spec.days} AS ws",
            "freq",
            *_DIGEST_COLUMNS,
            "period_ret",
            "ewma_var",
            "market_cap",
        )
        for spec, samples in zip(specs, datasets)
    )


def chart_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected weekly 20-day charts by market, year and rejection reason."""

    def build_market_log(market: Market) -> DataFrame:
        anchors = chart_anchors(market, MONTH_CHART, ["week"])
        return charts.build_rejection_log(
            anchors, market.bars, market.calendar.where("freq = 'week'")
        ).drop("freq")

    return for_both_markets(spark, data_dir, build_market_log)


def _build_styled_us_charts(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: ChartSpec
) -> DataFrame:
    market = us_market(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    return build_chart_dataset(market, spec, ["week"], workspace).selectExpr(
        *_DIGEST_COLUMNS
    )


def chart_pixel_style(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly 5-day US charts drawn with dots instead of bars and lines."""
    return _build_styled_us_charts(spark, data_dir, out_dir, ChartSpec(5, "pixel"))


def chart_centered_style(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly 5-day US charts that show every price relative to the same day's close."""
    return _build_styled_us_charts(spark, data_dir, out_dir, ChartSpec(5, "centered"))


def chart_price_only_style(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly 5-day US bar charts without volume or a moving average, so that prices fill the image."""
    return _build_styled_us_charts(
        spark, data_dir, out_dir, ChartSpec(5, volume=False, averages=())
    )


def chart_segment_markers(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[tuple[str | None, int]] = DEFAULT_MARKER_SEGMENTS,
) -> DataFrame:
    """Render the weekly Chinese charts with vertical lines at the boundaries of each named segment."""
    samples = kept(chart_anchors(cn_market(spark, data_dir), MONTH_CHART, ["week"]))
    return charts.mark_segments(samples, MONTH_CHART, segments).selectExpr(
        *_DIGEST_COLUMNS
    )


def resampled_bars(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (20, 60)
) -> DataFrame:
    """Resample each US stock's trailing month-end windows into five bars per span, plus warm-up bars."""
    panel = us_market(spark, data_dir).histories
    return union_all(
        windows.resample_bars(panel, "ends_month", span).selectExpr(
            f"{span} AS span", "*"
        )
        for span in spans
    )


def chart_archive_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one row per archived image with its labels, and report shards whose images and labels do not match."""
    workspace = Workspace(spark, out_dir)
    invalid_shards = unsound_shards(
        load_table(spark, data_dir, "chart_archive"),
        ARCHIVE_CHART.height * ARCHIVE_CHART.width,
    )
    workspace.table("archive/unsound_shards", file_format="csv").write(invalid_shards)
    samples = workspace.save(
        "archive/samples", load_archive_charts(spark, data_dir), "market", "year"
    )
    return samples.selectExpr(
        "market",
        "stock_id",
        "date",
        "shard",
        "position",
        "lit_count",
        "image_md5",
        "market_cap",
        "ewma_var",
        "next_ret",
    )


def chart_png_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the archived charts as PNGs in a table partitioned by market and sorted for stock and date lookups."""
    height = ARCHIVE_CHART.height
    width = ARCHIVE_CHART.width
    images = load_archive_charts(spark, data_dir).withColumn(
        "png", to_png("image", height, width)
    )
    keys = ("market", "stock_id", "date")
    images = images.selectExpr(
        *keys, f"{width} AS width", f"{height} AS height", "image_md5", "png"
    )
    return Workspace(spark, out_dir).save(
        "archive/pictures", images.sortWithinPartitions(*keys), "market"
    )


def image_standardization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the pixel mean, standard deviation and standardized network input values per market and year."""
    return (
        Workspace(spark, out_dir)
        .table("archive/pixel_statistics")
        .read_or_build(
            lambda: charts.pixel_statistics(
                load_archive_charts(spark, data_dir), ARCHIVE_CHART, ["market", "year"]
            )
        )
    )
