"""Convert price windows to chart images: scaling to pixel heights, rendering, and dataset statistics."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat

from tickloom.functions.arrays import raise_mmap_threshold, list_column_to_matrix
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
)
from tickloom.functions.images import IMAGE_RECORD, decode_greyscale, pack_image_records
from tickloom.operators import windows as price
from tickloom.operators.raster import MISSING, draw
from tickloom.operators.returns import with_return_index

STYLES = ("bar", "pixel", "centered")
IMAGE_COLUMNS = ("image", "lit_count", "image_md5")

# Image height in pixels for each look-back. A day is three pixels wide; volume takes the lowest fifth
# of the rows, with one blank row above it.
IMAGE_HEIGHTS = {5: 32, 20: 64, 60: 96}

# Stocks count as candidates for this many years after their last row.
CANDIDATE_YEARS = 2

_PIXELS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class ChartSpec:
    """Chart rendering options.

    ``bar`` draws vertical bars and lines, ``pixel`` only dots, and ``centered`` dots relative to each day's
    close. ``averages`` lists moving-average lengths and defaults to a single average over ``days`` bars.
    """

    days: int = 20
    style: str = "bar"
    volume: bool = True
    averages: tuple[int, ...] | None = None
    adjust: bool = True

    def __post_init__(self) -> None:
        if self.days not in IMAGE_HEIGHTS:
            raise ValueError(
                f"charts cover {', '.join(map(str, IMAGE_HEIGHTS))} days, not {self.days}"
            )
        if self.style not in STYLES:
            raise ValueError(
                f"unknown chart style {self.style!r}; choose from {', '.join(STYLES)}"
            )
        if self.averages is None:
            object.__setattr__(self, "averages", (self.days,))

    @property
    def height(self) -> int:
        return IMAGE_HEIGHTS[self.days]

    @property
    def width(self) -> int:
        return 3 * self.days

    @property
    def rows_needed(self) -> int:
        """The number of bars required per chart: those displayed plus the moving-average warm-up."""
        return self.days + max(self.averages, default=0)

    @property
    def volume_rows(self) -> int:
        return self.height // 5 if self.volume else 0

    @property
    def price_rows(self) -> int:
        return self.height - self.volume_rows - 1 if self.volume else self.height

    @property
    def price_channels(self) -> list[str]:
        extra_channels = ["prev_close"] if self.style == "centered" else []
        return [
            *price.PRICES,
            *price.moving_average_channels(self.averages),
            *extra_channels,
        ]

    @property
    def name(self) -> str:
        """An identifier that distinguishes datasets rendered with different options."""
        parts = [
            f"{self.style}{self.days}",
            *(f"ma{length}" for length in self.averages),
        ]
        return "-".join(
            parts + ["volume"] * self.volume + ["unadjusted"] * (not self.adjust)
        )


def compute_chart_coordinates(windows: DataFrame, spec: ChartSpec) -> DataFrame:
    """Replace each window's channels with pixel heights ``y_<channel>`` and ``vol_height``; reject flat windows."""
    channels = spec.price_channels
    passthrough_cols = [
        name for name in windows.columns if name not in (*channels, "prev_close", "vol")
    ]
    if spec.style == "centered":
        windows = _relative_to_close(windows, spec)
    # Round heights to nine decimal places first to remove floating-point noise, so that
    # exact halves round to the even row.
    scaled_df = with_columns_evaluated_once(
        with_columns_evaluated_once(windows, **price.price_extremes(channels)),
        reason=f"coalesce(reason, IF(_hi - _lo >= {price.MIN_RANGE}, NULL, {price.FLAT_PRICES}))",
        _per_price=f"try_divide({spec.price_rows - 1}e9, _hi - _lo)",
        _per_share=f"try_divide({spec.volume_rows}e9, array_max(vol))",
    )

    def heights_sql(channel: str, scaled_sql: str) -> str:
        return f"IF(reason IS NULL, transform({channel}, v -> tinyint(rint(rint({scaled_sql}) / 1e9))), NULL)"

    return select_columns(
        scaled_df,
        *passthrough_cols,
        **{
            f"y_{name}": heights_sql(name, "(v - _lo) * _per_price")
            for name in channels
        },
        vol_height=heights_sql("vol", "v * _per_share"),
    )


def _relative_to_close(windows: DataFrame, spec: ChartSpec) -> DataFrame:
    """Express prices relative to the same day's close, keeping only the first day of each moving average."""
    ma_channels = price.moving_average_channels(spec.averages)
    channel_exprs = {
        name: f"slice({name}, 1, 1)" if name in ma_channels else name
        for name in spec.price_channels
    }
    relative_exprs = {
        name: f"zip_with({expr}, close, (v, c) -> try_divide(v, c) - 1)"
        for name, expr in channel_exprs.items()
    }
    return with_columns_evaluated_once(windows, **relative_exprs)


def render(coordinates: DataFrame, spec: ChartSpec) -> DataFrame:
    """Replace pixel heights with ``image``, ``lit_count`` and ``image_md5``, which are null for rejected rows.

    Only the heights are sent to Python, and the UDF is pruned from plans that use none of the three columns.
    """
    channels = [*spec.price_channels, "vol"]
    height_cols = [*(f"y_{name}" for name in spec.price_channels), "vol_height"]
    draw_args = (
        spec.style,
        list(price.moving_average_channels(spec.averages)),
        spec.height,
        spec.price_rows,
        spec.volume_rows,
    )
    days = spec.days
    chunk_size = _PIXELS_PER_STEP // (spec.height * spec.width)

    @arrow_udf(IMAGE_RECORD)
    def rasterize(heights: pa.Array) -> pa.Array:
        raise_mmap_threshold()
        charts = list_column_to_matrix(heights, len(channels) * days, MISSING).reshape(
            -1, len(channels), days
        )
        image_chunks = [
            pack_image_records(
                draw(
                    dict(zip(channels, np.ascontiguousarray(chunk.swapaxes(0, 1)))),
                    *draw_args,
                )
            )
            for chunk in np.array_split(charts, len(charts) // chunk_size + 1)
        ]
        is_valid = heights.is_valid().to_numpy(zero_copy_only=False)
        return pa.concat_arrays(image_chunks).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    rendered_df = coordinates.withColumn("_chart", rasterize(concat(*height_cols)))
    return rendered_df.selectExpr(
        *(name for name in coordinates.columns if name not in height_cols), "_chart.*"
    )


def draw_charts(
    history: DataFrame,
    anchor_condition: str,
    spec: ChartSpec,
    passthrough_cols: Sequence[str] = ("date",),
    keys: Sequence[str] = ("stock_id",),
    order_by: str = "date",
) -> DataFrame:
    """Return one row per anchor with its chart or rejection ``reason``. ``history`` must include the return index."""
    windows = price.price_windows(
        history,
        anchor_condition,
        spec.days,
        passthrough_cols,
        spec.averages,
        False,
        spec.adjust,
        keys,
        order_by,
    )
    return render(compute_chart_coordinates(windows, spec), spec)


def draw_compressed_charts(
    history: DataFrame,
    anchor_condition: str,
    span: int,
    spec: ChartSpec,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Render ``span`` days resampled into ``spec.days`` bars, for applying a model to a longer time scale."""
    keys = ["stock_id", "date"]
    bars = with_return_index(
        price.resample_bars(
            history, anchor_condition, span, spec.days, passthrough_cols
        ),
        keys,
        "bar",
    )
    return draw_charts(
        bars, f"bar = {spec.days - 1}", spec, passthrough_cols, keys, "bar"
    )


def mark_segments(
    charts: DataFrame, spec: ChartSpec, segments: Sequence[tuple[str | None, int]]
) -> DataFrame:
    """Draw a vertical line on the first day of each named segment and on the day after it ends.

    ``segments`` are consecutive (name or None, length) pairs. By convention a line is as tall as the price
    panel but starts at the bottom of the whole image.
    """
    height, width = spec.height, spec.width
    line_mask = np.zeros((height, width), bool)
    for (name, length), end in zip(
        segments, itertools.accumulate(length for _, length in segments)
    ):
        for day in (end - length, end):
            if name is not None and day < spec.days:
                line_mask[-spec.price_rows :, 3 * day + 1] = True

    @arrow_udf(IMAGE_RECORD)
    def overlay(images: pa.Array) -> pa.Array:
        return pack_image_records(
            (decode_greyscale(images, height, width) != 0) | line_mask
        )

    passthrough_cols = [name for name in charts.columns if name not in IMAGE_COLUMNS]
    return charts.withColumn("_chart", overlay("image")).selectExpr(
        *passthrough_cols, "_chart.*"
    )


def count_rejections(anchors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each year's accepted anchors and its rejected anchors by reason."""
    reason_codes = (
        price.SHORT_HISTORY,
        price.NO_FIRST_CLOSE,
        price.ZERO_START_VALUE,
        price.FLAT_PRICES,
    )
    return aggregate(
        anchors,
        [*keys, "year(date) AS year"],
        anchors="count(*)",
        kept="count_if(reason IS NULL)",
        **{f"reason_{code}": f"count_if(reason = {code})" for code in reason_codes},
    )


def build_rejection_log(
    anchors: DataFrame, bars: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count the outcomes of all (period end, recently listed stock) pairs per ``freq`` and year.

    Counts are multiplied to avoid materializing the cross join. Pairs that are not anchors count as missing rows.
    """
    stock_years_df = select_columns(bars, "stock_id", year="year(date)").distinct()
    candidates_df = with_columns(
        stock_years_df, year=f"explode(sequence(year, year + {CANDIDATE_YEARS}))"
    )
    stock_counts_df = aggregate(
        candidates_df, ["year"], stocks="count(DISTINCT stock_id)"
    )
    period_counts_df = aggregate(
        calendar, ["freq", "year(date) AS year"], periods="count(*)"
    )
    rejections_df = count_rejections(anchors, ["freq"])
    return (
        period_counts_df.join(stock_counts_df, "year")
        .join(rejections_df, ["freq", "year"], "left")
        .fillna(0)
        .selectExpr(
            *("freq", "year", "periods * stocks AS candidates", "kept"),
            f"periods * stocks - anchors AS reason_{price.NO_ROW}",
            *(name for name in rejections_df.columns if name.startswith("reason_")),
        )
    )


def pixel_statistics(
    charts: DataFrame, spec: ChartSpec, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's pixel mean and standard deviation, and the standardized values of lit and dark pixels.

    Pixels are 0 or 1, so ``lit_count`` is sufficient and the images are not read.
    """
    means_df = aggregate(
        charts,
        keys,
        images="count(*)",
        pixel_mean=f"avg(lit_count) / {spec.height * spec.width}",
    )
    return with_columns(
        with_columns(means_df, pixel_std="sqrt(pixel_mean * (1 - pixel_mean))"),
        lit_value="coalesce(try_divide(1 - pixel_mean, pixel_std), 0)",
        dark_value="coalesce(try_divide(-pixel_mean, pixel_std), 0)",
    )


def standardize_images(
    charts: DataFrame, statistics: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join the ``lit_value`` and ``dark_value`` used as network inputs. Images stay packed until a network reads them."""
    return charts.join(
        statistics.select(*join_keys, "lit_value", "dark_value"), list(join_keys)
    )
