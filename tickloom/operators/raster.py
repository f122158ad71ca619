"""Rasterize batches of charts from integer pixel heights computed in Spark.

Every mark on a chart is a vertical line in one of a day's three pixel columns. Heights are arrays of
shape (charts, days), measured from the bottom of their panel; ``MISSING`` values are not drawn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

MISSING = -1
LEFT, CENTRE, RIGHT = range(3)


def draw(
    heights: Mapping[str, np.ndarray],
    style: str,
    moving_averages: Sequence[str],
    image_rows: int,
    price_rows: int,
    volume_rows: int,
) -> np.ndarray:
    """Render charts as a boolean pixel array of shape (charts, image_rows, 3 * days), top row first."""
    num_charts, num_days = heights["close"].shape
    canvas = np.zeros((3, image_rows, num_charts, num_days), bool)
    price_panel = canvas[:, image_rows - price_rows :]
    _draw_prices(price_panel, heights, style)
    for name in moving_averages:
        _draw_moving_average(price_panel, heights[name], style)
    if volume_rows:
        volume = heights["vol"]
        if style == "bar":
            _draw_vertical_line(
                canvas[CENTRE, :volume_rows],
                np.zeros_like(volume),
                np.where(volume == 0, 0, volume - 1),
            )
        else:
            _draw_dot(canvas[CENTRE, :volume_rows], volume - 1)
    image = np.empty((num_charts, image_rows, num_days, 3), bool)
    for day_column in (LEFT, CENTRE, RIGHT):
        image[..., day_column] = canvas[day_column, ::-1].swapaxes(0, 1)
    return image.reshape(num_charts, image_rows, 3 * num_days)


def _pixel_row_indices(pixels: np.ndarray) -> np.ndarray:
    return np.arange(pixels.shape[-3], dtype=np.int8)[:, None, None]


def _draw_dot(pixels: np.ndarray, height: np.ndarray) -> None:
    pixels |= _pixel_row_indices(pixels) == height


def _draw_vertical_line(
    pixels: np.ndarray, bottom: np.ndarray, top: np.ndarray
) -> None:
    pixels |= (_pixel_row_indices(pixels) >= bottom.astype(np.int8)) & (
        _pixel_row_indices(pixels) <= top.astype(np.int8)
    )


def _draw_prices(
    panel: np.ndarray, heights: Mapping[str, np.ndarray], style: str
) -> None:
    has_range = (heights["high"] != MISSING) & (heights["low"] != MISSING)

    def mask_heights(name: str) -> np.ndarray:
        return np.where(has_range, heights[name], MISSING)

    if style == "bar":
        _draw_vertical_line(panel[CENTRE], mask_heights("low"), mask_heights("high"))
    else:
        _draw_dot(panel[CENTRE], mask_heights("low"))
        _draw_dot(panel[CENTRE], mask_heights("high"))
    _draw_dot(panel[LEFT : CENTRE + 1], mask_heights("open"))
    if style == "centered":
        _draw_dot(panel, mask_heights("prev_close"))
    else:
        _draw_dot(panel[RIGHT], mask_heights("close"))


def _draw_moving_average(panel: np.ndarray, points: np.ndarray, style: str) -> None:
    if style == "centered":
        _draw_dot(panel[..., :1], points[:, :1])
        _draw_dot(panel[LEFT, ..., 1:2], points[:, :1])
        return
    _draw_dot(panel[CENTRE], points)
    if style == "bar":
        _draw_polyline(panel, points.astype(np.int16))


def _draw_polyline(panel: np.ndarray, points: np.ndarray) -> None:
    """Connect consecutive days' points with one-pixel lines, each spanning four pixel columns.

    A shallow line has one pixel per column. A steep line has a vertical run per column: each vertical
    step is assigned to the nearest column, with ties going to the later one.
    """
    next_points = np.pad(points[:, 1:], ((0, 0), (0, 1)), constant_values=MISSING)
    has_segment = (points != MISSING) & (next_points != MISSING)
    rise = np.abs(next_points - points)
    direction = np.sign(next_points - points)
    for column in range(4):
        nearest_step = (2 * column * rise + 3) // 6
        first_step = np.where(
            rise > 3, np.maximum(((2 * column - 1) * rise + 5) // 6, 0), nearest_step
        )
        last_step = np.where(
            rise > 3, np.minimum(((2 * column + 1) * rise - 1) // 6, rise), nearest_step
        )
        day_offset, day_column = divmod(CENTRE + column, 3)
        endpoints = np.roll(
            np.where(
                has_segment,
                points + direction * np.stack([first_step, last_step]),
                MISSING,
            ),
            day_offset,
            axis=-1,
        )
        _draw_vertical_line(
            panel[day_column], endpoints.min(axis=0), endpoints.max(axis=0)
        )
