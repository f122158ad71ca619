"""Tests for price windows, chart rendering and persisted chart datasets."""

import hashlib
import struct
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.feather
import pytest

from tests.support import (
    BAR_SCHEMA,
    assert_same_rows,
    bars_with_returns,
    collect_column,
    run_sql_definition,
    weekdays,
)
from tickloom.functions.frames import with_columns, create_small_df
from tickloom.functions.images import to_grey_bytes
from tickloom.operators import sequences
from tickloom.operators.charts import ChartSpec, draw_charts, mark_segments
from tickloom.operators.returns import with_ewma_variance, with_return_index
from tickloom.operators.windows import FLAT_PRICES, SHORT_HISTORY, price_windows
from tickloom.plans import charts
from tickloom.plans.datasets import build_chart_dataset, build_sequence_dataset
from tickloom.plans.markets import cn_market


def pixels(chart_df, spec):
    (image,) = chart_df.select(to_grey_bytes("image", spec.height, spec.width)).first()
    return np.frombuffer(image, np.uint8).reshape(spec.height, spec.width)


def test_chart_matches_expected_pixels(spark):
    prices = [
        (30, 34, 28, 32),
        (32, 40, 31, 38),
        (38, 55, 36, 50),
        (50, 52, 24, 26),
        (26, None, 25, 30),
    ]
    closes = [32] + [bar[3] for bar in prices]
    rows = [
        ("A", date, *bar, 1, 1, bar[3] / prev_close - 1, 1)
        for date, bar, prev_close in zip(weekdays("2024-01-01", 5), prices, closes)
    ]
    spec = ChartSpec(5, volume=False, averages=())
    chart_df = draw_charts(
        with_return_index(create_small_df(spark, rows, BAR_SCHEMA)), "row_no = 5", spec
    )

    expected = np.zeros((32, 15), np.uint8)
    for i, (open_price, high, low, close) in enumerate(prices[:4]):
        expected[55 - high : 56 - low, 3 * i + 1] = 255
        expected[55 - open_price, 3 * i] = expected[55 - close, 3 * i + 2] = 255
    assert (pixels(chart_df, spec) == expected).all()
    assert collect_column(chart_df, "(lit_count, image_md5)") == [
        (74, hashlib.md5(expected).hexdigest())
    ]


def test_warm_up_is_optional_for_charts_but_required_for_sequences(spark):
    history_df = with_return_index(bars_with_returns(spark, [0.01] * 10))
    anchor_filter = "row_no IN (4, 5, 9, 10)"
    result_expr = "(reason, ma[0] IS NOT NULL)"
    rejected = (SHORT_HISTORY, False)
    assert collect_column(price_windows(history_df, anchor_filter, 5), result_expr) == [
        rejected,
        (None, False),
        (None, False),
        (None, True),
    ]
    assert (
        collect_column(
            sequences.price_sequences(history_df, anchor_filter, 5, ["date"]),
            result_expr,
        )
        == [rejected, rejected] + [(None, True)] * 2
    )


def test_flat_prices_are_rejected(spark):
    history_df = with_return_index(
        with_columns(bars_with_returns(spark, [0.0] * 10), high="10D", low="10D")
    )
    assert collect_column(
        draw_charts(history_df, "row_no = 10", ChartSpec(5)), "(reason, image)"
    ) == [(FLAT_PRICES, None)]


def test_windows_are_complete_across_block_boundaries(spark):
    history_df = with_return_index(bars_with_returns(spark, [0.001] * 1100))
    windows_df = price_windows(
        with_columns(history_df, vol="double(row_no)"), "row_no >= 60", 60
    )
    assert collect_column(windows_df, "vol") == [
        list(range(end - 59, end + 1)) for end in range(60, 1101)
    ]


def test_unadjusted_prices_with_multiple_moving_averages(spark):
    history_df = with_columns(
        with_return_index(bars_with_returns(spark, [0.5] * 8)),
        close="nullif(double(row_no), 7D)",
    )
    window = price_windows(
        history_df, "row_no = 8", 5, averages=(3, 2), adjust=False
    ).first()
    assert window.close == [1, 1.25, 1.5, None, 2]
    assert window.high == [2.75] * 5
    assert window.ma == [0.75, 1, 1.25, None, None]
    assert window.ma2 == [0.875, 1.125, 1.375, None, None]


def test_volatility_scaling_per_channel(spark):
    history_df = with_ewma_variance(
        with_return_index(bars_with_returns(spark, [0.02] * 39))
    )
    sample_df = sequences.price_sequences(history_df, "row_no = 39", 20, ["ewma_var"])
    scaled = sequences.scale(sample_df, ["change_scale"]).first()
    assert scaled.high == pytest.approx([0] + [1] * 19)
    assert scaled.vol == [0] * 20


def test_charts_are_scale_invariant_and_have_no_lookahead(spark, odd_data):
    bars_df = cn_market(spark, odd_data).bars
    scaled_df = with_columns(
        bars_df.where("date < '2023-01-01'"),
        **{name: f"{name} * 8" for name in ("open", "high", "low", "close")},
    )
    chart_dfs = (
        draw_charts(with_return_index(df), "year(date) = 2022", ChartSpec(5))
        for df in (bars_df, scaled_df)
    )
    assert_same_rows(*chart_dfs)


def test_mark_segments_is_idempotent(spark):
    spec = ChartSpec(5)
    segments = [(None, 1), ("rise", 4)]
    chart_df = draw_charts(
        with_return_index(bars_with_returns(spark, [0.1] * 5)), "row_no = 5", spec
    )
    expected = pixels(chart_df, spec).copy()
    expected[-spec.price_rows :, 4] = 255
    assert (
        pixels(
            mark_segments(mark_segments(chart_df, spec, segments), spec, segments), spec
        )
        == expected
    ).all()


def test_unsupported_settings_are_rejected(spark, odd_data, workspace):
    with pytest.raises(ValueError, match="not 10"):
        ChartSpec(10)
    with pytest.raises(ValueError, match="chart style"):
        ChartSpec(5, "candle")
    with pytest.raises(ValueError, match="unknown frequency"):
        build_chart_dataset(
            cn_market(spark, odd_data), ChartSpec(5), ["day"], workspace
        )


def test_exported_pngs_decode_to_source_charts(spark, odd_data):
    png_df = charts.chart_png_export(spark, odd_data)
    key_cols = ["market", "stock_id", "date", "image_md5"]
    assert_same_rows(
        png_df.select(key_cols),
        run_sql_definition("chart_archive_import", odd_data).select(key_cols),
    )
    for row in png_df.collect():
        assert row.png[:8] == b"\x89PNG\r\n\x1a\n"
        remaining, chunks = bytes(row.png[8:]), {}
        while remaining:
            end = 8 + int.from_bytes(remaining[:4])
            assert zlib.crc32(remaining[4:end]) == int.from_bytes(
                remaining[end : end + 4]
            )
            chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
        assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
        assert struct.unpack(">IIBBBBB", chunks[b"IHDR"]) == (15, 32, 8, 0, 0, 0, 0)
        scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            32, 16
        )
        assert (
            not scanlines[:, 0].any()
            and hashlib.md5(scanlines[:, 1:].tobytes()).hexdigest() == row.image_md5
        )


def test_invalid_shards_are_reported(spark, odd_data, workspace):
    charts.chart_archive_import(spark, odd_data, workspace.root)
    assert collect_column(
        workspace.load("archive/unsound_shards", "csv"), "(shard, problem)", "shard"
    ) == [
        ("A_cut", "134399 image bytes for 280 labels"),
        ("A_no_images", "no image file"),
        ("A_no_labels", "no label file"),
    ]


@pytest.mark.parametrize(
    ("build", "look"),
    [(build_chart_dataset, ChartSpec(20)), (build_sequence_dataset, 20)],
)
def test_single_year_build_matches_full_build(spark, odd_data, workspace, build, look):
    market = cn_market(spark, odd_data)
    halt_filter = "stock_id = '000005' AND date BETWEEN '2022-12-01' AND '2024-12-20'"
    market = replace(market, bars=market.bars.where(f"NOT ({halt_filter})")).stored_in(
        workspace
    )
    single_year_df = build(market, look, ["week"], workspace.folder("alone"), [2025])
    assert not single_year_df.where("stock_id = '000005'").isEmpty()
    expected_df = build(market, look, ["week"], workspace.folder("full")).where(
        "year = 2025"
    )
    assert (
        single_year_df.orderBy("stock_id", "date").collect()
        == expected_df.orderBy("stock_id", "date").collect()
    )
