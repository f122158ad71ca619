"""Small input tables for tests. All stocks, prices and vendor data errors are synthetic.

Returns have strong five-day mean reversion so that models have a signal to learn.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import weekdays
from tickloom.models.architecture import (
    build_chart_architecture,
    build_sequence_architecture,
)
from tickloom.sources.tables import RESEARCH_COLUMNS

TRADING_DAYS = [
    date for i, date in enumerate(weekdays("2022-06-01", 680)) if i % 41 != 2
]
PERIOD_ENDS = {
    name: sorted(
        pd.Series(TRADING_DAYS).groupby(pd.PeriodIndex(TRADING_DAYS, freq=code)).max()
    )
    for name, code in (("week", "W"), ("month", "M"), ("quarter", "Q"))
}

# IDs that CSV quoting, trimming or numeric parsing would corrupt.
EDGE_CASE_IDS = ["007", " 7", 'a,"b"', "é股", ""]
US_IDS = [*EDGE_CASE_IDS, *(str(10001 + i) for i in range(25))]

# Synthetic examples of the placeholders and malformed values found in vendor return columns.
BAD_RETURNS = [
    "C",
    ".",
    "nan",
    "inf",
    "-99.0",
    "",
    "0,01",
    "1d",
    "0x10",
    "line\nbreak",
    "停牌",
    None,
]


def _generate_stock_history(rng: np.random.Generator, stock_idx: int) -> list[dict]:
    """Generate daily bars for one stock.

    Some stocks have a late listing, a trading halt, flat prices, a split, or a -100% return followed by more trading.
    """
    dates = {
        7: TRADING_DAYS[300:],
        8: TRADING_DAYS[:1],
        9: TRADING_DAYS[:100] + TRADING_DAYS[190:],
        10: TRADING_DAYS[:330],
    }.get(stock_idx, TRADING_DAYS)
    close = 20.0 + stock_idx
    recent_returns = [0.0] * 5
    rows = []
    for day_idx, date in enumerate(dates):
        is_flat = (stock_idx == 1 and day_idx < 70) or (
            stock_idx == 2 and 200 <= day_idx < 260
        )
        ret = (
            0.0 if is_flat else round(rng.normal(-0.16 * sum(recent_returns), 0.02), 6)
        )
        recent_returns = [*recent_returns[1:], ret]
        open_price = close
        close = round(close * (1 + ret), 2)
        if stock_idx == 3 and day_idx == 150:
            open_price, close = open_price / 2, close / 2
        wick_size = 0.0 if is_flat else round(rng.uniform(0, 0.01) * close, 2)
        is_total_loss = stock_idx in (0, 4) and day_idx in (120 + stock_idx, 133, 460)
        bar = {
            "open": open_price,
            "high": max(open_price, close) + wick_size,
            "low": min(open_price, close) - wick_size,
            "close": close,
        }
        bar["vol"] = float(rng.integers(1, 25) * 100)
        if rng.random() < 0.03:
            bar[rng.choice(list(bar))] = [None, 0.0, math.nan, math.inf, -99.0, -close][
                rng.integers(6)
            ]
        rows.append(
            bar
            | {
                "date": date,
                "ret": (
                    "-1"
                    if is_total_loss
                    else rng.choice([f"{ret:.6f}", f" {ret:+.6E} "])
                ),
            }
        )
    return rows


def _inject_data_errors(
    rng: np.random.Generator, rows: list[dict], malformed_col: str, restated_col: str
) -> list[dict]:
    """Add duplicates with restated values, inject a few malformed values and nulls, then shuffle the rows."""
    rows = rows + [
        rows[row_idx] | {restated_col: 700.0}
        for row_idx in rng.integers(len(rows), size=len(rows) // 20)
    ]
    for row_idx in rng.integers(len(rows), size=len(rows) // 100):
        rows[row_idx] = rows[row_idx] | {
            malformed_col: BAD_RETURNS[row_idx % len(BAD_RETURNS)]
        }
    for row_idx in rng.integers(len(rows), size=len(rows) // 100):
        rows[row_idx] = rows[row_idx] | {rng.choice(list(rows[row_idx])): None}
    return [
        {"line_no": line_no} | rows[row_idx]
        for line_no, row_idx in enumerate(rng.permutation(len(rows)), 1)
    ]


def _generate_us_daily(rng: np.random.Generator) -> list[dict]:
    column_map = {
        "openprc": "open",
        "askhi": "high",
        "bidlo": "low",
        "prc": "close",
        "vol": "vol",
    }
    rows = [
        {"permno": stock_id, "trade_date": bar["date"]}
        | {vendor_col: bar[bar_col] for vendor_col, bar_col in column_map.items()}
        | {"shrout": 100.0 * (stock_idx % 12), "ret": bar["ret"], "exchcd": 1.0}
        for stock_idx, stock_id in enumerate(US_IDS)
        for bar in _generate_stock_history(rng, stock_idx)
    ]
    return _inject_data_errors(rng, rows, "ret", "vol")


def _generate_cn_daily(rng: np.random.Generator) -> list[dict]:
    column_map = {
        "opnprc": "open",
        "hiprc": "high",
        "loprc": "low",
        "clsprc": "close",
        "dnshrtrd": "vol",
        "dnvaltrd": "vol",
    }
    rows = [
        {"stkcd": stock_id, "trddt": str(bar["date"])}
        | {vendor_col: bar[bar_col] for vendor_col, bar_col in column_map.items()}
        | {"dretwd": bar["ret"], "dsmvosd": 5e3 * (stock_idx + 1), "markettype": 4.0}
        | {"adjprcwd": bar["close"] and bar["close"] * 1.5}
        for stock_idx, stock_id in enumerate(
            [*EDGE_CASE_IDS, *(f"{code:06d}" for code in range(1, 26))]
        )
        for bar in _generate_stock_history(rng, stock_idx)
    ]
    for row_idx, invalid_date in enumerate(
        ["2023-02-30", "2023-1-5", " 2023-01-05", "交易日期", ""]
    ):
        rows.append(rows[row_idx] | {"trddt": invalid_date})
    sharded_rows = [
        {"shard": "aBé"[row["line_no"] % 3] + ".csv"} | row
        for row in _inject_data_errors(rng, rows, "dretwd", "dnshrtrd")
    ]
    return sharded_rows + sharded_rows[:40]


def _generate_predictions(rng: np.random.Generator) -> list[dict]:
    rows = [
        {
            "freq": freq,
            "date_text": (
                f"{date.day}/{date.month}/{date.year}"
                if rng.random() < 0.5
                else f"{date:%d/%m/%Y}"
            ),
            "stock_id": stock_id,
            "market_cap": float(rng.integers(-2, 9)),
            "cnn5d": round(rng.uniform(0.3, 0.7), 2),
            "cnn20d": (
                0.5 if period_idx % 5 == 0 and rng.random() < 0.95 else rng.random()
            ),
            "cnn60d": rng.choice([rng.random(), 1.0, math.nan], p=[0.3, 0.01, 0.69]),
            "transaction_fee": 0.001 * rng.random(),
        }
        for freq, dates in PERIOD_ENDS.items()
        for period_idx, date in enumerate(dates)
        for stock_id in [*US_IDS, "unknown"]
    ]
    return [
        row | {"freq": row["freq"] or "Week"}
        for row in _inject_data_errors(rng, rows, "date_text", "market_cap")
    ]


def _generate_stock_chars(rng: np.random.Generator) -> list[dict]:
    rows = []
    for stock_idx in range(24):
        for date in pd.date_range("2020-10-31", "2024-12-31", freq="ME").date[
            stock_idx:
        ]:
            values = dict(
                zip(RESEARCH_COLUMNS, rng.normal(0, 1, len(RESEARCH_COLUMNS)).round(1))
            )
            values |= {
                name: 0.5 + (values[name] + values["mom"]) / 10
                for name in RESEARCH_COLUMNS[:9]
            }
            if rng.random() < 0.1:
                values[rng.choice(RESEARCH_COLUMNS)] = [None, math.nan, -math.inf][
                    rng.integers(3)
                ]
            rows.append({"stock_id": US_IDS[stock_idx], "month_end": date} | values)
    rows += [row | {"mom": 9.0} for row in rows[::15]]
    return [
        {"line_no": line_no} | rows[row_idx]
        for line_no, row_idx in enumerate(rng.permutation(len(rows)), 1)
    ]


def _generate_chart_archive(rng: np.random.Generator) -> list[dict]:
    """Generate noisy images with a brighter top half before a positive return (reversed in the second market)."""

    def build_shard(name: str, market: str, stocks: range, dates: list) -> dict:
        labels, images = [], []
        for stock in stocks:
            for date in dates:
                ret = round(rng.normal(0, 0.05), 4)
                brightness = np.repeat(
                    [0.25, 0.1] if (ret > 0) == (market != "Sørland") else [0.1, 0.25],
                    240,
                )
                images.append((rng.random(480) < brightness).astype(np.uint8) * 255)
                label = {
                    "stock_id": f"{stock:03d}",
                    "ending_date": date,
                    "market_cap": 10.0 * (stock - 2),
                }
                label |= {
                    "ewma_var": rng.choice([4e-4, 0.0, math.nan], p=[0.9, 0.05, 0.05]),
                    "next_ret": ret,
                }
                labels.append(
                    label | {rng.choice(list(label)): None}
                    if rng.random() < 0.05
                    else label
                )
        return {
            "shard": name,
            "market": market,
            "images": b"".join(images),
            "label_rows": [None, *labels[1:]],
        }

    weeks = PERIOD_ENDS["week"][60:100]
    shards = [
        build_shard(f"{market}_{start}", market, range(start, start + 7), weeks)
        for market in ("Nord", "Sørland")
        for start in (0, 5)
    ]
    first_shard = shards[0]
    return [
        *shards,
        build_shard("young", "Young", range(3), weeks[-4:]),
        first_shard | {"shard": "A_cut", "images": first_shard["images"][:-1]},
        first_shard | {"shard": "A_no_images", "images": None},
        first_shard | {"shard": "A_no_labels", "label_rows": None},
    ]


def _generate_model_weights(rng: np.random.Generator) -> pa.Table:
    architectures = {
        "chart5": build_chart_architecture(5, 3),
        "chart20": build_chart_architecture(20, 1),
        "seq20": build_sequence_architecture(20, 3),
    }
    rows = [
        {
            "model_id": model_id,
            "member_no": member_no,
            "tensor_name": name,
            "dims": shape,
        }
        | {
            "weights": rng.uniform(
                *((0.5, 1.5) if name.endswith("var") else (-0.3, 0.3)), math.prod(shape)
            )
        }
        for model_id, architecture in architectures.items()
        for member_no in range(2)
        for name, shape in architecture.tensor_shapes.items()
    ]
    types = [
        pa.string(),
        pa.int32(),
        pa.string(),
        pa.list_(pa.int32()),
        pa.list_(pa.float32()),
    ]
    return pa.Table.from_pylist(rows, pa.schema(zip(rows[0], types)))


def write_tables(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    percent_returns = [
        f"{rng.normal(0, 1):+.2f}% " if i % 50 else "-"
        for i in range(len(TRADING_DAYS))
    ]
    tables = {
        "us_daily": _generate_us_daily(rng),
        "cn_daily": _generate_cn_daily(rng),
        "predictions": _generate_predictions(rng),
        "stock_chars": _generate_stock_chars(rng),
        "chart_archive": _generate_chart_archive(rng),
        "model_weights": _generate_model_weights(rng),
        "index_daily": [
            {"index_id": "composite", "trade_date": date, "ret": ret}
            for date, ret in zip(TRADING_DAYS, percent_returns)
        ]
        * 2,
        "us_benchmark": [
            {
                "freq": freq,
                "period_end": date,
                "ewretx": rng.normal(0, 0.02),
                "vwretx": None if date.day == 1 else 0.01,
            }
            for freq, dates in PERIOD_ENDS.items()
            for date in dates
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
