"""Input table schemas and the loader that reads the tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import FREQUENCIES, LOOK_BACKS
from tickloom.sources.files import exists
from tickloom.sources.vendor_csv import Layout, read_csv_folder

# Columns of the monthly research table: model signals by look-back (i) and horizon (r), their labels,
# and the known stock characteristics.
SIGNAL_COLUMNS = tuple(
    f"i{days}_r{freq.horizon}" for days in LOOK_BACKS for freq in FREQUENCIES.values()
)
FUTURE_RETURN_COLUMNS = ("future_ret_5d", "future_ret_20d", "future_ret_60d")
CHARACTERISTICS = (
    "mom",
    "st_reversal",
    "lag_weekly_ret",
    "trend",
    "beta",
    "volatility",
    "high_52w",
    "bid_ask",
    "dollar_volume",
    "zero_trade",
    "price_delay",
    "firm_size",
    "illiquidity",
)
RESEARCH_COLUMNS = SIGNAL_COLUMNS + FUTURE_RETURN_COLUMNS + CHARACTERISTICS

# Prediction files without a frequency column encode the horizon in their headers, e.g. CNN20D5P.
_FORECAST_HEADERS = {
    f"cnn{days}d{freq.horizon}p": (days, freq_name)
    for days in LOOK_BACKS
    for freq_name, freq in FREQUENCIES.items()
}

LAYOUTS = {
    "us_daily": Layout(
        "line_no bigint, permno string, trade_date date, openprc double, askhi double, bidlo double, prc double,"
        " vol double, shrout double, ret string, exchcd double",
        required=("permno", "trade_date", "ret"),
        defaults={"shrout": "0"},
        synonyms={"date": "trade_date"},
    ),
    "cn_daily": Layout(
        "shard string, line_no bigint, stkcd string, trddt string, opnprc double, hiprc double, loprc double,"
        " clsprc double, dnshrtrd double, dnvaltrd double, dretwd string, dsmvosd double, markettype double,"
        " adjprcwd double",
        required=("stkcd", "trddt"),
        optional=("dsmvosd", "adjprcwd"),
        synonyms={"date": "trddt"},
    ),
    "predictions": Layout(
        "line_no bigint, freq string, date_text string, stock_id string, market_cap double, cnn5d double,"
        " cnn20d double, cnn60d double, transaction_fee double",
        required=("freq", "date_text", "stock_id"),
        synonyms={"date": "date_text", "stockid": "stock_id", "marketcap": "market_cap"}
        | {header: f"cnn{days}d" for header, (days, _) in _FORECAST_HEADERS.items()},
        implied={
            header: {"freq": f"'{freq}'"}
            for header, (_, freq) in _FORECAST_HEADERS.items()
        },
    ),
    "stock_chars": Layout(
        "line_no bigint, stock_id string, month_end date, "
        + ", ".join(f"{name} double" for name in RESEARCH_COLUMNS),
        required=("stock_id", "month_end"),
    ),
    "member_scores": Layout(
        "line_no bigint, model_id string, member_no int, epoch_no int, stock_id string, ending_date date,"
        " logit_down double, logit_up double, ret_val double, market_cap double"
    ),
    "chart_archive": Layout(
        "shard string, market string, images binary, label_rows array<struct<stock_id string, ending_date date,"
        " market_cap double, ewma_var double, next_ret double>>"
    ),
    "rule_returns": Layout(
        "rule_id bigint, freq string, period_end date, ew_ret double, vw_ret double"
    ),
    "us_benchmark": Layout(
        "freq string, period_end date, ewretx double, vwretx double",
        synonyms={"date": "period_end"},
    ),
    "index_daily": Layout(
        "index_id string, trade_date date, ret string",
        required=("index_id", "trade_date", "ret"),
        synonyms={"date": "trade_date"},
    ),
    "model_weights": Layout(
        "model_id string, member_no int, tensor_name string, dims array<int>, weights array<float>"
    ),
    "run_returns": Layout(
        "country string, model_kind string, scaling string, regime string, ws int, pw int, weighting string,"
        " period_end date, hl_ret double"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data folder, falling back to the CSV files in its ``<name>`` subfolder."""
    parquet_path = f"{data_dir}/{name}.parquet"
    if name not in LAYOUTS:
        return spark.read.parquet(parquet_path)
    if exists(spark, parquet_path):
        return spark.read.schema(LAYOUTS[name].schema).parquet(parquet_path)
    if not exists(spark, f"{data_dir}/{name}"):
        raise FileNotFoundError(
            f"{data_dir} has neither {name}.parquet nor a folder {name}"
        )
    return read_csv_folder(spark, f"{data_dir}/{name}", LAYOUTS[name]).rows
