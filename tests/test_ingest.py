"""Tests for ingesting and cleaning vendor data. All files and data errors are synthetic."""

import gzip

import pytest

from tests.support import assert_same_rows, collect_column, day, run_sql_definition
from tickloom.functions.frames import create_small_df
from tickloom.operators import calendars, cleaning
from tickloom.plans import ingest, profiles
from tickloom.plans.markets import cn_market
from tickloom.sources.formats import write_folder
from tickloom.sources.tables import LAYOUTS, load_table
from tickloom.sources.vendor_csv import read_csv_folder


def write_input_files(input_dir, files):
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(input_dir)


def test_us_files_are_read_by_column_name_regardless_of_compression(spark, tmp_path):
    files = {
        "1 first+.csv": gzip.compress(
            b"date,PERMNO,PRC,VOL,RET\n2024-01-02,007,-5,-99,C\n2024-01-02,007,-6,0,0.5\n"
        ),
        "2.csv.gz": gzip.compress(
            b"RET,SHROUT,PERMNO,date,PRC\n0.1,30,007,2024-01-02,9\n0.2,-30,007,2024-01-03,oops\n"
        ),
        "3.csv": "\ufeffpermno,date,ret,shrout,other\n007,2024-01-03,0.9,1,x\n007,20240104,-1,,x\n007,never,0,1,x\n",
    }
    bars_df = ingest.ingest_us_downloads(
        spark, write_input_files(tmp_path / "us", files)
    )
    assert collect_column(bars_df, "(stock_id, close, vol, shares, ret)") == [
        ("007", 6.0, None, 0.0, 0.5),
        ("007", None, None, 30.0, 0.2),
        ("007", None, None, None, -1.0),
    ]


def test_merges_shards_in_name_and_line_order_and_reports_bad_files(
    spark, tmp_path, workspace
):
    files = {
        "b.csv": "Stkcd,Trddt,Dretwd,Clsprc\n"
        "000001,2024-01-02,0.1,5\n000001,2024-01-03,0.2,6\n000001,2024-01-03,0.3,7\n",
        "a 100%.csv": "Trddt,Dretwd,Stkcd\n2024-13-01,0,000001\n2024-01-02, -- ,000001\n",
        "binary.csv": b"\xff\xfe\x00\x01",
        "cut.csv": gzip.compress(b"stkcd,trddt\n" + b"000002,2024-01-02\n" * 100_000)[
            :-20
        ],
        "other.csv": "hello,world\n1,2\n",
    }
    merged_df = ingest.merge_cn_shard_folder(
        spark, write_input_files(tmp_path / "cn", files), workspace.root
    )
    assert collect_column(
        merged_df, "(shard, line_no, stkcd, date, dretwd, clsprc)"
    ) == [
        ("a 100%.csv", 1, "000001", None, "0", None),
        ("a 100%.csv", 2, "000001", day("2024-01-02"), "--", None),
        ("b.csv", 2, "000001", day("2024-01-03"), "0.2", 6.0),
    ]
    skipped = collect_column(
        workspace.load("CN/skipped_shards", "csv"),
        "substring_index(path, '/', -1)",
        "path",
    )
    assert skipped == ["binary.csv", "cut.csv", "other.csv"]
    assert_same_rows(
        ingest.merge_cn_shard_folder(spark, f"{workspace.root}/CN/merged.csv"),
        merged_df,
    )


def test_handles_empty_shards_wrong_extensions_and_special_characters(
    spark, tmp_path, workspace
):
    names = ["b[1].csv", "{x,y}*?.csv", "plain.csv.gz"]
    files = {name: f"stkcd,trddt\n{i},2024-01-02\n" for i, name in enumerate(names)}
    input_dir = write_input_files(
        tmp_path / "cn [2024]", files | {"empty é%20.csv": b""}
    )
    assert (
        collect_column(
            ingest.merge_cn_shard_folder(spark, input_dir, workspace.root),
            "shard",
            "stkcd",
        )
        == names
    )
    skipped = workspace.load("CN/skipped_shards", "csv").collect()
    assert skipped == [(f"file:{input_dir}/empty é%20.csv", "the file is empty")]


@pytest.mark.parametrize(
    ("pack", "note"),
    [(bytes, '"a,""b"""'), (gzip.compress, ""), (bytes, '"two\nlines"')],
)
def test_large_file_is_read_into_multiple_partitions(spark, tmp_path, pack, note):
    lines = "".join(f"{i},{i},2024-01-02,0.1,{note}\n" for i in range(3000))
    input_dir = write_input_files(
        tmp_path / "us",
        {"all.csv": pack(f"line_no,permno,date,ret,note\n{lines}".encode())},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = read_csv_folder(spark, input_dir, LAYOUTS["us_daily"]).rows
        actual = df.selectExpr("int(permno)", "spark_partition_id()").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        sorted(stock for stock, _ in actual) == list(range(3000))
        and len({partition_id for _, partition_id in actual}) >= 4
    )


def test_unreadable_or_missing_input_raises(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "cn", {"only.csv": "nothing useful\n"})
    with pytest.raises(ValueError, match="no readable CSV file"):
        ingest.merge_cn_shard_folder(spark, input_dir)
    with pytest.raises(ValueError, match="no column permno"):
        ingest.ingest_us_downloads(spark, input_dir)
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path), "us_daily")


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    lines = "".join(f"{i},2024-01-02\n" for i in range(1, 2001))
    input_dir = write_input_files(
        tmp_path / "cn", {"large.csv": "stkcd,trddt\n" + lines}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        df = read_csv_folder(spark, input_dir, LAYOUTS["cn_daily"]).rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.where("line_no = bigint(stkcd)").count() == 2000


@pytest.mark.parametrize(
    "absent, reported_cap, expected",
    [
        ((), False, (18, 20, 25)),
        ((), True, (18, 20, 50)),
        (("adjprcwd",), False, (9, 10, 100)),
        (("dsmvosd",), False, (18, 20, 0)),
    ],
)
def test_cn_price_and_share_adjustment(spark, tmp_path, absent, reported_cap, expected):
    record = {
        "stkcd": "01",
        "trddt": "2024-01-02",
        "dretwd": 0,
        "opnprc": 9,
        "clsprc": 10,
        "adjprcwd": 20,
        "dsmvosd": 1000,
    }
    record = {name: str(value) for name, value in record.items() if name not in absent}
    write_input_files(
        tmp_path / "cn_daily",
        {"a.csv": f"{','.join(record)}\n{','.join(record.values())}\n"},
    )
    bars_df = cleaning.clean_cn_daily(
        cleaning.merge_cn_shards(load_table(spark, str(tmp_path), "cn_daily")),
        reported_cap,
    )
    assert collect_column(bars_df, "(open, close, shares)") == [expected]


@pytest.mark.parametrize(
    "table, definition",
    [
        ("us_daily", "us_bars"),
        ("cn_daily", "cn_first_lines"),
        ("predictions", "stored_signals"),
    ],
)
def test_edge_case_tables_round_trip_through_csv(
    spark, odd_data, tmp_path, table, definition
):
    jobs = {
        "us_daily": ingest.ingest_us_downloads,
        "cn_daily": ingest.merge_cn_shard_folder,
    }
    write_folder(
        load_table(spark, odd_data, table).repartition(3), str(tmp_path / table), "csv"
    )
    assert_same_rows(
        jobs.get(table, ingest.ingest_predictions)(spark, str(tmp_path / table)),
        run_sql_definition(definition, odd_data),
    )


def test_prediction_frequency_is_inferred_from_headers(spark, tmp_path):
    files = {
        "monthly.csv": "Date,StockID,MarketCap,CNN5D20P,CNN60D20P\n31/1/2024,007,5,0.4,0.6\n"
    }
    signals_df = ingest.ingest_predictions(
        spark, write_input_files(tmp_path / "predictions", files)
    )
    assert collect_column(signals_df, "(model_id, freq, up_prob)", "up_prob") == [
        ("I5R20", "month", 0.4),
        ("I60R20", "month", 0.6),
    ]


def test_index_percentages_are_converted_to_period_returns(spark, odd_data, tmp_path):
    write_folder(
        load_table(spark, odd_data, "index_daily"), str(tmp_path / "index"), "csv"
    )
    returns_df = ingest.ingest_index_returns(
        spark, str(tmp_path / "index"), cn_market(spark, odd_data).calendar
    )
    assert_same_rows(returns_df, run_sql_definition("index_returns", odd_data))


def test_weeks_span_year_boundary(spark):
    dates_df = create_small_df(
        spark,
        [(day(text),) for text in ("2020-12-30", "2021-01-01", "2021-01-04")],
        "date date",
    )
    assert collect_column(
        calendars.observed_calendar(dates_df).where("freq = 'week'"), "date"
    ) == [day("2021-01-01"), day("2021-01-04")]


def test_anchor_date_must_be_a_trading_day(spark, odd_data):
    with pytest.raises(ValueError, match="not a trading day"):
        profiles.fifth_day_calendar_check(spark, odd_data, day("2023-01-01"))
