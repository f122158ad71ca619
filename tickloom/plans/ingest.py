"""Jobs that ingest vendor files and maintain cleaned tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import with_columns, union_all
from tickloom.operators import cleaning, returns
from tickloom.operators.charts import ChartSpec
from tickloom.operators.incremental import upsert, with_year
from tickloom.operators.signals import load_signals
from tickloom.plans.markets import cn_market
from tickloom.plans.parallel import run_concurrently
from tickloom.sources import archive
from tickloom.sources.formats import FORMATS
from tickloom.sources.store import Workspace, materialize, scratch_scope
from tickloom.sources.tables import LAYOUTS, load_table
from tickloom.sources.vendor_csv import read_csv_folder


@scratch_scope()
def ingest_us_downloads(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of plain or gzipped US vendor CSV files and save one cleaned bar per stock and day."""
    raw_df = read_csv_folder(spark, folder, LAYOUTS["us_daily"]).rows
    return Workspace(spark, out_dir).save("US/bars", cleaning.clean_us_daily(raw_df))


@scratch_scope()
def merge_cn_shard_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Merge Chinese CSV shards into a CSV table deduplicated by stock and date, and report unreadable files."""
    workspace = Workspace(spark, out_dir)
    shards = read_csv_folder(spark, folder, LAYOUTS["cn_daily"], skip_unreadable=True)
    workspace.table("CN/skipped_shards", file_format="csv").write(shards.skipped)
    return workspace.save(
        "CN/merged", cleaning.merge_cn_shards(shards.rows), file_format="csv"
    )


def cn_daily_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save cleaned, split-adjusted Chinese bars from the merged CSV, merging the shards first if needed."""
    workspace = Workspace(spark, out_dir)
    merged_df = workspace.table("CN/merged", file_format="csv").read_or_build(
        lambda: cleaning.merge_cn_shards(load_table(spark, data_dir, "cn_daily"))
    )
    return workspace.save("CN/bars", cleaning.clean_cn_daily(merged_df))


def cn_period_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the Chinese market's calendar of week, month and quarter end dates."""
    return Workspace(spark, out_dir).save(
        "CN/calendar", cn_market(spark, data_dir).calendar, "freq"
    )


def ingest_index_returns(
    spark: SparkSession, folder: str, calendar: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Convert CSVs of daily index percentage returns to period benchmark returns, saved as CSV per frequency."""
    daily_returns = cleaning.clean_index_daily(
        read_csv_folder(spark, folder, LAYOUTS["index_daily"]).rows
    )
    period_returns = returns.index_period_returns(daily_returns, calendar)
    return Workspace(spark, out_dir).save(
        "index_returns", period_returns, "freq", file_format="csv"
    )


@scratch_scope()
def ingest_predictions(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot wide prediction CSV files and save them as a signal table partitioned by model and year."""
    signals = load_signals(read_csv_folder(spark, folder, LAYOUTS["predictions"]).rows)
    partition_cols = ("model_id", "year")
    rebalanced_df = with_year(signals).hint("rebalance", *partition_cols)
    return (
        Workspace(spark, out_dir)
        .save("signals", rebalanced_df, *partition_cols)
        .drop("year")
    )


@scratch_scope()
def ingest_image_files(
    spark: SparkSession, folder: str, out_dir: str | None = None, days: int = 5
) -> DataFrame:
    """Ingest charts from a folder of headerless image files and Feather label files, and report invalid shards."""
    spec = ChartSpec(days)
    workspace = Workspace(spark, out_dir)
    shards = archive.read_image_files(
        spark, folder, spec.height * spec.width, archive.LABEL_FILE_SCHEMA
    )
    workspace.table("archive/unsound_files", file_format="csv").write(shards.unsound)
    return workspace.save(
        "archive/samples", archive.archived_charts(shards.rows), "market", "year"
    )


def apply_corrections(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    out_dir: str | None = None,
    partition_unit: str = "month",
) -> DataFrame:
    """Upsert batches of raw vendor rows into the cleaned US table, keeping the latest valid row per stock and day."""
    table = Workspace(spark, out_dir).table("US/corrected_bars", "period")
    for batch_df in batches:
        with scratch_scope():
            updates_df = materialize(
                with_columns(
                    cleaning.parse_valid_us_rows(batch_df), first_line_no="line_no"
                )
            )
            upsert(
                table,
                updates_df,
                cleaning.BAR_KEY,
                cleaning.latest_corrections,
                partition_unit,
            )
        table.drop_own_superseded()
    return table.read().drop("period")


@scratch_scope()
def table_store_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the Chinese bars in every file format, read each back and return the union of the results."""
    workspace = Workspace(spark, out_dir)
    bars = materialize(cn_market(spark, data_dir).bars)

    def save_and_load(file_format: str) -> DataFrame:
        return workspace.save("CN/bars", bars, file_format=file_format).selectExpr(
            f"'{file_format}' AS file_format", "*"
        )

    return union_all(run_concurrently(spark, save_and_load, FORMATS))
