"""Labelled chart and sequence datasets for a market, stored per configuration and partitioned by year."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.conventions import get_frequency
from tickloom.functions.frames import with_columns
from tickloom.operators import charts, sequences
from tickloom.operators.incremental import with_year
from tickloom.operators.returns import FORWARD_RETURNS, by_period
from tickloom.operators.samples import target_expressions, with_return_labels
from tickloom.plans.markets import Market
from tickloom.plans.parallel import run_concurrently
from tickloom.sources import archive
from tickloom.sources.store import (
    Workspace,
    split_into_commit_groups,
    materialize,
    scoped_cache,
    scratch_scope,
)
from tickloom.sources.tables import load_table

ARCHIVE_CHART = charts.ChartSpec(5)

# Panel columns copied from the anchor row to each stored sample.
_STORED_VALUE_COLUMNS = ("ret", "market_cap", "ewma_var", *FORWARD_RETURNS)


def _anchor_condition_and_columns(
    freqs: Sequence[str], values: Sequence[str], years: Sequence[int] | None
) -> tuple[str, list[str]]:
    """Return the SQL condition matching period ends for any of ``freqs``, and the passthrough columns."""
    period_end_flags = [f"ends_{get_frequency(name).name}" for name in freqs]
    anchor_condition = f"({' OR '.join(period_end_flags)})"
    if years is not None:
        anchor_condition += (
            f" AND year(date) IN ({', '.join(map(str, years)) or 'NULL'})"
        )
    return anchor_condition, list(
        dict.fromkeys(
            ["date", *period_end_flags, *(f"ret_{name}" for name in freqs), *values]
        )
    )


def _expand_by_frequency(anchors: DataFrame, freqs: Sequence[str]) -> DataFrame:
    return with_year(by_period(anchors, freqs)).drop(
        *(f"ends_{name}" for name in freqs)
    )


def kept(anchors: DataFrame) -> DataFrame:
    """Filter out rejected anchors and drop the ``reason`` column."""
    return anchors.where("reason IS NULL").drop("reason")


def chart_anchors(
    market: Market,
    spec: charts.ChartSpec,
    freqs: Sequence[str],
    values: Sequence[str] = (),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return period-end rows with a chart or rejection ``reason``, ``period_ret`` and the ``values`` panel columns.

    A date that ends several periods is rendered once and then duplicated for each ``freq``.
    """
    anchor_condition, passthrough_cols = _anchor_condition_and_columns(
        freqs, values, years
    )
    return _expand_by_frequency(
        charts.draw_charts(
            market.period_histories, anchor_condition, spec, passthrough_cols
        ),
        freqs,
    )


def sequence_anchors(
    market: Market,
    days: int,
    freqs: Sequence[str],
    values: Sequence[str] = (),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return period-end rows that have a non-null ``period_ret``, with their sequence or rejection ``reason``."""
    anchor_condition, passthrough_cols = _anchor_condition_and_columns(
        freqs, values, years
    )
    anchors = _expand_by_frequency(
        sequences.price_sequences(
            market.period_histories, anchor_condition, days, passthrough_cols
        ),
        freqs,
    )
    return anchors.where("period_ret IS NOT NULL")


def build_chart_dataset(
    market: Market,
    spec: charts.ChartSpec,
    freqs: Sequence[str],
    workspace: Workspace,
    years: Sequence[int] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Save a market's charts with all returns and labels, plus yearly counts of accepted and rejected charts.

    ``years`` defaults to all years. Completed partitions are reused unless ``rebuild`` is set; partitions
    for other years are never modified. A partial build reads only the requested years and their warm-up
    rows from the stored panel. Returns the accepted samples, read back from storage.
    """

    def build_anchors(batch_years: Sequence[int]) -> DataFrame:
        market_subset = market.around(batch_years, spec.rows_needed, workspace)
        return chart_anchors(
            market_subset, spec, freqs, _STORED_VALUE_COLUMNS, batch_years
        )

    folder = _chart_folder(workspace, market, spec, freqs)
    return _store_by_year(
        folder, market.years if years is None else years, build_anchors, rebuild
    )


def build_chart_datasets(
    market: Market,
    specs: Sequence[charts.ChartSpec],
    freqs: Sequence[str],
    workspace: Workspace,
) -> list[DataFrame]:
    """Run :func:`build_chart_dataset` for all years of each spec, sharing one panel scan, shuffle and sort.

    The panel itself is saved only if the years are built in multiple batches.
    """
    spark = workspace.spark
    folders = {spec: _chart_folder(workspace, market, spec, freqs) for spec in specs}

    def save_charts(
        market_subset: Market, years: Sequence[int], spec: charts.ChartSpec
    ) -> None:
        _store_by_year(
            folders[spec],
            years,
            partial(chart_anchors, market_subset, spec, freqs, _STORED_VALUE_COLUMNS),
            False,
        )

    existing_partitions = [
        folder.table("samples").parts() for folder in folders.values()
    ]
    for years in split_into_commit_groups(
        spark,
        (
            year
            for year in market.years
            if any(year not in partitions for partitions in existing_partitions)
        ),
    ):
        with scratch_scope():
            market_subset = market.around(
                years, max(spec.rows_needed for spec in specs), workspace
            )
            scoped_cache(market_subset.period_histories)
            run_concurrently(spark, partial(save_charts, market_subset, years), folders)
    return [build_chart_dataset(market, spec, freqs, workspace) for spec in specs]


def build_sequence_dataset(
    market: Market,
    days: int,
    freqs: Sequence[str],
    workspace: Workspace,
    years: Sequence[int] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Save a dataset of six-channel sequences of ``days`` steps. See :func:`build_chart_dataset` for details."""

    def build_anchors(batch_years: Sequence[int]) -> DataFrame:
        return sequence_anchors(
            market.around(batch_years, 2 * days, workspace),
            days,
            freqs,
            _STORED_VALUE_COLUMNS,
            batch_years,
        )

    folder = _sequence_folder(workspace, market, days, freqs)
    return _store_by_year(
        folder, market.years if years is None else years, build_anchors, rebuild
    )


def build_compressed_charts(
    market: Market, span: int, spec: charts.ChartSpec, workspace: Workspace
) -> DataFrame:
    """Save labelled month-end charts covering ``span`` days, and return them standardized by year.

    Quarter-end charts are returned twice, with ``freq`` set to ``month`` and ``quarter``.
    """

    def render_charts(years: Sequence[int]) -> DataFrame:
        anchor_condition, _ = _anchor_condition_and_columns(["month"], (), years)
        value_cols = ["market_cap", "ewma_var", "ret_month", "ret_quarter", "ret_260d"]
        histories = market.around(years, 2 * span, workspace).period_histories
        label_exprs = {
            f"{name}_label": target_expressions(name)["label"]
            for name in ("ret_month", "ret_quarter")
        }
        return with_columns(
            with_year(
                kept(
                    charts.draw_compressed_charts(
                        histories, anchor_condition, span, spec, value_cols
                    )
                )
            ),
            **label_exprs,
        )

    table = workspace.table(
        f"{market.name}/charts/compressed{span}-{spec.name}/samples", "year"
    )
    monthly_charts = standardized_charts(
        table.build_parts(market.years, render_charts).read(), spec, ["year"]
    )
    return with_columns(
        monthly_charts,
        freq="explode(IF(month(date) % 3 = 0, array('month', 'quarter'), array('month')))",
    )


def _join_frequency_names(freqs: Sequence[str]) -> str:
    return "-".join(get_frequency(name).name for name in freqs)


def _chart_folder(
    workspace: Workspace, market: Market, spec: charts.ChartSpec, freqs: Sequence[str]
) -> Workspace:
    return workspace.folder(
        f"{market.name}/charts/{spec.name}/{_join_frequency_names(freqs)}"
    )


def _sequence_folder(
    workspace: Workspace, market: Market, days: int, freqs: Sequence[str]
) -> Workspace:
    return workspace.folder(
        f"{market.name}/sequences/{days}/{_join_frequency_names(freqs)}"
    )


def _store_by_year(
    folder: Workspace,
    years: Sequence[int],
    build_anchors: Callable[[Sequence[int]], DataFrame],
    rebuild: bool,
) -> DataFrame:
    samples = folder.table("samples", "year", compression="zstd")
    counts = folder.table("counts", "year")
    samples.build_parts(
        years,
        lambda batch_years: with_return_labels(build_anchors(batch_years)),
        rebuild,
    )
    counts.build_parts(
        years,
        lambda batch_years: charts.count_rejections(
            samples.read(batch_years), ["freq"]
        ),
        rebuild,
    )
    return kept(samples.read(years))


def standardized_charts(
    samples: DataFrame, spec: charts.ChartSpec, keys: Sequence[str]
) -> DataFrame:
    """Standardize the pixel values of stored charts using per-group statistics.

    The statistics are materialized first so that Spark knows their size and joins them without shuffling images.
    """
    return charts.standardize_images(
        samples, materialize(charts.pixel_statistics(samples, spec, keys)), keys
    )


def standardized_sequences(
    market: Market,
    days: int,
    freqs: Sequence[str],
    scalings: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Apply each scaling to a market's stored sequences and z-score them using saved yearly channel statistics."""
    scaled_df = sequences.scale(
        build_sequence_dataset(market, days, freqs, workspace), scalings
    )
    keys = ["scaling", "freq", "year"]
    stats_table = _sequence_folder(workspace, market, days, freqs).table(
        "statistics", "scaling"
    )
    stats_table.build_parts(
        scalings,
        lambda batch_scalings: sequences.channel_statistics(
            scaled_df.where(col("scaling").isin(batch_scalings)), keys
        ),
    )
    return sequences.standardize(scaled_df, stats_table.read(scalings), keys)


def load_archive_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of pre-rendered charts as one row per market, stock and date."""
    shards = load_table(spark, data_dir, "chart_archive")
    return archive.archived_charts(
        archive.split_shards(shards, ARCHIVE_CHART.height * ARCHIVE_CHART.width)
    )
