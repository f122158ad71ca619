"""Market abstraction used by jobs: cleaned bars, a period calendar, and the panel built from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.frames import (
    aggregate,
    with_columns,
    repartition_for_compute,
    union_all,
)
from tickloom.operators import cleaning, returns
from tickloom.operators.calendars import (
    benchmark_calendar,
    calendar_years,
    mark_period_ends,
    observed_calendar,
)
from tickloom.operators.incremental import with_year
from tickloom.operators.returns import build_panel
from tickloom.plans.parallel import run_concurrently
from tickloom.sources.formats import read_feather
from tickloom.sources.store import Workspace, materialize
from tickloom.sources.tables import load_table

# Maps our column names to those used in panels exported by other research tools.
FEATHER_PANEL_NAMES = {name: name.capitalize() for name in returns.PANEL_COLUMNS} | {
    "stock_id": "StockID",
    "exchange": "EXCHCD",
    "market_cap": "MarketCap",
    "log_ret": "log_ret",
    "cum_log_ret": "cum_log_ret",
    "ewma_var": "EWMA_vol",
}


@dataclass(frozen=True)
class Market:
    name: str
    bars: DataFrame
    calendar: DataFrame
    stored_panel: DataFrame | None = None

    @cached_property
    def panel(self) -> DataFrame:
        return (
            build_panel(self.bars, self.calendar)
            if self.stored_panel is None
            else self.stored_panel
        )

    @cached_property
    def histories(self) -> DataFrame:
        """The panel repartitioned by stock across all cores, so extracting and rendering windows adds no shuffle."""
        if self.stored_panel is None:
            return build_panel(
                repartition_for_compute(self.bars, "stock_id"), self.calendar
            )
        return repartition_for_compute(
            self.stored_panel, "stock_id"
        ).sortWithinPartitions("stock_id", "date")

    @cached_property
    def period_histories(self) -> DataFrame:
        """A variant of :attr:`histories` for windows that end on a period-end date.

        These windows need only bars on all other dates, so forward returns are computed only at period ends.
        For a persisted panel, derived columns are set to null on the other dates to reduce shuffle size.
        """
        if self.stored_panel is None:
            return returns.build_period_panel(
                repartition_for_compute(self.bars, "stock_id"), self.calendar
            )
        derived_cols = [
            name for name in returns.PANEL_COLUMNS if name not in cleaning.BAR_COLUMNS
        ]
        panel = with_columns(
            self.stored_panel,
            **{
                name: f"IF({returns.IS_PERIOD_END}, {name}, NULL)"
                for name in derived_cols
            },
        )
        return replace(self, stored_panel=panel).histories

    @cached_property
    def years(self) -> list[int]:
        return calendar_years(self.calendar)

    def stored_in(self, workspace: Workspace) -> Market:
        """Return this market backed by persisted calendar and panel tables, building any missing or incomplete ones."""
        if self.stored_panel is not None:
            return self
        return _load_or_build_market(
            self.name,
            self.calendar,
            lambda calendar: build_panel(self.bars, calendar),
            workspace,
        )

    def with_stored_bars(self, workspace: Workspace) -> Market:
        """Return this market backed by persisted bars and calendars, so vendor rows are parsed and merged only once.

        Unlike :meth:`stored_in`, this does not persist derived returns; each step computes only the ones it needs.
        """
        bars = workspace.table(f"{self.name}/bars").read_or_build(lambda: self.bars)
        calendar = workspace.table(f"{self.name}/calendar", "freq").read_or_build(
            lambda: self.calendar
        )
        return replace(self, bars=bars, calendar=calendar)

    def return_table(
        self, workspace: Workspace, skip_periods: int = 1, delays: Sequence[int] = ()
    ) -> DataFrame:
        """Read or build period returns, partitioned by ``freq`` and ``year``, reusing the persisted panel if any."""

        def build() -> DataFrame:
            panel_table = workspace.table(f"{self.name}/panel")
            panel = panel_table.read() if panel_table.exists() else self.panel
            return with_year(returns.period_returns(panel, skip_periods, delays))

        table_name = "-".join(
            [f"skip{skip_periods}", *(f"delay{delay}" for delay in delays)]
        )
        return workspace.table(
            f"{self.name}/period_returns/{table_name}", "freq", "year"
        ).read_or_build(build)

    def around(
        self, years: Sequence[int], lookback_rows: int, workspace: Workspace
    ) -> Market:
        """Return this market filtered to a range of years, plus the preceding ``lookback_rows`` rows of each stock.

        A small persisted index of row ranges per stock and year determines which earlier partitions to read.
        A date-based lookback would not work, because a stock may have been halted for years.
        """
        if set(years) >= set(self.years):
            return self
        market = self.stored_in(workspace)
        first_year = min(years, default=0)
        last_year = max(years, default=0)
        index = workspace.table(f"{self.name}/panel_index").read_or_build(
            lambda: aggregate(
                market.panel,
                ["stock_id", "year"],
                first_row="min(row_no)",
                last_row="max(row_no)",
            )
        )
        in_year_range = col("year").between(first_year, last_year)
        start_rows = materialize(
            aggregate(
                index.where(in_year_range),
                ["stock_id"],
                _start=f"min(first_row) - {lookback_rows}",
            )
        )
        lookback_index = (
            index.where(f"year < {first_year}")
            .join(start_rows, "stock_id")
            .where("last_row >= _start")
        )
        in_lookback_years = col("year").isin(
            [row.year for row in lookback_index.select("year").distinct().collect()]
        )
        lookback_df = (
            market.panel.where(in_lookback_years)
            .join(start_rows, "stock_id")
            .where("row_no >= _start")
            .drop("_start")
        )
        panel = market.panel.where(in_year_range).unionByName(lookback_df)
        return Market(
            self.name, panel.selectExpr(*cleaning.BAR_COLUMNS), market.calendar, panel
        )


def _load_or_build_market(
    name: str,
    calendar: DataFrame,
    panel_builder: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> Market:
    stored_calendar = workspace.table(f"{name}/calendar", "freq").read_or_build(
        lambda: calendar
    )
    panel = workspace.table(f"{name}/panel", "year").read_or_build(
        lambda: with_year(panel_builder(stored_calendar))
    )
    return Market(name, panel.selectExpr(*cleaning.BAR_COLUMNS), stored_calendar, panel)


def load_feather_market(
    path: str, name: str, calendar: DataFrame, workspace: Workspace
) -> Market:
    """Load a market from a Feather panel with one row per stock and day, without recomputing its derived columns.

    NaN and infinite values become null, and rows without a stock ID, a date or a valid return are dropped.
    """

    def build(stored_calendar: DataFrame) -> DataFrame:
        column_types = {"stock_id": "string", "date": "date"}
        schema = ", ".join(
            f"{source} {column_types.get(target, 'double')}"
            for target, source in FEATHER_PANEL_NAMES.items()
        )
        df = cleaning.nullify_non_finite(
            read_feather(workspace.spark, path, schema).toDF(*FEATHER_PANEL_NAMES)
        )
        valid_df = df.where("stock_id IS NOT NULL AND date IS NOT NULL AND ret >= -1")
        return returns.with_return_index(mark_period_ends(valid_df, stored_calendar))

    return _load_or_build_market(name, calendar, build, workspace)


def us_market(spark: SparkSession, data_dir: str) -> Market:
    """Load the US market, using the benchmark's dates as period ends."""
    bars = cleaning.clean_us_daily(load_table(spark, data_dir, "us_daily"))
    return Market(
        "US", bars, benchmark_calendar(load_table(spark, data_dir, "us_benchmark"))
    )


def cn_market(spark: SparkSession, data_dir: str) -> Market:
    """Load the Chinese market, deriving period ends from all dates in the vendor data."""
    raw_df = load_table(spark, data_dir, "cn_daily")
    bars = cleaning.clean_cn_daily(cleaning.merge_cn_shards(raw_df))
    return Market("CN", bars, observed_calendar(cleaning.parse_cn_rows(raw_df)))


def for_both_markets(
    spark: SparkSession, data_dir: str, job: Callable[[Market], DataFrame]
) -> DataFrame:
    """Run ``job`` on each market and union the results, with ``market`` as the first column."""
    markets = us_market(spark, data_dir), cn_market(spark, data_dir)
    results = run_concurrently(spark, job, markets)
    return union_all(
        df.selectExpr(f"'{market.name}' AS market", "*")
        for market, df in zip(markets, results)
    )
