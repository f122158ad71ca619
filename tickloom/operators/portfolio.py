"""Quantile portfolios of a signal: holdings, returns, turnover and annualized performance.

Multiple strategies, identified by key columns, can be backtested in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tickloom.conventions import WEIGHTINGS, frequency_attribute_sql
from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    drop_null_rows,
    with_columns,
    explode_structs_sql,
    over,
    select_columns,
    struct_sql,
    require_columns,
)
from tickloom.functions.numeric import MIN_DEVIATION
from tickloom.operators.cleaning import nullify_non_finite
from tickloom.operators.ranking import CrossSections
from tickloom.sources.store import materialize

LONG_SHORT = "H-L"

# SQL for a stock's weight, computed from the bucket totals in ``book``.
_WEIGHTS = {
    "ew": "1 / book.stocks",
    "vw": "coalesce(try_divide(market_cap, book.cap), 0)",
}

# Weights are undefined when the long-short portfolio's value is within this tolerance of 0.
_MIN_BOOK_VALUE = 1e-12


def assign_buckets(
    signals: DataFrame, keys: Sequence[str], buckets: int = 10
) -> DataFrame:
    """Assign each row a zero-based ``bucket`` using the interpolated quantiles of ``up_prob`` on its date.

    Tied signals share a bucket, so buckets can be uneven or empty. ``undecided`` flags a value that spans
    the 10th to the 90th percentile; dates with such a value are not traded.
    """
    if buckets < 2:
        raise ValueError("a long-short portfolio needs at least two buckets")
    require_columns(signals, [*keys, "date", "up_prob"], "the signal table")
    ranked_df = CrossSections.measure(
        drop_null_rows(signals, ["up_prob"]), ["date", *keys]
    ).ranked("up_prob")
    rank = "up_prob_rank.below"
    ties = "up_prob_rank.ties"
    max_rank = "(up_prob_rank.size - 1)"
    bucketed_df = with_columns(
        ranked_df,
        bucket=f"IF({rank} = 0, 0, int(({buckets} * {rank} - 1) div {max_rank}))",
        undecided=f"10 * {rank} <= {max_rank} AND 10 * ({rank} + {ties} - 1) >= 9 * {max_rank}",
    )
    return materialize(bucketed_df.drop("up_prob_rank"))


def annualize(
    df: DataFrame, keys: Sequence[str], ret_col: str = "ret", **aggregations: str
) -> DataFrame:
    """Compute annualized return, volatility and Sharpe ratio from period returns; ``keys`` must include ``freq``."""
    periods_per_year = frequency_attribute_sql("periods_per_year")
    moments_df = aggregate(
        df,
        keys,
        periods=f"count({ret_col})",
        ann_ret=f"avg({ret_col}) * {periods_per_year}",
        ann_std=f"stddev_samp({ret_col}) * sqrt({periods_per_year})",
        **aggregations,
    )
    sharpe = f"IF(ann_std >= {MIN_DEVIATION}, ann_ret / ann_std, NULL) AS sharpe"
    return moments_df.selectExpr(
        *keys, "periods", "ann_ret", "ann_std", sharpe, *aggregations
    )


def summarize(periods_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Annualize the output of :meth:`Portfolios.periods` and report monthly turnover."""
    turnover = f"avg(turnover) * double({frequency_attribute_sql('periods_per_month')})"
    return annualize(
        periods_df, [*keys, "weighting", "bucket"], monthly_turnover=turnover
    )


class Portfolios:
    """Quantile portfolios built from bucketed rows with ``stock_id``, ``date``, ``next_ret`` and ``market_cap``.

    Stock rows are aggregated once into a small ledger with one row per strategy and date, which is used for
    all comparisons across dates. If a ``fee`` column is given, it is charged twice to the top and bottom buckets.
    """

    def __init__(
        self,
        bucketed_df: DataFrame,
        keys: Sequence[str],
        buckets: int = 10,
        fee: str | None = None,
    ):
        self.rows = bucketed_df
        self.keys = list(keys)
        self.top = buckets - 1
        self.fee = fee

    @classmethod
    def form(
        cls,
        signals: DataFrame,
        keys: Sequence[str],
        buckets: int = 10,
        fee: str | None = None,
    ) -> Portfolios:
        """Build portfolios by bucketing signals, dropping rows without a finite signal, return, market cap or fee."""
        required_cols = [
            "stock_id",
            "date",
            "up_prob",
            "next_ret",
            "market_cap",
            *([fee] if fee else []),
        ]
        require_columns(signals, [*keys, *required_cols], "the signal table")
        tradable_df = drop_null_rows(
            nullify_non_finite(signals.selectExpr(*keys, *required_cols)), required_cols
        )
        return cls(assign_buckets(tradable_df, keys, buckets), keys, buckets, fee)

    @cached_property
    def _ledger(self) -> DataFrame:
        """One row per strategy and date. ``books`` maps each bucket to its totals and is null on skipped dates."""
        side = f"CASE bucket WHEN {self.top} THEN 1 WHEN 0 THEN -1 ELSE 0 END"
        return_exprs = {
            "gross": "next_ret",
            "net": f"(next_ret - 2 * {side} * {self.fee})" if self.fee else "next_ret",
        }
        aggregations = {"stocks": "count(*)", "cap": "sum(market_cap)"}
        for name, ret in return_exprs.items():
            aggregations[f"ew_{name}"] = f"avg({ret})"
            aggregations[f"vw_{name}"] = (
                f"coalesce(try_divide(sum(market_cap * {ret}), sum(market_cap)), 0)"
            )
        bucket_totals_df = aggregate(
            self.rows,
            [*self.keys, "date", "bucket"],
            undecided="bool_or(undecided)",
            **aggregations,
        )
        bucket_map_sql = (
            f"map_from_entries(collect_list((bucket, {struct_sql(*aggregations)})))"
        )
        return materialize(
            aggregate(
                bucket_totals_df,
                [*self.keys, "date"],
                books=f"IF(bool_or(undecided), NULL, {bucket_map_sql})",
            )
        )

    def _weighted(self, df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        bucket_totals_df = ledger_df.selectExpr(
            "*", "explode(books) AS (bucket, book)"
        ).drop("books")
        joined_df = df.join(bucket_totals_df, [*self.keys, "date", "bucket"])
        return with_columns(
            joined_df, **{f"{name}_weight": weight for name, weight in _WEIGHTS.items()}
        ).drop("book", "undecided")

    def _spread(self, field: str, operator: str = "-") -> str:
        return f"(coalesce(books[{self.top}].{field}, 0) {operator} coalesce(books[0].{field}, 0))"

    def holdings(self) -> DataFrame:
        """Return the rows on traded dates with their within-bucket ``ew_weight`` and ``vw_weight``."""
        return self._weighted(self.rows, self._ledger)

    def returns(self) -> DataFrame:
        """Compute per-bucket and long-short (top minus bottom) returns, using 0 for empty buckets and skipped dates."""
        series_df = with_columns(
            self._ledger, number=f"explode(sequence(0, {self.top + 1}))"
        )

        def bucket_field_sql(field: str, operator: str = "-") -> str:
            return f"IF(number > {self.top}, {self._spread(field, operator)}, coalesce(books[number].{field}, 0))"

        series_df = select_columns(
            series_df,
            *self.keys,
            "date",
            explode_structs_sql(
                struct_sql(weighting=f"'{name}'", ret=bucket_field_sql(f"{name}_net"))
                for name in WEIGHTINGS
            ),
            bucket=f"IF(number > {self.top}, '{LONG_SHORT}', string(number))",
            stocks=bucket_field_sql("stocks", "+"),
        )
        return series_df.selectExpr(
            *self.keys, "date", "weighting", "bucket", "stocks", "ret"
        )

    def turnover(self) -> DataFrame:
        """Compute the fraction of the long-short portfolio traded on each date after a strategy's first.

        Each position produces an opening entry on its own date and a return-adjusted closing entry of opposite
        sign on the next traded date. Summing per stock then gives the trades without a self-join on holdings.
        """
        value_exprs = {
            f"{name}_value": f"IF(books IS NULL, NULL, 1 + {self._spread(f'{name}_gross')})"
            for name in WEIGHTINGS
        }
        ledger_df = with_columns(self._ledger, **value_exprs)
        traded_df = with_columns(
            ledger_df.where("books IS NOT NULL"),
            next_date=f"lead(date) {over(self.keys, 'date')}",
        )
        positions_df = self._weighted(
            self.rows.where(f"bucket IN (0, {self.top})"), traded_df
        )
        opening_exprs = {
            name: f"IF(bucket = 0, -1, 1) * {name}_weight" for name in WEIGHTINGS
        }
        closing_exprs = {
            name: f"-try_divide({opening_exprs[name]} * (1 + next_ret), {name}_value)"
            for name in WEIGHTINGS
        }
        entries_df = positions_df.selectExpr(
            *self.keys,
            "stock_id",
            explode_structs_sql(
                [
                    struct_sql(date="date", **opening_exprs),
                    struct_sql(date="next_date", **closing_exprs),
                ]
            ),
        )
        trades_df = aggregate(
            entries_df.where("date IS NOT NULL"),
            [*self.keys, "date", "stock_id"],
            **{name: f"sum({name})" for name in WEIGHTINGS},
        )
        volume_df = aggregate(
            trades_df,
            [*self.keys, "date"],
            **{name: f"sum(abs({name})) / 2" for name in WEIGHTINGS},
        )

        preceding_window = over(self.keys, "date", PRECEDING_FRAME)
        lagged_df = with_columns(
            ledger_df,
            _earlier=f"count(*) {preceding_window}",
            **{name: f"last({name}, true) {preceding_window}" for name in value_exprs},
        )
        turnover_sql = explode_structs_sql(
            struct_sql(
                weighting=f"'{name}'",
                turnover=f"CASE WHEN books IS NULL OR {name}_value IS NULL THEN 0D"
                f" WHEN abs({name}_value) > {_MIN_BOOK_VALUE} THEN {name} END",
            )
            for name in WEIGHTINGS
        )
        rebalanced_df = lagged_df.where("_earlier > 0").join(
            volume_df, [*self.keys, "date"], "left"
        )
        return rebalanced_df.selectExpr(*self.keys, "date", turnover_sql).selectExpr(
            *self.keys, "weighting", "date", "turnover"
        )

    def traded_dates(self) -> DataFrame:
        """Return the dates on which each strategy trades."""
        return self._ledger.where("books IS NOT NULL").select(*self.keys, "date")

    def latest_trades(self) -> DataFrame:
        """Return each stock's target long-short position on the last traded ``date`` and the required ``trade``.

        ``held`` is the previous traded date's position, adjusted for its return, as a fraction of portfolio value.
        """
        latest_first_window = over(self.keys, "date DESC")
        last_two_dates_df = with_columns(
            self._ledger.where("books IS NOT NULL"),
            age=f"row_number() {latest_first_window}",
        ).where("age <= 2")
        value_exprs = {
            f"{name}_value": f"1 + sum(IF(age = 2, {self._spread(f'{name}_gross')}, 0)) {over(self.keys)}"
            for name in WEIGHTINGS
        }
        ledger_df = with_columns(
            last_two_dates_df, latest=f"max(date) {over(self.keys)}", **value_exprs
        )
        positions_sql = explode_structs_sql(
            struct_sql(
                weighting=f"'{name}'",
                position=f"IF(bucket = 0, -1, 1) * {name}_weight",
                value=f"{name}_value",
            )
            for name in WEIGHTINGS
        )
        positions_df = aggregate(
            self._weighted(
                self.rows.where(f"bucket IN (0, {self.top})"), ledger_df
            ).selectExpr("*", positions_sql),
            [*self.keys, "weighting", "stock_id"],
            date="max(latest)",
            target="sum(IF(age = 1, position, 0))",
            held=f"IF(abs(max(value)) > {_MIN_BOOK_VALUE},"
            " sum(IF(age = 2, position * (1 + next_ret), 0)) / max(value), NULL)",
        )
        return with_columns(positions_df, trade="target - held")

    def periods(self) -> DataFrame:
        """Return :meth:`returns` with ``turnover`` joined onto the long-short rows."""
        turnover_df = with_columns(self.turnover(), bucket=f"'{LONG_SHORT}'")
        return self.returns().join(
            turnover_df, [*self.keys, "date", "weighting", "bucket"], "left"
        )


def returns_by_date(
    returns_df: DataFrame, keys: Sequence[str], buckets: int = 10
) -> DataFrame:
    """Pivot each date's bucket returns into the columns ``bucket_0`` ... and ``long_short``."""
    bucket_labels = {f"bucket_{number}": str(number) for number in range(buckets)} | {
        "long_short": LONG_SHORT
    }
    pivot_exprs = {
        column: f"max(IF(bucket = '{bucket}', ret, NULL))"
        for column, bucket in bucket_labels.items()
    }
    return aggregate(returns_df, [*keys, "weighting", "date"], **pivot_exprs)
