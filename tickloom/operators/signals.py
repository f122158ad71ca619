"""Build signal tables (one score per model, stock and date) and join them to returns for evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.conventions import LOOK_BACKS, frequency_attribute_sql
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    explode_structs_sql,
    struct_sql,
    require_columns,
)
from tickloom.functions.numeric import sigmoid
from tickloom.functions.parsing import parse_day_first_date
from tickloom.operators.cleaning import nullify_non_finite
from tickloom.operators.dedupe import keep_first
from tickloom.operators.ranking import top_rows

SIGNAL_KEY = ("freq", "stock_id", "date")


def parse_predictions(raw: DataFrame) -> DataFrame:
    """Parse wide-format predictions, requiring a stock ID, known frequency and valid date. Duplicates are kept."""
    valid_rows = nullify_non_finite(raw).where(
        f"stock_id IS NOT NULL AND {frequency_attribute_sql('horizon')} IS NOT NULL"
    )
    return (
        with_columns_evaluated_once(valid_rows, date=parse_day_first_date("date_text"))
        .where("date IS NOT NULL")
        .drop("date_text")
    )


def first_predictions(parsed: DataFrame) -> DataFrame:
    return keep_first(parsed, SIGNAL_KEY, ["line_no"])


def unpivot_predictions(wide_predictions: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null model prediction. Model IDs combine look-back and horizon, e.g. I20R5."""
    explode_expr = explode_structs_sql(
        struct_sql(look_back=str(days), up_prob=f"cnn{days}d") for days in LOOK_BACKS
    )
    unpivoted = wide_predictions.selectExpr("*", explode_expr).where(
        "up_prob IS NOT NULL"
    )
    model_id = (
        f"concat('I', look_back, 'R', {frequency_attribute_sql('horizon')}) AS model_id"
    )
    return unpivoted.selectExpr(
        model_id, *SIGNAL_KEY, "up_prob", "market_cap", "transaction_fee"
    )


def load_signals(raw: DataFrame) -> DataFrame:
    """Build the long-format signal table from wide-format predictions, deduplicating to the first row per key."""
    return unpivot_predictions(first_predictions(parse_predictions(raw)))


def join_returns(
    signals: DataFrame,
    returns: DataFrame,
    extra_columns: Sequence[str] = (),
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Join signals to period returns, adding ``next_ret``, ``market_cap`` and ``extra_columns``.

    Dates must match exactly. Signals without a return or a market cap are dropped, as are those outside
    the optional inclusive range of ``years``.
    """
    require_columns(signals, SIGNAL_KEY, "the signal table")
    require_columns(returns, extra_columns, "the return table")
    if years is not None:
        signals = signals.where(
            f"date BETWEEN DATE'{years[0]:04d}-01-01' AND DATE'{years[1]:04d}-12-31'"
        )
    valid_returns = returns.where("next_ret IS NOT NULL AND market_cap IS NOT NULL")
    return signals.drop("next_ret", "market_cap", *extra_columns).join(
        valid_returns.selectExpr(*SIGNAL_KEY, "next_ret", "market_cap", *extra_columns),
        list(SIGNAL_KEY),
    )


def filter_largest_stocks(
    signals: DataFrame, keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """For each ``top_n`` in ``sizes``, keep the top signals by absolute market cap per group and date."""
    valid_signals = signals.where("market_cap IS NOT NULL")
    ranked = top_rows(
        valid_signals,
        [*keys, "date"],
        "abs(market_cap) DESC, stock_id",
        max(sizes),
        "size_rank",
    )
    return expand_by_top_n(ranked, sizes).drop("size_rank")


def expand_by_top_n(ranked: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``top_n`` in ``sizes`` where ``size_rank <= top_n``."""
    return with_columns(
        ranked, top_n=f"explode(array({', '.join(map(str, sizes))}))"
    ).where("size_rank <= top_n")


def clean_logged_outputs(outputs: DataFrame) -> DataFrame:
    """Keep network outputs with two finite logits, deduplicate, and add ``margin`` (up minus down) and ``label``."""
    valid_outputs = nullify_non_finite(outputs).where(
        "logit_up IS NOT NULL AND logit_down IS NOT NULL"
    )
    deduplicated = keep_first(
        valid_outputs,
        ["model_id", "member_no", "epoch_no", "stock_id", "ending_date"],
        ["line_no"],
    )
    return with_columns(
        deduplicated, margin="logit_up - logit_down", label="int((ret_val > 0) IS TRUE)"
    )


def average_members(outputs: DataFrame) -> DataFrame:
    """Average the available ensemble members' probabilities into one signal per model, stock and date."""
    return aggregate(
        outputs,
        ["model_id", "stock_id", "ending_date AS date"],
        members="count(*)",
        up_prob=f"avg({sigmoid('margin')})",
        ret_val="coalesce(min_by(ret_val, line_no), 0)",
        market_cap="coalesce(min_by(market_cap, line_no), 0)",
    )
