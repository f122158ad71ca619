"""Forecast evaluation metrics: confusion counts, losses and correlations with realized returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.conventions import FIRST_TEST_YEAR, WEIGHTINGS
from tickloom.functions.frames import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    explode_structs_sql,
    over,
    select_columns,
    struct_sql,
)
from tickloom.functions.numeric import correlation, fraction_where, softplus
from tickloom.operators.ranking import CrossSections, mean_rank_sql

PREDICTED_UP = "(up_prob > 0.5)"
ACTUAL_UP = "(next_ret > 0)"
CORRECT = f"({PREDICTED_UP} = {ACTUAL_UP})"

# Rates derived from the ``confusion_counts`` columns. Counts are multiplied as doubles to avoid overflow.
CONFUSION_RATES = {
    "accuracy": "(tp + tn) / samples",
    "diff": "(tp + fp - tn - fn) / samples",
    "mcc": "try_divide(1D * tp * tn - 1D * fp * fn, sqrt(1D * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))",
}

LOSSES = ("cross_entropy", "kl_divergence", "hinge", "squared_error")


def confusion_counts(
    predicted: str = PREDICTED_UP, actual: str = ACTUAL_UP
) -> dict[str, str]:
    """Return aggregate expressions for the sample count and confusion matrix, with up as the positive class."""
    return {
        "samples": "count(*)",
        "tp": f"count_if({predicted} AND {actual})",
        "tn": f"count_if(NOT {predicted} AND NOT {actual})",
        "fp": f"count_if({predicted} AND NOT {actual})",
        "fn": f"count_if(NOT {predicted} AND {actual})",
    }


def sample_loss_sql(
    loss: str, output: str, target: str, hinge_margin: float = 1.0
) -> str:
    """Return SQL for the per-sample loss. A classifier's ``output`` is its up logit minus its down logit.

    KL divergence and hinge loss are averaged over both classes, which halves them.
    """
    signed_margin = f"IF({target} > 0, {output}, -{output})"
    formulas = {
        "cross_entropy": softplus(f"-{signed_margin}"),
        "kl_divergence": f"{softplus(f'-{signed_margin}')} / 2",
        "hinge": f"greatest({hinge_margin!r}D - {signed_margin}, 0D) / 2",
        "squared_error": f"pow({output} - {target}, 2)",
    }
    return f"({formulas[loss]})"


def rank_correlations(
    cross_sections: CrossSections, x: str, y: str, **aggregations: str
) -> DataFrame:
    """Compute ``spearman``, ``pearson`` and any extra ``aggregations`` per group. Expects non-null ``x`` and ``y``."""
    return aggregate(
        cross_sections.ranked(x, y),
        cross_sections.keys,
        **aggregations,
        spearman=correlation(mean_rank_sql(x), mean_rank_sql(y)),
        pearson=correlation(x, y),
    )


def information_coefficients(
    signals: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Correlate ``up_prob`` with ``next_ret`` per strategy and date, rounding returns so that equal values tie."""
    pairs_df = select_columns(
        signals,
        *keys,
        "date",
        "stock_id",
        "up_prob",
        "next_ret",
        outcome="round(next_ret, 10)",
    )
    return rank_correlations(
        CrossSections.measure(pairs_df, [*keys, "date"]),
        "up_prob",
        "outcome",
        **aggregations,
    )


def forecast_metrics(
    signals: DataFrame, keys: Sequence[str], clip: float | None = None
) -> DataFrame:
    """Compute confusion counts and rates, cross-entropy, and mean daily correlations with ``next_ret``.

    The loss is null if any true class has zero predicted probability, unless probabilities are clipped.
    """
    true_class_prob = f"IF({ACTUAL_UP}, up_prob, 1 - up_prob)"
    if clip is not None:
        true_class_prob = (
            f"least(greatest({true_class_prob}, {clip!r}D), {1 - clip!r}D)"
        )
    count_exprs = confusion_counts()
    daily_df = information_coefficients(
        signals,
        keys,
        **count_exprs,
        surprise=f"sum(-ln({true_class_prob}))",
        least=f"min({true_class_prob})",
    )
    totals_df = aggregate(
        daily_df,
        keys,
        **{name: f"sum({name})" for name in count_exprs},
        loss="IF(min(least) > 0, sum(surprise) / sum(samples), NULL)",
        spearman="avg(spearman)",
        pearson="avg(pearson)",
    )
    return select_columns(
        totals_df,
        *keys,
        *count_exprs,
        **CONFUSION_RATES,
        loss="loss",
        spearman="spearman",
        pearson="pearson",
    )


def roc_areas(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of ``up_prob`` against the binary ``label`` per group; ties count as half."""
    scores_df = signals.select(*keys, "stock_id", "date", "up_prob", "label")
    ranked_df = CrossSections.measure(scores_df, keys).ranked("up_prob")
    positives = "sum(double(label))"
    u_statistic = (
        f"sum(label * {mean_rank_sql('up_prob')}) - {positives} * ({positives} + 1) / 2"
    )
    return aggregate(
        ranked_df,
        keys,
        roc_area=f"try_divide({u_statistic}, {positives} * (count(*) - {positives}))",
    )


def extreme_bucket_correlations(
    holdings: DataFrame, keys: Sequence[str], buckets: int = 10
) -> DataFrame:
    """Compute the mean daily correlation of the signal with weighted returns in the top and bottom buckets."""
    contributions_sql = explode_structs_sql(
        struct_sql(
            weighting=f"'{name}'",
            contribution=f"{name}_weight * round(next_ret, 10) + 0D",
        )
        for name in WEIGHTINGS
    )
    traded_df = holdings.where(f"bucket IN (0, {buckets - 1})").selectExpr(
        *keys, "date", "stock_id", "up_prob", contributions_sql
    )
    daily_df = rank_correlations(
        CrossSections.measure(traded_df, [*keys, "weighting", "date"]),
        "up_prob",
        "contribution",
    )
    return aggregate(
        daily_df,
        [*keys, "weighting"],
        dates="count(spearman)",
        spearman="avg(spearman)",
        pearson="avg(pearson)",
    )


def mean_rank_correlations(
    df: DataFrame, signal_cols: Sequence[str], characteristic_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean daily Spearman correlation of each signal with each characteristic, dropping nulls pairwise."""
    wide_df = df.selectExpr("date", "stock_id", *signal_cols, *characteristic_cols)
    cross_sections = CrossSections.measure(wide_df, ["date"], len(characteristic_cols))
    by_signal_df = cross_sections.rows.selectExpr(
        "date",
        "stock_id",
        *characteristic_cols,
        f"posexplode(array({', '.join(signal_cols)})) AS (signal, x)",
    )
    pairs = cross_sections.subdivide(by_signal_df, ["signal"], len(signal_cols)).unfold(
        characteristic_cols, "characteristic", "y"
    )
    pair_keys = ["signal", "characteristic"]
    daily_df = rank_correlations(
        pairs.where("x IS NOT NULL AND y IS NOT NULL"), "x", "y"
    )
    # Emit a row for every pair, even if its columns are never both non-null.
    all_pairs_df = select_columns(
        df.sparkSession.range(
            len(signal_cols) * len(characteristic_cols), numPartitions=1
        ),
        signal=f"int(id div {len(characteristic_cols)})",
        characteristic=f"int(id % {len(characteristic_cols)})",
    )
    means_df = aggregate(
        daily_df.unionByName(all_pairs_df, allowMissingColumns=True),
        pair_keys,
        dates="count(spearman)",
        mean_corr="avg(spearman)",
    )
    name_literals = {
        column: ", ".join(map(repr, names))
        for column, names in zip(pair_keys, (signal_cols, characteristic_cols))
    }
    return with_columns(
        means_df,
        **{
            column: f"array({literals})[{column}]"
            for column, literals in name_literals.items()
        },
    )


def accuracy_by_bucket(holdings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the accuracy and mean realized return of each bucket, pooling all its holdings."""
    return aggregate(
        holdings,
        [*keys, "bucket"],
        samples="count(*)",
        mean_up_prob="avg(up_prob)",
        mean_ret="avg(next_ret)",
        true_up=fraction_where(ACTUAL_UP),
        accuracy=fraction_where(CORRECT),
    )


def monthly_accuracy(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and accuracy per calendar ``month``, identified by its first day."""
    count_exprs = confusion_counts()
    monthly_df = aggregate(
        signals,
        [*keys, "trunc(date, 'month') AS month"],
        **count_exprs,
        mean_up_prob="avg(up_prob)",
    )
    return select_columns(
        monthly_df,
        *keys,
        "month",
        *count_exprs,
        accuracy=CONFUSION_RATES["accuracy"],
        mean_up_prob="mean_up_prob",
    )


def _with_mean_rows(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    id_col: str,
    group_label_sql: str,
) -> DataFrame:
    """Label each row with its ``id_col`` in ``label_col``, and add an unweighted mean row per group label."""
    aggregations = {
        name: f"avg({name})" for name in df.columns if name not in (*keys, id_col)
    }
    return aggregate(
        with_columns(
            df, **{label_col: f"explode(array(string({id_col}), {group_label_sql}))"}
        ),
        [*keys, label_col],
        **aggregations,
    )


def yearly_report(
    signals: DataFrame,
    keys: Sequence[str],
    first_test_year: int | str = FIRST_TEST_YEAR,
) -> DataFrame:
    """Report actual and predicted up rates and accuracy per year, with in-sample and out-of-sample means.

    ``first_test_year`` is either a year or the name of a key column that holds it.
    """
    yearly_df = aggregate(
        signals,
        [*keys, "year(date) AS year"],
        samples="count(*)",
        true_up=fraction_where(ACTUAL_UP),
        pred_up=fraction_where(PREDICTED_UP),
        mean_up_prob="avg(up_prob)",
        accuracy=fraction_where(CORRECT),
        accuracy_up=fraction_where(f"IF({PREDICTED_UP}, {CORRECT}, NULL)"),
        accuracy_down=fraction_where(f"IF({PREDICTED_UP}, NULL, {CORRECT})"),
    )
    return _with_mean_rows(
        yearly_df,
        keys,
        "period",
        "year",
        f"IF(year < {first_test_year}, 'IS mean', 'OOS mean')",
    )


_EPOCH_KEYS = ["model_id", "member_no", "epoch_no"]


def loss_curves(outputs: DataFrame) -> DataFrame:
    """Compute classification losses per ensemble member and epoch, plus the loss for all-up and all-down labels."""
    return aggregate(
        outputs,
        _EPOCH_KEYS,
        samples="count(*)",
        **{
            name: f"avg({sample_loss_sql(name, 'margin', 'label')})"
            for name in ("cross_entropy", "kl_divergence", "hinge")
        },
        loss_all_up=f"avg({sample_loss_sql('cross_entropy', 'margin', '1')})",
        loss_all_down=f"avg({sample_loss_sql('cross_entropy', 'margin', '0')})",
    )


def best_epochs(outputs: DataFrame, patience: int = 2) -> DataFrame:
    """Return each ensemble member's metrics at the epoch that early stopping would have selected."""
    epoch_metrics_df = aggregate(
        outputs,
        _EPOCH_KEYS,
        **confusion_counts("(margin > 0)", "(label = 1)"),
        up_share="avg(label)",
        loss=f"avg({sample_loss_sql('cross_entropy', 'margin', 'label')})",
    )
    # Round losses before comparing them so that floating-point summation order cannot break a tie.
    metrics_struct = struct_sql(
        "round(loss, 13) AS score",
        "epoch_no AS best_epoch",
        "samples",
        "up_share",
        "loss",
        **CONFUSION_RATES,
    )
    running_best_df = with_columns(
        epoch_metrics_df,
        best=f"min({metrics_struct}) {over(_EPOCH_KEYS[:2], 'epoch_no', CUMULATIVE_FRAME)}",
    )
    best_at_stop = (
        f"min_by(best, IF(epoch_no - best.best_epoch >= {patience}, epoch_no, NULL))"
    )
    members_df = aggregate(
        running_best_df,
        _EPOCH_KEYS[:2],
        best=f"coalesce({best_at_stop}, max_by(best, epoch_no))",
    )
    return members_df.selectExpr(*_EPOCH_KEYS[:2], "best.*").drop("score")


def member_summary(members_df: DataFrame) -> DataFrame:
    """Return per-member metrics with an additional ``Mean`` row for each model."""
    return _with_mean_rows(members_df, ["model_id"], "member", "member_no", "'Mean'")
