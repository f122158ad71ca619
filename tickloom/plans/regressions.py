"""Jobs that relate signals to known characteristics, raw prices and forward returns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import (
    FIRST_TEST_YEAR,
    FREQUENCIES,
    frequency_attribute_sql,
    out_of_sample,
)
from tickloom.functions.frames import drop_null_rows, with_columns, create_small_df
from tickloom.functions.numeric import (
    format_with_stars,
    stars_by_pvalue,
    stars_by_tstat,
)
from tickloom.operators import sequences
from tickloom.operators.cleaning import clean_characteristics
from tickloom.operators.evaluation import mean_rank_correlations
from tickloom.operators.ranking import CrossSections, rank_normalize
from tickloom.operators.regression import (
    Fit,
    Regression,
    fit_regressions,
    forecast_r2,
    stock_baselines,
)
from tickloom.operators.signals import SIGNAL_KEY
from tickloom.plans.backtests import stored_signals
from tickloom.plans.markets import us_market
from tickloom.plans.parallel import run_concurrently
from tickloom.plans.sequences import LAG_DAYS, lag_features
from tickloom.sources.store import Workspace, materialize
from tickloom.sources.tables import (
    CHARACTERISTICS,
    FUTURE_RETURN_COLUMNS,
    SIGNAL_COLUMNS,
    load_table,
)

# A per-stock baseline requires three years of samples, assuming 240 trading days per year.
BASELINE_DAYS = 3 * 240
_BASELINE_MONTHS = str(BASELINE_DAYS // FREQUENCIES["month"].horizon)

Labels = tuple[str, ...]


def _load_research_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_characteristics(load_table(spark, data_dir, "stock_chars"))


def _signal_columns_for_horizon(horizon: int) -> list[str]:
    return [name for name in SIGNAL_COLUMNS if name.endswith(f"_r{horizon}")]


def _is_positive_sql(return_col: str) -> str:
    return f"(({return_col} > 0) IS TRUE)"


def _regression_specs(
    signal: str, controls: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    return {
        "signal": (signal,),
        "controls": tuple(controls),
        "both": (signal, *controls),
    }


def _build_coefficient_table(
    spark: SparkSession,
    label_columns: Labels,
    regressions: Mapping[Labels, Regression],
    fits: Mapping[Regression, Fit | None],
    oos_r2: Mapping[Regression, float | None] | None = None,
) -> DataFrame:
    """Return one row per regression and term. All estimates are null for a fit without a unique optimum."""
    rows = []
    for labels, regression in regressions.items():
        fit = fits[regression]
        for i, term in enumerate(regression.terms):
            estimates = (
                (fit.coef[i], fit.tstat[i], fit.pvalue[i], fit.r2)
                if fit
                else (None,) * 4
            )
            rows.append((*labels, term, *estimates, (oos_r2 or {}).get(regression)))
    string_fields = ", ".join(f"{name} string" for name in (*label_columns, "term"))
    schema = f"{string_fields}, coef double, tstat double, pvalue double, r2_fit double, oos_r2 double"
    return create_small_df(spark, rows, schema).coalesce(1)


def _fit_predictive_regressions(
    design: DataFrame,
    label_columns: Labels,
    regressions: Mapping[Labels, Regression],
    first_test_year: int,
    min_baseline_rows: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return coefficients fitted on the test years, with the out-of-sample R2 of a second fit on the training years."""
    is_test = out_of_sample(first_test_year)
    test_specs = {
        spec: replace(spec, sample=f"{spec.sample} AND {is_test}")
        for spec in regressions.values()
    }
    train_specs = {
        spec: replace(spec, sample=f"{spec.sample} AND NOT {is_test}")
        for spec in regressions.values()
    }
    fits = fit_regressions(design, [*test_specs.values(), *train_specs.values()])

    targets = dict.fromkeys(spec.target for spec in regressions.values())
    baseline_cols = {target: f"baseline_{i}" for i, target in enumerate(targets)}
    baselines = stock_baselines(
        design,
        {name: target for target, name in baseline_cols.items()},
        f"NOT {is_test}",
        min_baseline_rows,
        keys,
    )
    train_fits = [
        replace(fits[train_specs[spec]], regression=spec)
        for spec in train_specs
        if fits[train_specs[spec]]
    ]
    # Materialize the baselines so Spark knows their size and can broadcast them without shuffling the design matrix.
    test_df = design.where(is_test).join(materialize(baselines), [*keys, "stock_id"])
    scores = forecast_r2(
        test_df, {fit: baseline_cols[fit.regression.target] for fit in train_fits}
    )
    return _build_coefficient_table(
        design.sparkSession,
        label_columns,
        regressions,
        {spec: fits[test_specs[spec]] for spec in test_specs},
        {fit.regression: score for fit, score in scores.items()},
    )


def rank_normalized_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each stock characteristic to its cross-sectional rank per date, scaled between -1 and 1."""
    df = _load_research_table(spark, data_dir).selectExpr(
        "stock_id", "date", *CHARACTERISTICS
    )
    return rank_normalize(df, ["date"], CHARACTERISTICS)


def stock_baseline(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Compute the naive baseline: each stock's in-sample share of positive returns, falling back to the market's."""
    target = {"baseline": _is_positive_sql("future_ret_5d")}
    return stock_baselines(
        _load_research_table(spark, data_dir),
        target,
        f"NOT {out_of_sample(first_test_year)}",
        _BASELINE_MONTHS,
    )


def signal_characteristic_corr(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Compute the mean cross-sectional rank correlation between each signal and each characteristic."""
    test_df = _load_research_table(spark, data_dir).where(
        out_of_sample(first_test_year)
    )
    return mean_rank_correlations(test_df, SIGNAL_COLUMNS, CHARACTERISTICS)


def signal_on_characteristics(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 5,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Regress each signal for ``horizon`` on the rank-normalized characteristics, using both logit and OLS."""
    signals = _signal_columns_for_horizon(horizon)
    test_df = drop_null_rows(
        _load_research_table(spark, data_dir).where(out_of_sample(first_test_year))
    )
    rank_cols = [*signals, *CHARACTERISTICS]
    df = test_df.selectExpr(
        "stock_id",
        "date",
        *(f"{name} > 0.5 AS {name}_up" for name in signals),
        *rank_cols,
    )
    regressions = {
        (name, method): Regression(method, target, CHARACTERISTICS)
        for name in signals
        for method, target in (("logit", f"{name}_up"), ("ols", name))
    }
    fits = fit_regressions(
        materialize(rank_normalize(df, ["date"], rank_cols)), regressions.values()
    )
    coef_df = with_columns(
        _build_coefficient_table(spark, ("signal", "method"), regressions, fits),
        stars=stars_by_tstat("tstat"),
    )
    return coef_df.selectExpr(
        "signal", "method", "term", "coef", "tstat", "stars", "r2_fit"
    )


def return_on_characteristics_logit(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 5,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Regress return direction on each signal, the characteristics, and both, reporting out-of-sample R2."""
    return_col = f"future_ret_{horizon}d"
    signals = _signal_columns_for_horizon(horizon)
    df = _load_research_table(spark, data_dir).selectExpr(
        "stock_id", "date", return_col, *signals, *CHARACTERISTICS
    )
    targets = dict.fromkeys(signals, _is_positive_sql(return_col))
    return _regress_return_on_characteristics(
        df, [*signals, *CHARACTERISTICS], "logit", targets, first_test_year
    )


def return_on_characteristics_ols(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Regress return ranks on each signal, the characteristics, and both, reporting out-of-sample R2."""
    rank_cols = [*SIGNAL_COLUMNS, *FUTURE_RETURN_COLUMNS, *CHARACTERISTICS]
    targets = {name: f"future_ret_{name.split('_r')[1]}d" for name in SIGNAL_COLUMNS}
    return _regress_return_on_characteristics(
        _load_research_table(spark, data_dir),
        rank_cols,
        "ols",
        targets,
        first_test_year,
    )


def _regress_return_on_characteristics(
    rows: DataFrame,
    rank_cols: Sequence[str],
    method: str,
    targets: Mapping[str, str],
    first_test_year: int,
) -> DataFrame:
    regressions = {
        (signal, spec): Regression(method, target, features)
        for signal, target in targets.items()
        for spec, features in _regression_specs(signal, CHARACTERISTICS).items()
    }
    design = materialize(rank_normalize(rows, ["date"], rank_cols))
    coef_df = _fit_predictive_regressions(
        design, ("signal", "spec"), regressions, first_test_year, _BASELINE_MONTHS
    )
    return coef_df.selectExpr("signal", "spec", "term", "coef", "oos_r2")


def _lag_features_with_signal(
    spark: SparkSession, data_dir: str, days: int, rank_returns: bool = False
) -> DataFrame:
    """Join non-null US lag feature rows to the stored ``up_prob`` of the chart model with the same lookback."""
    signals = (
        stored_signals(spark, data_dir)
        .where(f"model_id LIKE 'I{days}R%'")
        .selectExpr(*SIGNAL_KEY, "up_prob")
    )
    lags = drop_null_rows(lag_features(us_market(spark, data_dir), days))
    if not rank_returns:
        return lags.join(signals, list(SIGNAL_KEY))
    # Signal counts are an upper bound on joined rows per date, and signals are far cheaper to materialize and count.
    cross_sections = CrossSections.measure(signals, ["freq", "date"])
    return rank_normalize(
        lags.join(cross_sections.rows, list(SIGNAL_KEY)),
        cross_sections.keys,
        ["period_ret"],
        within=cross_sections,
    )


def _regress_return_on_lags(
    design: DataFrame, days: int, method: str, first_test_year: int
) -> DataFrame:
    """Regress returns on the signal and lag features. ``design`` must be materialized, with returns ranked for OLS."""
    target = "period_ret" if method == "ols" else _is_positive_sql("period_ret")
    regressions = {
        (freq, spec): Regression(method, target, features, f"freq = '{freq}'")
        for freq in FREQUENCIES
        for spec, features in _regression_specs(
            "up_prob", list(sequences.lag_features(days))
        ).items()
    }
    min_baseline_rows = f"{BASELINE_DAYS} div {frequency_attribute_sql('horizon')}"
    return _fit_predictive_regressions(
        design,
        ("freq", "spec"),
        regressions,
        first_test_year,
        min_baseline_rows,
        ["freq"],
    )


def _regress_signal_on_lags(
    rows: DataFrame, days: int, method: str, first_test_year: int
) -> DataFrame:
    features = tuple(sequences.lag_features(days))
    test_df = rows.where(out_of_sample(first_test_year)).drop("period_ret")
    target = "up_prob" if method == "ols" else "(up_prob > 0.5)"
    regressions = {
        (freq,): Regression(method, target, features, f"freq = '{freq}'")
        for freq in FREQUENCIES
    }
    fits = fit_regressions(
        materialize(rank_normalize(test_df, ["freq", "date"], features)),
        regressions.values(),
    )
    return _build_coefficient_table(rows.sparkSession, ("freq",), regressions, fits)


def return_on_lag_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LAG_DAYS,
    method: str = "logit",
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Test whether the chart signal predicts returns after controlling for the same scaled prices and volumes."""
    design = materialize(
        _lag_features_with_signal(spark, data_dir, days, rank_returns=method == "ols")
    )
    coef_df = _regress_return_on_lags(design, days, method, first_test_year)
    report_df = coef_df.selectExpr("freq", "spec", "term", "coef", "tstat", "oos_r2")
    return Workspace(spark, out_dir).save(
        "return_on_lag_features", report_df, file_format="csv"
    )


def signal_on_lag_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LAG_DAYS,
    method: str = "logit",
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Regress the chart signal on rank-normalized prices and volumes to measure how much of it they explain."""
    coef_df = _regress_signal_on_lags(
        _lag_features_with_signal(spark, data_dir, days), days, method, first_test_year
    )
    return Workspace(spark, out_dir).save(
        "signal_on_lag_features", coef_df.drop("oos_r2"), file_format="csv"
    )


def lag_regression_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = LAG_DAYS,
    method: str = "ols",
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Combine the signal and return regressions on lag features into one report with significance stars."""
    design = materialize(
        _lag_features_with_signal(spark, data_dir, days, rank_returns=method == "ols")
    )
    signal_coef_df, return_coef_df = run_concurrently(
        spark,
        lambda regress: regress(design, days, method, first_test_year),
        (_regress_signal_on_lags, _regress_return_on_lags),
    )
    coef_df = with_columns(
        signal_coef_df, explained="'signal'", spec="'controls'"
    ).unionByName(with_columns(return_coef_df, explained="'return'"))
    formatted_df = with_columns(
        coef_df, printed=format_with_stars("coef", stars_by_pvalue("pvalue"))
    )
    report_df = formatted_df.selectExpr(
        "explained",
        "freq",
        "spec",
        "term",
        "coef",
        "tstat",
        "printed",
        "r2_fit",
        "oos_r2",
    )
    return Workspace(spark, out_dir).save(
        "lag_regression_report", report_df, file_format="csv"
    )
