"""Tests that pooled regressions and their result tables match a single-machine reference fit."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import fit_regression, fit_with_oos_r2, rank_normalize_columns
from tests.support import assert_same_rows, day, run_sql_definition
from tickloom.plans import regressions
from tickloom.sources.tables import CHARACTERISTICS, RESEARCH_COLUMNS, SIGNAL_COLUMNS

CONTROLS = list(CHARACTERISTICS)
WEEKLY_SIGNALS = ["i5_r5", "i20_r5", "i60_r5"]


def regression_specs(signal, controls):
    return {
        "signal": [signal],
        "controls": controls,
        "both": [signal, *controls],
    }.items()


def assert_same_estimates(actual_df, expected_fits):
    assert_same_rows(actual_df, pd.concat(expected_fits)[actual_df.columns], 1e-7)


@pytest.fixture(scope="module")
def research(odd_data):
    values_pdf = run_sql_definition("research_values", odd_data).to_pandas()
    return values_pdf.pivot(
        index=["stock_id", "date"], columns="name", values="value"
    ).reset_index()


@pytest.fixture(scope="module")
def lags(odd_data):
    features_pdf = (
        run_sql_definition("lag_feature_table", odd_data).to_pandas().dropna()
    )
    signals_pdf = run_sql_definition("stored_signals", odd_data).to_pandas()
    return features_pdf.merge(
        signals_pdf[signals_pdf["model_id"].str.startswith("I5R")]
    ), list(features_pdf.columns[4:])


def test_signal_on_characteristics(spark, odd_data, research):
    oos_pdf = research[research["date"] >= day("2024-01-01")].dropna()
    normalized_pdf = rank_normalize_columns(oos_pdf, list(RESEARCH_COLUMNS))
    expected_fits = [
        fit_regression(method, normalized_pdf[CONTROLS], target).assign(
            signal=signal, method=method
        )
        for signal in WEEKLY_SIGNALS
        for method, target in (
            ("logit", oos_pdf[signal] > 0.5),
            ("ols", normalized_pdf[signal]),
        )
    ]
    for fit in expected_fits:
        fit["stars"] = [
            "*"
            * sum(abs(t) > critical_value for critical_value in (1.645, 1.96, 2.575))
            for t in fit["tstat"]
        ]
        fit.loc[fit["tstat"].isna(), "stars"] = None
    assert_same_estimates(
        regressions.signal_on_characteristics(spark, odd_data), expected_fits
    )


def test_return_direction_on_characteristics(spark, odd_data, research):
    normalized_pdf = rank_normalize_columns(research, list(RESEARCH_COLUMNS)).assign(
        y=(research["future_ret_5d"] > 0).astype(float)
    )
    expected_fits = [
        fit_with_oos_r2("logit", normalized_pdf, features, 36).assign(
            signal=signal, spec=spec
        )
        for signal in WEEKLY_SIGNALS
        for spec, features in regression_specs(signal, CONTROLS)
    ]
    assert_same_estimates(
        regressions.return_on_characteristics_logit(spark, odd_data), expected_fits
    )


def test_return_rank_on_characteristics(spark, odd_data, research):
    normalized_pdf = rank_normalize_columns(research, list(RESEARCH_COLUMNS))
    targets = {
        signal: normalized_pdf[f"future_ret_{signal.split('_r')[1]}d"]
        for signal in SIGNAL_COLUMNS
    }
    expected_fits = [
        fit_with_oos_r2("ols", normalized_pdf.assign(y=target), features, 36).assign(
            signal=signal, spec=spec
        )
        for signal, target in targets.items()
        for spec, features in regression_specs(signal, CONTROLS)
    ]
    assert_same_estimates(
        regressions.return_on_characteristics_ols(spark, odd_data), expected_fits
    )
