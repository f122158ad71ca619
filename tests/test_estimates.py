"""Tests that sketch-based estimates match exact results within their error bounds."""

import pandas as pd
import pytest

from tests.support import run_sql_definition
from tickloom.operators.profiling import (
    approximate_quantiles,
    approximate_universe_counts,
)
from tickloom.plans.evaluation import approx_decile_breakpoints
from tickloom.plans.profiles import approx_universe_counts
from tickloom.plans.samples import approx_tstat_thresholds


def assert_near_quantile(values, estimate, quantile, rank_error):
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_decile_breakpoints(spark, odd_data):
    signals_pdf = run_sql_definition("stored_signals", odd_data).to_pandas()
    cross_sections = {
        key: group["up_prob"].to_numpy()
        for key, group in signals_pdf.groupby(["model_id", "date"])
    }
    actual = approx_decile_breakpoints(spark, odd_data).collect()
    assert len(actual) == 9 * len(cross_sections)
    for row in actual:
        values = cross_sections[row.model_id, row.date]
        assert row.stocks == len(values) and row.breakpoint in values
        assert_near_quantile(values, row.breakpoint, row.k / 10, 0.01)


def test_quantiles_for_group_spanning_many_partitions(spark):
    df = spark.range(0, 500_000, numPartitions=40).selectExpr(
        "1 AS key", "id * 7919 % 500000 AS value"
    )
    for row in approximate_quantiles(
        df, ["key"], "value", range(1, 10), 10, 0.001
    ).collect():
        assert abs(row.estimate / 500_000 - row.level / 10) <= 0.001


def test_universe_counts(spark, odd_data):
    keys_pdf = run_sql_definition("raw_keys", odd_data).to_pandas().dropna()
    dates = keys_pdf["date"].astype(str)
    periods_pdf = pd.concat(
        keys_pdf.assign(period=period)
        for period in (dates.str[:7], dates.str[:4], "all")
    )
    exact_pdf = periods_pdf.groupby(["market", "period"])["stock_id"].agg(
        ["size", "nunique"]
    )
    approx_pdf = (
        approx_universe_counts(spark, odd_data)
        .toPandas()
        .set_index(["market", "period"])
        .sort_index()
    )
    assert approx_pdf["row_count"].to_dict() == exact_pdf["size"].to_dict()
    assert (approx_pdf["stocks"] - exact_pdf["nunique"]).abs().max() <= 2


def test_duplicates_do_not_change_large_universe_estimate(spark):
    df = spark.range(100_000).selectExpr(
        "'US' AS market", "string(id) AS stock_id", "DATE'2024-03-01' AS date"
    )
    baseline_counts, duplicated_counts = (
        {
            row.stocks
            for row in approximate_universe_counts(input_df, ["market"]).collect()
        }
        for input_df in (df, df.union(df).repartition(3))
    )
    assert (
        list(baseline_counts)
        == list(duplicated_counts)
        == pytest.approx([100_000], rel=0.05)
    )
