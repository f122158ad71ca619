"""Tests that ranks are exact whether or not a group fits into one task."""

import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_column
from tickloom.functions.frames import aggregate, create_small_df
from tickloom.operators import ranking
from tickloom.operators.evaluation import mean_rank_correlations
from tickloom.operators.ranking import (
    ROWS_PER_TASK,
    CrossSections,
    quantile,
    rank_normalize,
    top_rows,
)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")


def expected_ranks(pdf):
    grouped = pdf.groupby("key")["value"]
    num_below = grouped.rank("min") - 1
    return pdf.assign(
        below=num_below,
        ties=grouped.rank("max") - num_below,
        size=grouped.transform("count").where(num_below.notna()),
    )


def test_ranks_and_quantiles_with_skewed_keys_and_values(spark, either_way):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(6000) < 0.5, 0.0, rng.normal(size=6000).round(2))
    pdf = pd.DataFrame(
        {
            "id": range(6000),
            "key": rng.choice(5, 6000, p=[0.8, 0.1, 0.05, 0.049, 0.001]),
        }
    )
    pdf["value"] = np.where(rng.random(6000) < 0.2, np.nan, values)
    ranked_df = CrossSections.measure(
        spark.createDataFrame(pdf).replace(float("nan"), None), ["key"]
    ).ranked("value")
    assert_same_rows(
        ranked_df.selectExpr("id", "key", "value", "value_rank.*"), expected_ranks(pdf)
    )
    quantiles = {"least": 0.0, "low": 0.13, "middle": 0.5, "most": 1.0}
    actual_df = aggregate(
        ranked_df,
        ["key"],
        **{name: quantile("value", q) for name, q in quantiles.items()}
    )
    expected_pdf = pd.DataFrame(
        {name: pdf.groupby("key")["value"].quantile(q) for name, q in quantiles.items()}
    )
    assert_same_rows(actual_df, expected_pdf.reset_index())


def test_single_repeated_value_is_distributed_across_tasks(spark, tiny_tasks):
    ranked_df = CrossSections.measure(
        spark.range(8000).selectExpr("id", "1 AS key", "0.5D AS value"), ["key"]
    ).ranked("value")
    slice_counts_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(collect_column(slice_counts_df, "count", "_slice")) < 2000
    assert ranked_df.selectExpr("value_rank.*").distinct().collect() == [
        (0, 8000, 8000)
    ]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    cells=st.lists(
        st.tuples(st.integers(0, 2), st.none() | st.integers(0, 4)),
        min_size=1,
        max_size=60,
    )
)
def test_split_group_ranks_match_pandas(spark, tiny_tasks, cells):
    df = create_small_df(
        spark,
        [(row_id, *pair) for row_id, pair in enumerate(cells)],
        "id int, key int, value double",
    )
    ranked_df = CrossSections.measure(df, ["key"]).ranked("value")
    assert_same_rows(
        ranked_df.selectExpr(*df.columns, "value_rank.*"),
        expected_ranks(df.toArrow().to_pandas()),
    )


def test_rank_normalization_of_ties_nulls_and_constants(spark, either_way):
    df = create_small_df(
        spark,
        [(row_id, 1, x, 7) for row_id, x in enumerate([10, 10, 20, 30, None])],
        "id int, key int, x double, y double",
    )
    normalized_df = rank_normalize(df, ["key"], ["x", "y"])
    assert collect_column(normalized_df, "x", "id") == pytest.approx(
        [-1, -1, 0.2, 1, 0]
    )
    assert collect_column(normalized_df, "y", "id") == [0] * 5


@pytest.fixture(params=[1000, 100], ids=["whole dates", "single columns"])
def wide_dates(request, spark, monkeypatch):
    """Yield six dates of 100 stocks with four value columns, and size ranking tasks to about 100 values."""
    monkeypatch.setattr(ranking, "_VALUES_PER_TASK", 100, raising=False)
    spark.conf.set(ROWS_PER_TASK, str(request.param))
    pdf = pd.DataFrame(
        np.random.default_rng(3).normal(size=(600, 4)).round(1), columns=list("abcd")
    )
    yield pdf.assign(date=np.arange(600) % 6, stock_id=range(600))
    spark.conf.unset(ROWS_PER_TASK)


def get_date_shuffle_partition_counts(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(date#[^)]* (\d+)\)", plan)
    ]


def test_rank_correlation_partitions_scale_with_pair_count(spark, wide_dates):
    actual_df = mean_rank_correlations(
        spark.createDataFrame(wide_dates), ["a", "b"], ["c", "d"]
    )
    assert get_date_shuffle_partition_counts(actual_df) == [24]
    expected_pdf = (
        wide_dates.groupby("date")[list("abcd")]
        .corr("spearman")
        .groupby(level=1)
        .mean()
    )
    assert collect_column(
        actual_df, "mean_corr", ["signal", "characteristic"]
    ) == pytest.approx(
        expected_pdf.loc[["a", "b"], ["c", "d"]].to_numpy().ravel(), abs=1e-12
    )


def test_rank_normalization_partitions_scale_with_value_count(spark, wide_dates):
    actual_df = rank_normalize(
        spark.createDataFrame(wide_dates), ["date"], list("abcd")
    )
    assert get_date_shuffle_partition_counts(actual_df)[-1] == 24
    ranks = wide_dates.groupby("date")[list("abcd")].rank().groupby(wide_dates["date"])
    normalized_pdf = ranks.transform(
        lambda rank: 2 * (rank - rank.min()) / (rank.max() - rank.min()) - 1
    )
    assert_same_rows(actual_df, wide_dates.assign(**normalized_pdf))


def test_rank_normalization_with_known_group_sizes_shuffles_once_without_materializing(
    spark,
):
    df = spark.range(100).selectExpr("id % 4 AS date", "id", "double(id % 7) AS x")
    subset_df = df.where("id > 20")
    actual_df = rank_normalize(
        subset_df,
        ["date"],
        ["x"],
        within=CrossSections.measure(df.select("date"), ["date"]),
    )
    assert (
        not actual_df.inputFiles()
        and len(get_date_shuffle_partition_counts(actual_df)) == 1
    )
    assert_same_rows(actual_df, rank_normalize(subset_df, ["date"], ["x"]), 0)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_rows(spark, count):
    top_df = top_rows(
        spark.range(4000).selectExpr("id", "0 AS key"),
        ["key"],
        "id DESC",
        count,
        "place",
    )
    assert collect_column(top_df, "id", "place") == list(range(3999, 3999 - count, -1))
