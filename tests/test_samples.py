"""Tests for sample filters and the train/validation split."""

import itertools
import math

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_column, day
from tickloom.functions.frames import aggregate, create_small_df
from tickloom.operators import samples
from tickloom.plans.samples import train_validation_split


def make_numbered_samples(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id div 50) AS stock_id",
        "date_add('2020-01-01', int(id % 50)) AS date",
        "id",
    )


def test_split_is_exact_for_any_group_size(spark):
    df = make_numbered_samples(spark, 200_003).selectExpr(
        "*", "least(int(log2(id + 1)), 3) AS part"
    )
    split_df = samples.split_by_member(
        samples.with_training_flags(df, 2, keys=["part"])
    )
    counts_df = aggregate(
        split_df,
        ["part", "member"],
        size="count(*)",
        trained="count_if(split = 'train')",
    )
    assert set(collect_column(counts_df, "(size, trained)", "part")) == {
        (1, 0),
        (2, 1),
        (4, 2),
        (199_996, 139_997),
    }


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_numbered_samples(spark, 300)
    flags = collect_column(samples.with_training_flags(df, 2), "trains", "id")
    assert (
        collect_column(
            samples.with_training_flags(df.repartition(7), 2), "trains", "id"
        )
        == flags
    )
    assert (
        collect_column(samples.with_training_flags(df, 2, seed=1), "trains", "id")
        != flags
    )


def test_invalid_samples_fail_the_job(spark):
    df = create_small_df(
        spark,
        [("A", "x", 1), ("A", "y", 2)],
        "stock_id string, image_md5 string, label int",
    )
    with pytest.raises(PySparkException, match="exactly one image"):
        samples.validate_samples(df, ["stock_id"]).count()
    with pytest.raises(PySparkException, match="must be 0 or 1"):
        samples.class_balance(df, ["stock_id"]).collect()


def test_targets_and_filters(spark):
    rows = [("A", 0.1, 0.04), ("B", None, 0.04), ("C", -0.1, None), ("D", 0.1, 0.0)]
    df = create_small_df(
        spark, rows, "stock_id string, period_ret double, ewma_var double"
    )
    targets_df = samples.with_targets(samples.filter_usable_samples(df))
    assert collect_column(targets_df, "(label, vol_adjust_ret)", "stock_id") == [
        (1, 0.5),
        (0, None),
        (0, None),
    ]
    allowlist_df = create_small_df(spark, [("B",), ("C",), ("C",)], "stock_id string")
    labelled_df = samples.with_targets(
        samples.filter_usable_samples(df, allowlist_df), drop_unlabelled=True
    )
    assert collect_column(labelled_df, "stock_id", "stock_id") == ["C"]
    assert samples.keep_large_moves(df, 0).count() == 4


@pytest.mark.parametrize(
    "coverage, chosen",
    [((4, 6, 6), 0), ((3, 6, 4), 2), ((1, 4, 3), 1), ((1, 3, 3), 2), ((2, 2, 0), 0)],
)
def test_annual_universe_tries_first_june_date_then_searches_backwards(
    spark, coverage, chosen
):
    june_dates = [day("2023-06-02"), day("2023-06-16"), day("2023-06-30")]
    rows = [
        (str(stock_id), date, stock_id)
        for date, num_stocks in zip([*june_dates, day("2023-01-06")], (*coverage, 6))
        for stock_id in range(num_stocks)
    ]
    universe_df = samples.annual_universe(
        create_small_df(spark, rows, "stock_id string, date date, market_cap double"),
        create_small_df(spark, zip(june_dates), "date date"),
        1,
    )
    assert set(collect_column(universe_df, "(selection_date, stock_id)")) == {
        (june_dates[chosen], str(coverage[chosen] - 1))
    }
