"""Tests for physical plan structure, which determines how jobs perform at scale."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_same_rows, list_data_files, day
from tickloom.operators.charts import ChartSpec
from tickloom.operators.profiling import select_rows
from tickloom.plans import backtests, charts, datasets, samples, sequences
from tickloom.plans.datasets import chart_anchors
from tickloom.plans.markets import cn_market, us_market


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_aggregates_map_side_and_charts_add_one_shuffle(spark, odd_data):
    plan = get_physical_plan(
        chart_anchors(us_market(spark, odd_data), ChartSpec(20), ["week"], ["ewma_var"])
    )
    assert "partial_min_by" in plan
    assert plan.count("Exchange hashpartitioning(stock_id") == 2
    assert plan.count("ArrowEvalPython") == 1


def test_stored_panel_uses_partition_pruning_and_one_shuffle(
    spark, odd_data, workspace
):
    market = cn_market(spark, odd_data).stored_in(workspace)
    assert (
        get_physical_plan(chart_anchors(market, ChartSpec(5), ["week"])).count(
            "Exchange"
        )
        == 1
    )
    single_row_df = select_rows(market.panel, (2023, 2024), "000001", day("2023-05-05"))
    assert re.search(r"PartitionFilters: \[[^]]*year", get_physical_plan(single_row_df))
    assert single_row_df.count() == 1


def test_stored_period_histories_keep_forward_returns_only_at_period_ends(
    spark, odd_data, workspace
):
    market = cn_market(spark, odd_data).stored_in(workspace)
    history_df = market.period_histories
    is_period_end = "(ends_week OR ends_month OR ends_quarter)"
    assert history_df.where(
        f"NOT {is_period_end} AND coalesce(ret_5d, ret_260d, ewma_var) IS NOT NULL"
    ).isEmpty()
    assert_same_rows(
        *(df.where(is_period_end).drop("index") for df in (history_df, market.panel)), 0
    )
    assert history_df.count() == market.panel.count()


def test_single_year_build_reads_only_target_year_and_lookback(
    spark, odd_data, workspace
):
    pruned_market = cn_market(spark, odd_data).around([2024], 40, workspace)
    plan = get_physical_plan(
        chart_anchors(pruned_market, ChartSpec(20), ["week"], years=[2024])
    )
    partition_filters = re.findall(
        r"PartitionFilters: \[([^]]+)]", re.sub(r"#\d+", "", plan)
    )
    assert partition_filters == [
        "isnotnull(year), (year >= 2024), (year <= 2024)",
        "isnotnull(year), (year = 2023)",
    ]
    assert {
        row[1]
        for row in pruned_market.panel.where("year < 2024")
        .groupBy("stock_id")
        .count()
        .collect()
    } == {40}


def test_chart_specs_share_one_scan_shuffle_and_sort(
    spark, odd_data, workspace, monkeypatch
):
    plans = []

    def spy_chart_anchors(*args):
        plans.append(get_physical_plan(anchors_df := chart_anchors(*args)))
        return anchors_df

    monkeypatch.setattr(datasets, "chart_anchors", spy_chart_anchors)
    for _ in range(2):
        datasets.build_chart_datasets(
            cn_market(spark, odd_data),
            [ChartSpec(5), ChartSpec(20)],
            ["month"],
            workspace,
        )
    assert len(plans) == 2
    for plan in plans:
        downstream_plan, cache_node, _ = plan.partition("InMemoryRelation")
        assert cache_node and not re.search(
            r"Exchange|Sort \[|FileScan", downstream_plan
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_single_step_build_writes_only_zstd_compressed_samples(
    spark, odd_data, workspace, tmp_path
):
    market = cn_market(spark, odd_data)
    spec = ChartSpec(5)
    (single_step_df,) = datasets.build_chart_datasets(
        market, [spec], ["month"], workspace
    )
    assert not list_data_files(tmp_path, "panel")
    assert {path.suffixes[-2] for path in list_data_files(tmp_path, "samples")} == {
        ".zstd"
    }
    other_workspace = workspace.folder("apart")
    two_step_df = datasets.build_chart_dataset(
        market.stored_in(other_workspace), spec, ["month"], other_workspace
    )
    assert_same_rows(single_step_df, two_step_df, 0)


def test_second_backtest_reuses_stored_returns_with_partition_pruning(
    spark, odd_data, workspace, tmp_path
):
    backtests.backtest_summary(spark, odd_data, workspace.root)
    files_before = list_data_files(tmp_path, "period_returns")
    rerun_df = backtests.signal_returns(
        spark, odd_data, workspace.root, years=(2024, 9999)
    )
    assert files_before and list_data_files(tmp_path, "period_returns") == files_before
    assert not any("us_daily" in path for path in rerun_df.inputFiles())
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ >= 2024", get_physical_plan(rerun_df)
    )


def test_calendar_reads_only_date_column(spark, odd_data):
    assert "ReadSchema: struct<trddt:string>" in get_physical_plan(
        cn_market(spark, odd_data).calendar
    )


@pytest.mark.parametrize(
    "job",
    [
        charts.chart_coordinates,
        charts.chart_rejection_log,
        samples.thinned_samples,
        sequences.sequence_minmax_scale,
        backtests.signal_returns,
        backtests.portfolio_turnover,
    ],
)
def test_jobs_avoid_python_udfs_single_partitions_and_cross_joins(spark, odd_data, job):
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(job(spark, odd_data)),
    )


@pytest.mark.parametrize("job", [samples.training_set_build])
def test_filter_does_not_duplicate_python_udf_evaluation(spark, odd_data, job):
    assert get_physical_plan(job(spark, odd_data)).count("ArrowEvalPython") == 1
