"""Tests that trained models detect synthetic patterns in held-out data and that training is resumable."""

import re
from dataclasses import replace
from pathlib import Path
from threading import Barrier

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.brute_force import total_loss
from tests.support import area_under_roc, day, run_sql_definition
from tickloom.functions.frames import with_columns, select_columns, create_small_df
from tickloom.models import training as trainer
from tickloom.models.architecture import (
    build_chart_architecture,
    build_sequence_architecture,
    build_ablation_variants,
)
from tickloom.models.scoring import with_forecast
from tickloom.models.training import ModelPlan, TrainingSettings, train_ensembles
from tickloom.operators.charts import ChartSpec
from tickloom.operators.sequences import CHANNELS
from tickloom.plans import training

TWO_MEMBER_SETTINGS = replace(training.QUICK_SETTINGS, members=2)
TEST_START = day("2024-01-01")


@pytest.fixture(scope="module")
def later_samples(odd_data):
    samples = run_sql_definition("us_weekly_samples", odd_data).to_pandas()
    samples = samples[(samples["date"] >= TEST_START) & (samples["ewma_var"] != 0)]
    return samples.assign(label=(samples["period_ret"] > 0).astype(int))


def noise(spark, count=200):
    """Generate pseudo-random five-step sequences that are independent of the target."""
    channels = {
        name: f"transform(sequence(1, 5), step -> hash(id, step, '{name}') / 1e9)"
        for name in CHANNELS
    }
    keys = {"dataset": "'noise'", "stock_id": "string(id)", "date": "DATE'2020-01-01'"}
    return select_columns(
        spark.range(count), **keys, target="pmod(hash(id), 2)", **channels
    )


def test_sequence_ensemble_beats_chance_on_held_out_data(spark, odd_data):
    forecasts = training.train_sequence_ensemble(spark, odd_data).toPandas()
    assert forecasts["date"].min() >= TEST_START
    assert area_under_roc(forecasts["label"], forecasts["up_prob"]) > 0.6


def test_training_stops_early_and_resumes_after_interruption(
    spark, workspace, monkeypatch
):
    settings = TrainingSettings(
        members=3, learning_rate=0.02, batch_size=16, max_epochs=30
    )
    plans = [
        ModelPlan("m", replace(build_sequence_architecture(5, 8), dropout=0.0), "noise")
    ]
    members_table = workspace.table("members", "member_key")
    validate = trainer._validate
    losses = {}

    def record_losses(df, members, networks, interrupt):
        if interrupt and members_table.parts():
            raise InterruptedError
        metrics = validate(df, members, networks)
        for key, row in metrics.items():
            losses.setdefault(key, []).append(row.loss)
        return metrics

    monkeypatch.setattr(trainer, "_WEIGHTS_PER_WAVE", 2 * plans[0].architecture.size)
    monkeypatch.setattr(trainer, "_validate", lambda *args: record_losses(*args, True))
    with pytest.raises(InterruptedError):
        train_ensembles(noise(spark), plans, settings, workspace)
    completed_losses = {key: losses[key] for key in members_table.parts()}
    losses.clear()
    monkeypatch.setattr(trainer, "_validate", lambda *args: record_losses(*args, False))
    assert list(
        train_ensembles(noise(spark), plans, settings, workspace)["m"].members
    ) == [0, 1, 2]

    assert completed_losses and losses and not completed_losses.keys() & losses.keys()
    summary = {row.member: row for row in workspace.load("validation", "csv").collect()}
    for key, loss_curve in (completed_losses | losses).items():
        assert (summary[key[-1]].best_epoch, summary[key[-1]].loss) == (
            np.argmin(loss_curve),
            min(loss_curve),
        )
        assert len(loss_curve) == np.argmin(loss_curve) + 3
    assert summary["Mean"].loss == pytest.approx(
        np.mean([summary[member_id].loss for member_id in "012"])
    )


def test_model_is_independent_of_task_count(spark, workspace):
    samples = with_columns(noise(spark, 6000), target="int(open[0] + close[4] > 0)")
    settings = replace(
        TWO_MEMBER_SETTINGS,
        max_epochs=5,
        replicas=16,
        samples_per_update=3000,
        batch_size=8,
        learning_rate=0.02,
    )
    results = []
    for num_tasks in (4, 32):
        spark.conf.set(trainer.TRAINING_TASKS, str(num_tasks))
        try:
            run_workspace, plans = workspace.folder(str(num_tasks)), [
                ModelPlan("m", build_sequence_architecture(5, 8), "noise")
            ]
            train_ensembles(
                samples.repartition(num_tasks), plans, settings, run_workspace
            )
            results.append(
                run_workspace.load("validation", "csv").where("member = 'Mean'").first()
            )
        finally:
            spark.conf.unset(trainer.TRAINING_TASKS)
    assert (
        results[0].loss == pytest.approx(results[1].loss, abs=1e-5)
        and results[0].accuracy > 0.9
    )


def test_each_epoch_uses_every_training_sample_once_and_preserves_adam_state(
    spark, workspace, monkeypatch
):
    step_counts, validate = [], trainer._validate

    def record_step_count(df, members, networks):
        step_counts.append(members[0].state[-1])
        return validate(df, members, networks)

    monkeypatch.setattr(trainer, "_validate", record_step_count)
    settings = TrainingSettings(
        members=1, batch_size=1, max_epochs=2, replicas=1, samples_per_update=70
    )
    train_ensembles(
        noise(spark, 200),
        [ModelPlan("m", build_sequence_architecture(5, 2), "noise")],
        settings,
        workspace,
    )
    assert step_counts == [140, 280]


def test_member_updates_run_concurrently_without_changing_final_weights(
    spark, workspace, monkeypatch
):
    settings = replace(TWO_MEMBER_SETTINGS, max_epochs=1, samples_per_update=100)
    plans = [ModelPlan("m", build_sequence_architecture(5, 2), "noise")]
    update = trainer._update
    barrier = Barrier(2, timeout=60)

    def update_after_barrier(*args):
        barrier.wait()
        update(*args)

    with monkeypatch.context() as patch:
        patch.setattr(trainer, "_update", update_after_barrier)
        concurrent_model = train_ensembles(
            noise(spark), plans, settings, workspace.folder("apart")
        )["m"]
    monkeypatch.setattr(trainer, "STEPS_AT_ONCE", 1)
    assert (
        concurrent_model.digest
        == train_ensembles(noise(spark), plans, settings, workspace.folder("together"))[
            "m"
        ].digest
    )


def test_update_leaves_no_shuffle_files(spark, workspace, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]
    update = trainer._update
    leaked_files = []

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def record_leaked_files(*args):
        existing_files = list_shuffle_files()
        update(*args)
        leaked_files.append(list_shuffle_files() - existing_files)

    monkeypatch.setattr(trainer, "_update", record_leaked_files)
    plans = [ModelPlan("m", build_sequence_architecture(5, 2), "noise")]
    train_ensembles(
        noise(spark), plans, replace(TWO_MEMBER_SETTINGS, max_epochs=2), workspace
    )
    assert leaked_files == [set(), set()]


def test_training_files_are_partitioned_by_dataset_and_portion(
    spark, workspace, monkeypatch
):
    dataset_names = ["Sørland/north", "it's: all"]
    files = []
    train_together = trainer._train_together

    def record_input_files(portions_df, *args):
        files.extend(
            portions_df.selectExpr("input_file_name() AS file", "dataset", "portion")
            .distinct()
            .collect()
        )
        train_together(portions_df, *args)

    monkeypatch.setattr(trainer, "_train_together", record_input_files)
    samples = (
        noise(spark)
        .drop("dataset")
        .crossJoin(create_small_df(spark, zip(dataset_names), "dataset string"))
    )
    plans = [
        ModelPlan(f"m{i}", build_sequence_architecture(5, 2), name)
        for i, name in enumerate(dataset_names)
    ]
    models = train_ensembles(
        samples,
        plans,
        replace(TWO_MEMBER_SETTINGS, members=1, max_epochs=1, samples_per_update=50),
        workspace,
    )
    assert len(files) == len({row.file for row in files}) == 2 * 4
    assert models["m0"].digest == models["m1"].digest


def test_replicas_read_samples_without_shuffle_regardless_of_task_assignment(
    spark, workspace, monkeypatch
):
    executed_plans = []
    sum_blocks = trainer.sum_blocks
    digests = []

    def record_executed_plan(blocks_df, *args):
        executed_plans.append(blocks_df._jdf.queryExecution().executedPlan().toString())
        return sum_blocks(blocks_df, *args)

    monkeypatch.setattr(trainer, "sum_blocks", record_executed_plan)
    samples = with_columns(noise(spark), dataset="IF(int(stock_id) < 80, 'a', 'b')")
    plans = [ModelPlan(name, build_sequence_architecture(5, 2), name) for name in "ab"]
    for num_tasks, selected_plans in ((1, plans), (6, plans[1:])):
        spark.conf.set(trainer.TRAINING_TASKS, str(num_tasks))
        try:
            models = train_ensembles(
                samples,
                selected_plans,
                replace(TWO_MEMBER_SETTINGS, max_epochs=1),
                workspace.folder(str(num_tasks)),
            )
            digests.append(models["b"].digest)
        finally:
            spark.conf.unset(trainer.TRAINING_TASKS)
    assert len(executed_plans) == 2 and not any(
        "Exchange" in plan for plan in executed_plans
    )
    assert digests[0] == digests[1]


def test_updates_share_one_query_per_epoch_and_each_scans_one_partition_without_arrays(
    spark, workspace, monkeypatch
):
    epochs = []
    scans = []
    original_shares = trainer._shares
    sum_blocks = trainer.sum_blocks

    def record_epoch(*args):
        epochs.append(args[-1])
        return original_shares(*args)

    def record_scan_metadata(blocks_df, *args):
        scans.append(
            blocks_df._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
            .metadata()
        )
        return sum_blocks(blocks_df, *args)

    monkeypatch.setattr(trainer, "_shares", record_epoch)
    monkeypatch.setattr(trainer, "sum_blocks", record_scan_metadata)
    settings = replace(
        TWO_MEMBER_SETTINGS, members=1, max_epochs=2, samples_per_update=50
    )
    train_ensembles(
        noise(spark),
        [ModelPlan("m", build_sequence_architecture(5, 2), "noise")],
        settings,
        workspace,
    )
    assert epochs == [0, 1]
    scanned_partitions = [
        re.findall(r"portion#\d+ = (\d+)", scan.apply("PartitionFilters"))
        for scan in scans
    ]
    assert sorted(scanned_partitions) == [[portion] for portion in "00112233"]
    assert not any("array" in scan.apply("ReadSchema") for scan in scans)


def test_training_sequences_are_packed_as_four_bytes_per_step(
    spark, workspace, monkeypatch
):
    byte_lengths = []
    train_together = trainer._train_together

    def record_byte_lengths(portions_df, *args):
        byte_lengths.extend(
            portions_df.selectExpr(*(f"octet_length({name})" for name in CHANNELS))
            .distinct()
            .collect()
        )
        train_together(portions_df, *args)

    monkeypatch.setattr(trainer, "_train_together", record_byte_lengths)
    plans = [ModelPlan("m", build_sequence_architecture(5, 2), "noise")]
    train_ensembles(
        noise(spark), plans, replace(TWO_MEMBER_SETTINGS, max_epochs=1), workspace
    )
    assert byte_lengths == [(4 * 5,) * len(CHANNELS)]


def test_diverged_member_fails_training_and_scoring(spark, workspace):
    plans = [ModelPlan("m", build_sequence_architecture(5, 2), "noise")]
    settings = replace(TWO_MEMBER_SETTINGS, max_epochs=1)
    with pytest.raises(PythonException, match="not finite"):
        train_ensembles(
            noise(spark), plans, replace(settings, learning_rate=1e38), workspace
        )
    model = train_ensembles(noise(spark), plans, settings, workspace)["m"]
    diverged_model = replace(
        model,
        members=model.members
        | {1: model.members[1] | {"head.bias": np.full(2, np.nan)}},
    )
    with pytest.raises(PythonException, match="member 1 of m"):
        with_forecast(
            with_columns(noise(spark), model_id="'m'"), {"m": diverged_model}
        ).collect()


def test_every_variant_is_trained_and_backtested(spark, odd_data, workspace):
    results = training.architecture_comparison(
        spark, odd_data, workspace.root
    ).toPandas()
    members_df = workspace.load(
        f"variants/I20R20/US/experiments/{training.QUICK_GRID_SETTINGS.name}/{ChartSpec(20).name}/members"
    )
    shapes = {
        tuple(row[:3]): tuple(row.dims) for row in members_df.drop("weights").collect()
    }
    assert shapes == {
        (variant, member, name): shape
        for variant, architecture in build_ablation_variants(
            build_chart_architecture(20, training.QUICK_GRID_SETTINGS.channels)
        ).items()
        for member in range(5)
        for name, shape in architecture.tensor_shapes.items()
    }
    assert sorted(results["variant"]) == sorted(
        [*build_ablation_variants(build_chart_architecture(20))] * 2
    )
    assert results["samples"].nunique() == 1 and results["loss"].nunique() == 16


def test_linear_baselines_outperform_best_constant_predictor(spark, odd_data):
    scores = training.linear_baseline_signal(spark, odd_data).toPandas()
    assert (
        scores.groupby(["scaling", "method"]).size().tolist() == [len(scores) // 6] * 6
    )
    for (scaling, method), group_df in scores.groupby(["scaling", "method"]):
        train_df = group_df[group_df["trained"]]
        holdout_df = group_df[~group_df["trained"]]
        labels = train_df["label"].to_numpy()
        assert train_df["date"].max() < day("2023-12-24") <= holdout_df["date"].min()
        assert total_loss(method, labels, train_df["score"].to_numpy()) < total_loss(
            method, labels, labels.mean()
        )
        assert (
            scaling != "image_scale"
            or area_under_roc(holdout_df["label"], holdout_df["score"]) > 0.6
        )
