"""Tests for table storage: lossless round trips, reuse, and recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.feather
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, collect_column, list_data_files, day
from tickloom.functions.frames import create_small_df
from tickloom.sources.formats import FORMATS, read_feather
from tickloom.sources.store import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)


def make_yearly_df(spark, years, value):
    return create_small_df(
        spark, [(year, value) for year in years], "year int, value string"
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_save_is_lossless_and_idempotent(spark, workspace, file_format):
    texts = ["000001", "", None, ' a,"b"\t\\\nc ', "股票"]
    values = [0.1 + 0.2, None, 5e-324, -1.7976931348623157e308, 0.0]
    df = create_small_df(
        spark,
        zip(texts, values, [day("2024-02-29"), None] * 3),
        "text string, value double, date date",
    )
    workspace.save("prices", df, file_format=file_format)
    workspace.save("prices", df.repartition(3), file_format=file_format)
    assert sorted(map(repr, workspace.load("prices", file_format).collect())) == sorted(
        map(repr, df.collect())
    )
    assert_same_rows(
        workspace.save("prices", df.limit(0), file_format=file_format), df.limit(0)
    )


def test_external_feather_file_is_read_by_column_name(spark, tmp_path):
    arrow_table = pa.table(
        {
            "unused": [0, 0, 0],
            "ret": pa.array([0.5, None, -1], pa.float32()),
            "id": ["01", "02", "03"],
        }
    )
    pyarrow.feather.write_feather(arrow_table, tmp_path / "panel.feather", chunksize=2)
    df = read_feather(spark, str(tmp_path / "panel.feather"), "id string, ret double")
    assert sorted(df.collect()) == [("01", 0.5), ("02", None), ("03", -1)]


def test_unknown_formats_and_missing_tables_fail(workspace):
    with pytest.raises(ValueError, match="unknown file format"):
        workspace.load("prices", "pickle")
    with pytest.raises(FileNotFoundError):
        workspace.load("prices")


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("prices")
    failing_df = spark.range(8).selectExpr(
        "2024 AS year", "IF(id = 7, raise_error('stopped'), 'half') AS value"
    )
    for should_exist, new_value in ((False, "first"), (True, "second")):
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.write(failing_df)
        assert table.exists() == should_exist
        assert collect_column(
            table.read_or_build(
                lambda value=new_value: make_yearly_df(spark, [2024], value)
            ),
            "value",
            "year",
        ) == ["first"]


def test_partition_build_resumes_after_interruption(spark, workspace):
    table = workspace.table("prices", "year")
    build_calls = []

    def build_partitions(years):
        build_calls.append(years)
        if len(build_calls) == 3:
            raise InterruptedError
        return make_yearly_df(spark, [year for year in years if year != 2021], "built")

    with pytest.raises(InterruptedError):
        table.build_parts(range(2020, 2024), build_partitions, parts_per_commit=1)
    table.build_parts(range(2020, 2024), build_partitions)
    assert build_calls == [[2020], [2021], [2022], [2022, 2023]]
    assert collect_column(table.read(), "year", "year") == [2020, 2022, 2023]


def test_overwriting_partitions_does_not_delete_files(spark, workspace, tmp_path):
    table = workspace.table("prices", "year").write_parts(
        make_yearly_df(spark, [1, 2, 3], "old"), [1, 2, 3]
    )
    files_before = list_data_files(tmp_path)
    table.write_parts(make_yearly_df(spark, [2], "new"), [2, 3])
    assert collect_column(table.read(), "(year, value)", "year") == [
        (1, "old"),
        (2, "new"),
    ]
    assert collect_column(table.read([2]), "value", "year") == ["new"]
    assert table.unused_folders() == []
    table.write_parts(make_yearly_df(spark, [1], "new"), [1])
    assert len(table.unused_folders()) == 1
    assert files_before < list_data_files(tmp_path)


def test_writer_deletes_only_its_own_superseded_directories(spark, workspace):
    (previous_run_dir,) = (
        workspace.table("prices")
        .write(make_yearly_df(spark, [1], "a"))
        .write(make_yearly_df(spark, [1], "b"))
        .unused_folders()
    )
    table = workspace.table("prices")
    for value in "cdef":
        table.write(make_yearly_df(spark, [1], value)).drop_own_superseded()
    assert [
        directory.split("data-")[-1][7] for directory in table.unused_folders()
    ] == ["1", "2", "5"]
    assert previous_run_dir in table.unused_folders()
    assert collect_column(table.read(), "value", "year") == ["f"]


def test_special_partition_values_round_trip(spark, workspace):
    df = create_small_df(
        spark, enumerate(["", "007", "a/b=c%", "Sørland"]), "place int, market string"
    )
    assert_same_rows(workspace.save("markets", df, "market"), df)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_temp_files(spark, workspace):
    def input_files_exist(df):
        return [Path(path.removeprefix("file://")).exists() for path in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        result_df = workspace.save("result", inner_df)
    release(result_df)
    assert (
        not any(input_files_exist(inner_df))
        and all(input_files_exist(outer_df))
        and result_df.count() == 3
    )


def test_cluster_requires_configured_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=fake_sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
