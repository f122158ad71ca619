"""Tests for running jobs from the command line."""

from dataclasses import replace

import pytest

from tests.support import collect_column
from tickloom.__main__ import find_jobs, parse_job_options, main
from tickloom.plans import training


def test_job_writes_and_prints_result(spark, odd_data, workspace, capsys):
    main(
        [
            "decile_holdings",
            "--data",
            odd_data,
            "--out",
            workspace.root,
            "--format",
            "csv",
            "--set",
            "buckets=3",
        ]
    )
    assert "vw_weight" in capsys.readouterr().out
    assert set(
        collect_column(workspace.load("results/decile_holdings", "csv"), "bucket")
    ) == {0, 1, 2}


def test_options_override_training_settings():
    options = parse_job_options(
        training.experiment_grid, ["horizons=[60]", "channels=64", "loss=hinge"]
    )
    assert options == {
        "horizons": [60],
        "settings": replace(training.QUICK_GRID_SETTINGS, channels=64, loss="hinge"),
    }
    with pytest.raises(SystemExit, match="no option"):
        parse_job_options(training.experiment_grid, ["colour=red"])


def test_every_job_has_a_docstring():
    assert [name for name, job in find_jobs().items() if not job.__doc__] == []
