"""Command line: ``python -m tickloom JOB --data FOLDER [--out FOLDER] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans
from tickloom.session import local_session
from tickloom.sources.formats import FORMATS
from tickloom.sources.store import Workspace, scratch_scope


def find_jobs(modules: Sequence[str] = ()) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs in ``modules``, defaulting to the submodules of :mod:`tickloom.plans`.

    A job is a public function that requires only a session and an input directory and returns a DataFrame.
    """
    jobs = {}
    for module in modules or [
        entry.name
        for entry in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]:
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required_params = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            has_job_params = required_params in (
                ["spark", "data_dir"],
                ["spark", "folder"],
            )
            if (
                has_job_params
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE strings into keyword arguments. NAME may also be a field of the job's training settings."""
    parameters = inspect.signature(job).parameters
    options: dict[str, object] = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            value = ast.literal_eval(raw_value)
        except (SyntaxError, ValueError):
            value = raw_value
        settings = (
            options.get("settings", parameters["settings"].default)
            if "settings" in parameters
            else None
        )
        if name in parameters:
            options[name] = value
        elif hasattr(settings, name):
            options["settings"] = dataclasses.replace(settings, **{name: value})
        else:
            raise SystemExit(f"{job.__name__} has no option {name!r}")
    return options


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[str] = (),
    package: str = "tickloom",
) -> None:
    jobs = find_jobs(modules)
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:33} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, or of CSV files for an ingest job",
    )
    parser.add_argument(
        "--out",
        help="folder for stored tables and the result; a rerun reuses what is finished",
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="file format of the stored result",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on the configured master",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    options = parse_job_options(job, args.set)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out
    spark = (
        local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    )
    with scratch_scope():
        result_df = job(spark, args.data, **options)
        if args.out:
            results_workspace = Workspace(spark, args.out).folder("results")
            result_df = results_workspace.save(
                args.job, result_df, file_format=args.format
            )
        result_df.show()


if __name__ == "__main__":
    main()
