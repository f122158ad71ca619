"""Jobs that evaluate stored forecasts and the logged outputs of ensemble members."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.conventions import FIRST_TEST_YEAR
from tickloom.functions.frames import select_columns
from tickloom.operators import evaluation
from tickloom.operators.incremental import with_year
from tickloom.operators.profiling import approximate_quantiles
from tickloom.operators.signals import average_members, clean_logged_outputs
from tickloom.plans.backtests import decile_holdings, signal_returns, stored_signals
from tickloom.sources.store import Workspace
from tickloom.sources.tables import load_table


def oos_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Save each model's out-of-sample confusion matrix counts, loss and correlation with returns."""

    def compute_metrics() -> DataFrame:
        test_signals = signal_returns(
            spark, data_dir, out_dir, (first_test_year, datetime.MAXYEAR)
        )
        return evaluation.forecast_metrics(test_signals, ["model_id"])

    return (
        Workspace(spark, out_dir)
        .table(f"metrics_from_{first_test_year}", "model_id")
        .read_or_build(compute_metrics)
    )


def information_coefficient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the information coefficient between signals and forward returns for each model and date."""
    signals = signal_returns(spark, data_dir, out_dir)
    return evaluation.information_coefficients(signals, ["model_id"], stocks="count(*)")


def extreme_bucket_ic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each signal's information coefficient against return contributions in the top and bottom deciles."""
    return evaluation.extreme_bucket_correlations(
        decile_holdings(spark, data_dir, out_dir), ["model_id"]
    )


def accuracy_by_decile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the hit rate and realized return for each model and signal decile."""
    return evaluation.accuracy_by_bucket(
        decile_holdings(spark, data_dir, out_dir), ["model_id"]
    )


def yearly_prediction_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Save each model's yearly hit rates and up-class proportions, with in-sample and out-of-sample means."""
    report = evaluation.yearly_report(
        signal_returns(spark, data_dir, out_dir), ["model_id"], first_test_year
    )
    return Workspace(spark, out_dir).save("yearly_report", report, file_format="csv")


def approx_decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate signal decile breakpoints per model and date using a quantile sketch instead of a sort."""
    keys = ["model_id", "date"]
    quantiles = approximate_quantiles(
        stored_signals(spark, data_dir), keys, "up_prob", range(1, 10), 10, 0.001
    )
    return select_columns(
        quantiles, *keys, k="level", stocks="size", breakpoint="estimate"
    )


def _load_validation_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_logged_outputs(
        load_table(spark, data_dir, "member_scores").where("epoch_no IS NOT NULL")
    )


def validation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation loss curve of every logged ensemble member for each classification loss function."""
    return evaluation.loss_curves(_load_validation_outputs(spark, data_dir))


def member_validation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each logged member's metrics at its best epoch, along with the mean for each ensemble."""
    summary = evaluation.member_summary(
        evaluation.best_epochs(_load_validation_outputs(spark, data_dir))
    )
    return Workspace(spark, out_dir).save(
        "member_summary", summary, "model_id", file_format="csv"
    )


def member_score_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the logged forecasts of separately run members and save the signals, partitioned by model and year."""
    forecasts = clean_logged_outputs(
        load_table(spark, data_dir, "member_scores").where("epoch_no IS NULL")
    )
    signals = with_year(average_members(forecasts))
    return (
        Workspace(spark, out_dir)
        .save("ensemble_signals", signals, "model_id", "year")
        .drop("year")
    )
