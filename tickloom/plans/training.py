"""Model training jobs.

The neural network jobs default to narrow networks and a high learning rate, so they can learn a simple pattern
within a minute on a few cores. Pass ``TrainingSettings()`` for full-size research runs.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickloom.conventions import LOOK_BACKS, get_frequency_for_horizon, out_of_sample
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    create_small_df,
    union_all,
)
from tickloom.models.architecture import (
    build_chart_architecture,
    build_ablation_variants,
)
from tickloom.models.linear import fit_linear_models, score_linear_models
from tickloom.models.training import TrainingSettings, settings_digest
from tickloom.operators.charts import ChartSpec
from tickloom.operators.evaluation import roc_areas, yearly_report
from tickloom.operators.portfolio import Portfolios
from tickloom.operators.samples import (
    before_embargo,
    filter_usable_samples,
    with_targets,
)
from tickloom.operators.sequences import CHANNELS, SCALINGS
from tickloom.operators.signals import join_returns
from tickloom.plans.backtests import ALL_DELAYS, run_delayed_backtests
from tickloom.plans.datasets import standardized_sequences
from tickloom.plans.experiments import (
    ALL_YEARS,
    TARGETS,
    CompressedSpec,
    Experiment,
    SequenceSpec,
    Study,
    by_id,
)
from tickloom.plans.markets import cn_market, us_market
from tickloom.plans.parallel import run_concurrently
from tickloom.sources.store import Workspace, materialize, scratch_scope

QUICK_SETTINGS = TrainingSettings(
    channels=2, learning_rate=5e-3, batch_size=64, replicas=3, head_start=0.1
)
QUICK_SEQUENCE_SETTINGS = replace(QUICK_SETTINGS, channels=8, batch_size=32)
QUICK_GRID_SETTINGS = replace(QUICK_SETTINGS, batch_size=32)

WEEKLY_CHART_EXPERIMENT = Experiment("I5R5", ChartSpec(5))

_CLASSIFICATION_COLUMNS = {"label": "int(actual)", "up_prob": "forecast"}


def _us_study(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: TrainingSettings
) -> Study:
    """Create a study backed by the persisted US panel, for jobs that read the panel more than once."""
    workspace = Workspace(spark, out_dir)
    return Study(us_market(spark, data_dir).stored_in(workspace), settings, workspace)


def _with_model_metadata(
    df: DataFrame, model_metadata: Sequence[tuple], metadata_schema: str
) -> DataFrame:
    """Join model metadata on ``model_id``. Each tuple holds a model ID, then the ``metadata_schema`` values."""
    return create_small_df(
        df.sparkSession, model_metadata, f"model_id string, {metadata_schema}"
    ).join(df, "model_id")


def train_chart_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train an ensemble on in-sample 5-day US charts and forecast the probability of a weekly gain out of sample."""
    study = Study(us_market(spark, data_dir), settings, Workspace(spark, out_dir))
    return select_columns(
        study.forecast([WEEKLY_CHART_EXPERIMENT]),
        "stock_id",
        "date",
        **_CLASSIFICATION_COLUMNS,
    )


def train_sequence_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = QUICK_SEQUENCE_SETTINGS,
) -> DataFrame:
    """Train a 1D CNN ensemble on in-sample 20-day Chinese market sequences and forecast out of sample."""
    study = Study(cn_market(spark, data_dir), settings, Workspace(spark, out_dir))
    return select_columns(
        study.forecast([Experiment("S20R5", SequenceSpec(20))]),
        "stock_id",
        "date",
        **_CLASSIFICATION_COLUMNS,
    )


def train_return_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train 5-day chart regression ensembles on the next week's raw and volatility-adjusted returns."""
    study = Study(us_market(spark, data_dir), settings, Workspace(spark, out_dir))
    experiments = [
        Experiment(f"I5R5_{target}", ChartSpec(5), target=target)
        for target in TARGETS
        if target != "label"
    ]
    forecasts = study.forecast(experiments)
    with scratch_scope():
        study.measure(study.with_returns(forecasts), by_id(experiments))
    return forecasts.selectExpr("target", "stock_id", "date", "actual", "forecast")


def experiment_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    look_backs: Sequence[int] = (5, 20),
    horizons: Sequence[int] = (5, 20),
    settings: TrainingSettings = QUICK_GRID_SETTINGS,
) -> DataFrame:
    """Train, score, evaluate and backtest a US chart ensemble for each combination of look-back and horizon."""
    grid = [
        (f"I{days}R{horizon}", days, horizon)
        for days in look_backs
        for horizon in horizons
    ]
    experiments = [
        Experiment(model_id, ChartSpec(days), get_frequency_for_horizon(horizon).name)
        for model_id, days, horizon in grid
    ]
    results = _us_study(spark, data_dir, out_dir, settings).run(experiments)
    return _with_model_metadata(results, grid, "ws int, pw int").drop(
        "model_id", "train_samples"
    )


def architecture_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    look_back: int = 20,
    horizon: int = 20,
    settings: TrainingSettings = QUICK_GRID_SETTINGS,
) -> DataFrame:
    """Train, score and backtest ablation variants that each change one aspect of the baseline architecture."""
    experiments = [
        Experiment(
            variant,
            ChartSpec(look_back),
            get_frequency_for_horizon(horizon).name,
            architecture=architecture,
        )
        for variant, architecture in build_ablation_variants(
            build_chart_architecture(look_back, settings.channels)
        ).items()
    ]
    workspace = Workspace(spark, out_dir).folder(f"variants/I{look_back}R{horizon}")
    results = Study(us_market(spark, data_dir), settings, workspace).run(experiments)
    return results.withColumnRenamed("model_id", "variant")


def cn_chart_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    look_back: int = 5,
    horizon: int = 5,
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train a chart ensemble directly on Chinese market data, then evaluate and backtest it out of sample."""
    experiment = Experiment(
        f"I{look_back}R{horizon}",
        ChartSpec(look_back),
        get_frequency_for_horizon(horizon).name,
    )
    workspace = Workspace(spark, out_dir)
    return Study(
        cn_market(spark, data_dir).with_stored_bars(workspace), settings, workspace
    ).run([experiment])


def training_filter_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    largest_stocks: int | None = None,
    move_percentile: float = 25,
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Compare training on all samples, large caps only and large moves only, testing each model on all US stocks.

    ``largest_stocks`` defaults to one third of the median yearly stock count.
    """
    study = _us_study(spark, data_dir, out_dir, settings)
    if largest_stocks is None:
        yearly_counts = aggregate(
            study.market.panel, ["year"], stocks="count(DISTINCT stock_id)"
        )
        largest_stocks = (
            yearly_counts.selectExpr("int(ceil(median(stocks) / 3))").first()[0] or 1
        )
    experiments = [
        Experiment("all_samples", ChartSpec(5)),
        Experiment(
            f"largest_{largest_stocks}_stocks",
            ChartSpec(5),
            largest_stocks=largest_stocks,
        ),
        Experiment(
            f"moves_above_percentile_{move_percentile}",
            ChartSpec(5),
            move_percentile=move_percentile,
        ),
    ]
    return study.run(experiments)


def walk_forward_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[tuple[tuple[int, int], tuple[int, int]]] = tuple(
        ((year - 2, year - 1), (year - 2, year)) for year in (2023, 2024, 2025)
    ),
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Retrain the weekly chart ensemble for each test year, and score it both in and out of sample.

    Each entry in ``runs`` is a ``(train_years, score_years)`` pair of inclusive ``(first, last)`` year ranges.
    """
    study = _us_study(spark, data_dir, out_dir, settings)
    experiments = [
        Experiment(
            f"I5R5_for_{train_years[1] + 1}",
            ChartSpec(5),
            train_years=tuple(train_years),
            score_years=tuple(score_years),
        )
        for train_years, score_years in runs
    ]
    test_years = [
        (experiment.model_id, experiment.train_years[1] + 1)
        for experiment in experiments
    ]
    forecasts = _with_model_metadata(
        study.forecast(experiments).where("train_samples >= 2"),
        test_years,
        "test_year int",
    )
    with scratch_scope():
        signals = study.with_returns(forecasts)
        study.report(signals, by_id(experiments))
        study.results.save(
            "walk_forward_report",
            yearly_report(signals, ["test_year"], "test_year"),
            file_format="csv",
        )
    return select_columns(
        forecasts,
        "test_year",
        "stock_id",
        "date",
        "in_sample",
        **_CLASSIFICATION_COLUMNS,
    )


def delayed_label_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delays: Sequence[int] = (1, 5),
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Train weekly chart ensembles on returns delayed by ``delays`` days; backtest each with and without its delay."""
    experiments = [
        Experiment(f"I5R5_delay{delay}", ChartSpec(5), delay=delay) for delay in delays
    ]
    study = _us_study(spark, data_dir, out_dir, settings)
    forecasts = study.forecast(experiments)
    with scratch_scope():
        signals = study.with_returns(forecasts)
        study.measure(signals, by_id(experiments))
        delayed_returns = study.market.return_table(study.workspace, delays=ALL_DELAYS)
        delay_filter = "delay = 0 OR model_id = 'I5R5_delay' || delay"
        run_delayed_backtests(
            signals,
            delayed_returns,
            ALL_DELAYS,
            study.results.folder("backtests/delayed"),
            delay_filter,
        )
    enriched_df = _with_model_metadata(
        forecasts,
        [(experiment.model_id, experiment.delay) for experiment in experiments],
        "delay int",
    )
    return select_columns(
        enriched_df,
        "delay",
        "stock_id",
        "date",
        delayed_ret="target_ret",
        **_CLASSIFICATION_COLUMNS,
    )


def long_horizon_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = (65, 260),
    trading_freq: str = "month",
    settings: TrainingSettings = QUICK_GRID_SETTINGS,
) -> DataFrame:
    """Train 60-day chart ensembles on quarterly and yearly returns, then score and rebalance at ``trading_freq``."""
    experiments = [
        Experiment(f"I60R{horizon}", ChartSpec(60), trading_freq, horizon=horizon)
        for horizon in horizons
    ]
    study = _us_study(spark, data_dir, out_dir, settings)
    join_keys = ["model_id", "stock_id", "date"]
    signals = study.with_returns(
        study.forecast(experiments).where("train_samples >= 2")
    )
    study.report(signals, by_id(experiments))
    buckets = (
        Portfolios.form(signals, ["model_id"]).holdings().select(*join_keys, "bucket")
    )
    enriched_df = _with_model_metadata(
        signals,
        [(experiment.model_id, experiment.horizon) for experiment in experiments],
        "pw int",
    )
    return select_columns(
        enriched_df.join(buckets, join_keys, "left"),
        *(
            "pw",
            "stock_id",
            "date",
            "train_samples",
            "train_mean AS train_up_share",
            "next_ret",
            "up_prob",
            "bucket",
        ),
    )


def compressed_chart_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spans: Sequence[int] = (20, 60),
    settings: TrainingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Compare retraining with direct transfer of the weekly 5-day ensemble on long histories compressed to five bars."""
    source_by_regime = {"retrain": None, "transfer": WEEKLY_CHART_EXPERIMENT}
    model_metadata = [
        (f"C{span}_{regime}", span, regime)
        for span in spans
        for regime in source_by_regime
    ]
    experiments = [
        Experiment(
            model_id,
            CompressedSpec(span),
            get_frequency_for_horizon(span).name,
            score_years=ALL_YEARS,
            source=source_by_regime[regime],
        )
        for model_id, span, regime in model_metadata
    ]
    study = _us_study(spark, data_dir, out_dir, settings)
    forecasts = with_columns(
        study.forecast(experiments), forecast="IF(train_samples >= 2, forecast, NULL)"
    )
    with scratch_scope():
        study.report(
            study.with_returns(forecasts.where("forecast IS NOT NULL")),
            by_id(experiments),
        )
    enriched_df = _with_model_metadata(
        forecasts, model_metadata, "span int, regime string"
    )
    return select_columns(
        enriched_df,
        "span",
        "regime",
        "stock_id",
        "date",
        "in_sample",
        **_CLASSIFICATION_COLUMNS,
    )


@scratch_scope()
def sequence_scaling_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scalings: Sequence[str] = SCALINGS,
    look_backs: Sequence[int] = LOOK_BACKS,
    horizons: Sequence[int] = (5, 20, 60),
    settings: TrainingSettings = QUICK_SEQUENCE_SETTINGS,
) -> DataFrame:
    """Compare 1D CNN ensembles with logistic regression baselines on US sequences for each scaling method."""
    study = _us_study(spark, data_dir, out_dir, settings)
    freq_by_horizon = {
        horizon: get_frequency_for_horizon(horizon).name for horizon in sorted(horizons)
    }
    model_metadata = [
        (
            f"{kind}_{scaling}_{days}_{freq_by_horizon[horizon]}",
            kind,
            scaling,
            days,
            horizon,
        )
        for kind, scaling, days, horizon in itertools.product(
            ("cnn1d", "linear"), scalings, look_backs, horizons
        )
    ]
    cnn_experiments = [
        Experiment(model_id, SequenceSpec(days, scaling), freq_by_horizon[horizon])
        for model_id, kind, scaling, days, horizon in model_metadata
        if kind == "cnn1d"
    ]
    cnn_forecasts = study.forecast(cnn_experiments)
    linear_forecasts = run_concurrently(
        spark,
        lambda days: _logit_forecasts(
            study, days, [*freq_by_horizon.values()], scalings
        ),
        look_backs,
    )
    signals = study.with_returns(
        union_all(
            [cnn_forecasts.select(linear_forecasts[0].columns), *linear_forecasts]
        )
    )

    auc_df = roc_areas(
        with_columns(signals, label="int(actual)"), ["model_id", "train_samples"]
    ).where("train_samples >= 2")
    results = study.report(
        signals, {model_id: attributes for model_id, *attributes in model_metadata}
    ).join(auc_df, "model_id")
    comparison_df = _with_model_metadata(
        results, model_metadata, "model_kind string, scaling string, ws int, pw int"
    ).selectExpr(
        *(
            "model_kind",
            "scaling",
            "ws",
            "pw",
            "weighting",
            "train_samples",
            "samples",
            "periods",
            "roc_area",
        ),
        *("ann_ret", "ann_std", "sharpe"),
    )
    return study.results.save("scaling_comparison", comparison_df, file_format="csv")


def _logit_forecasts(
    study: Study, days: int, freqs: Sequence[str], scalings: Sequence[str]
) -> DataFrame:
    """Load or build out-of-sample logistic regression forecasts per scaling and frequency, in the CNN forecast format."""
    workspace = study.workspace.folder(
        f"{study.market.name}/linear/{days}/{settings_digest(freqs, list(scalings))}"
    )
    model_ids = [
        f"linear_{scaling}_{days}_{freq}" for scaling in scalings for freq in freqs
    ]

    def fit_and_score() -> DataFrame:
        samples = filter_usable_samples(
            standardized_sequences(study.market, days, freqs, scalings, study.workspace)
        )
        derived_columns = {
            "model_id": f"concat('linear_', scaling, '_{days}_', freq)",
            "trained": before_embargo(),
        }
        features_df = select_columns(
            with_targets(samples),
            "freq",
            "year",
            "stock_id",
            "date",
            "label",
            *CHANNELS,
            **derived_columns,
        )
        features_df = materialize(features_df)
        models = workspace.table("models").read_or_build(
            lambda: fit_linear_models(features_df, days, model_ids, key="model_id")
        )
        train_counts = aggregate(
            features_df, ["model_id"], train_samples="count_if(trained)"
        )
        logit_models = broadcast(
            models.where("method = 'logit'").join(train_counts, "model_id")
        )
        return select_columns(
            score_linear_models(
                features_df.where(out_of_sample()), logit_models, "model_id"
            ),
            *("model_id", "year", "freq", "stock_id", "date", "train_samples"),
            target="'label'",
            in_sample="trained",
            actual="double(label)",
            forecast="score",
        )

    return (
        workspace.table("signals", "model_id", "year")
        .read_or_build(fit_and_score)
        .drop("year")
    )


def linear_baseline_signal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 5
) -> DataFrame:
    """Fit and score linear and logistic regression baselines on weekly US sequences for each scaling method."""
    market = us_market(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    labelled_df = with_targets(
        filter_usable_samples(
            standardized_sequences(market, days, ["week"], list(SCALINGS), workspace)
        )
    )
    features_df = materialize(
        select_columns(
            labelled_df,
            "scaling",
            "stock_id",
            "date",
            "label",
            *CHANNELS,
            trained=before_embargo(),
        )
    )
    baseline_workspace = workspace.folder(f"US/linear/{days}")
    models = baseline_workspace.save(
        "models", fit_linear_models(features_df, days, list(SCALINGS)).coalesce(1)
    )
    strategy_keys = ["scaling", "method"]
    scored_df = score_linear_models(features_df, models).selectExpr(
        *strategy_keys, "stock_id", "date", "trained", "label", "score"
    )
    scores = baseline_workspace.save("scores", scored_df)
    signals = with_columns(
        scores.where(out_of_sample()), freq="'week'", up_prob="score"
    )
    decile_returns = Portfolios.form(
        join_returns(signals, market.return_table(workspace)), strategy_keys
    ).returns()
    baseline_workspace.table(
        "returns", *strategy_keys, "weighting", file_format="csv"
    ).write(decile_returns)
    return scores
