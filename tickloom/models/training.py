"""Data-parallel training of network ensembles, with results independent of cluster size.

Each dataset is hash-partitioned by sample key into shards (the ``portion`` column). For each shard, every member
distributes its training samples across a fixed number of replicas. Each replica resumes from the member's weights and
Adam state, and Spark averages both, weighted by sample count. Tasks are stateless and only run replicas, so neither
the task count nor a task failure affects the result.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)

from tickloom.functions.arrays import (
    iter_consecutive_groups,
    raise_mmap_threshold,
    pack_singles,
)
from tickloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    create_small_df,
    repartition_for_compute,
    union_all,
)
from tickloom.models.architecture import Architecture
from tickloom.models.network import (
    Tensors,
    fold_normalization,
    gradients,
    head_input,
    input_reader,
)
from tickloom.models.scoring import predict_member_outputs
from tickloom.models.weights import (
    TENSOR_SCHEMA,
    Ensemble,
    from_vector,
    group_by_size_limit,
    initialize_tensors,
    load_ensembles,
    group_models_for_loading,
    to_vector,
)
from tickloom.operators.evaluation import (
    CONFUSION_RATES,
    LOSSES,
    confusion_counts,
    member_summary,
    sample_loss_sql,
)
from tickloom.operators.reduce import BLOCK_SCHEMA, vector_to_blocks, sum_blocks
from tickloom.operators.samples import with_training_flags
from tickloom.plans.parallel import STEPS_AT_ONCE, run_concurrently
from tickloom.sources.store import (
    Table,
    Workspace,
    materialize,
    scoped_broadcast,
    scratch_scope,
)

# Session config: the maximum number of tasks that run the replicas of a pass. Each dataset gets at least one.
TRAINING_TASKS = "spark.tickloom.training.tasks"

_METRICS = ("loss", *CONFUSION_RATES)
_STORED_SCHEMA = (
    f"{TENSOR_SCHEMA}, member_key string, train_samples bigint, train_mean double, best_epoch int, "
    + ", ".join(f"{name} double" for name in _METRICS)
)

# The maximum total number of weights in a group of members that are trained together.
_WEIGHTS_PER_WAVE = 1 << 24

# Training flags are stored as a string with one digit per member, which is much faster to read than an array.
_IS_TRAIN_SQL = "(substr(trains, split + 1, 1) = '1')"

_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
_NORM_MOMENTUM = 0.1


def settings_digest(*settings: object) -> str:
    """Return a short hash of the settings, so that results are never reused across different settings."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:10]


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for ensemble training.

    ``channels`` is the width of the first block. A member stops ``patience`` epochs after its lowest
    validation loss, or after ``max_epochs``; without that limit, it also stops at 100% validation accuracy.
    ``loss`` applies to classifiers; regressions use the squared error. The ``replicas`` of a member are averaged
    after at most about ``samples_per_update`` samples of the dataset. More replicas increase parallelism but take
    fewer sequential steps; a single replica is plain Adam. ``head_start`` scales the head's random initial weights;
    at full scale, a short run spends most of its steps unlearning them.
    """

    members: int = 5
    channels: int = 64
    learning_rate: float = 1e-5
    batch_size: int = 128
    max_epochs: int | None = 50
    patience: int = 2
    train_share: float = 0.7
    weight_decay: float = 0.0
    loss: str = "cross_entropy"
    hinge_margin: float = 1.0
    replicas: int = 8
    samples_per_update: int = 100_000
    head_start: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"unknown loss {self.loss!r}; choose from {', '.join(LOSSES)}"
            )
        if not 0 < self.train_share < 1:
            raise ValueError("training needs samples on both sides of the split")
        if (
            min(
                self.replicas,
                self.samples_per_update,
                1 if self.max_epochs is None else self.max_epochs,
            )
            < 1
        ):
            raise ValueError(
                "training needs at least one epoch, one replica and one sample per update"
            )

    @property
    def name(self) -> str:
        return f"settings-{settings_digest(self)}"


@dataclass(frozen=True)
class ModelPlan:
    """A model to train on the samples of one ``dataset``, whose name must change whenever its definition does.

    If ``source`` is set, each member of that ensemble has its blocks frozen and only a new head is trained.
    """

    model_id: str
    architecture: Architecture
    dataset: str
    source: Ensemble | None = None

    def key(self, settings: TrainingSettings) -> str:
        """Return the storage key: the model id plus a hash of everything that determines its weights."""
        source_digest = self.source.digest if self.source else None
        return f"{self.model_id}-{settings_digest(self.architecture, self.dataset, source_digest, settings)}"


@dataclass(frozen=True)
class TrainedModels:
    """Trained models. Their weights stay in the store until a model, or one of the ``groups``, is loaded.

    ``training_sets`` holds each model's sample count (``train_samples``) and target mean (``train_mean``).
    """

    weights: DataFrame
    architectures: Mapping[str, Architecture]
    groups: Sequence[Sequence[str]]
    training_sets: Mapping[str, Row]

    def load(self, model_ids: Iterable[str]) -> dict[str, Ensemble]:
        return load_ensembles(
            self.weights,
            {model_id: self.architectures[model_id] for model_id in model_ids},
        )

    def __getitem__(self, model_id: str) -> Ensemble:
        return self.load([model_id])[model_id]


@scratch_scope()
def train_ensembles(
    samples: DataFrame,
    plans: Sequence[ModelPlan],
    settings: TrainingSettings,
    workspace: Workspace,
) -> TrainedModels:
    """Train all members that are not already stored in the workspace.

    ``samples`` needs ``dataset``, ``stock_id``, ``date``, ``target`` and the networks' inputs. A member's
    best weights and validation metrics are committed as soon as it stops. The job fails if a member diverges.
    """
    store = workspace.table("members", "member_key")
    members = _create_members(plans, settings)
    sizes = {
        plan.model_id: plan.architecture.size
        * sum(member.plan is plan for member in members)
        for plan in plans
    }
    groups = group_models_for_loading(sizes)
    completed_keys = store.parts()
    if pending := [member for member in members if member.key not in completed_keys]:
        portions = _write_partitioned_samples(
            _with_splits(samples, pending, settings), pending
        )
        for member_group in group_by_size_limit(
            {member: member.network.size for member in pending}, _WEIGHTS_PER_WAVE
        ):
            _train_together(portions, member_group, settings, store)
    keys = [member.key for member in members]
    weights_df = (
        store.read(keys)
        if keys
        else create_small_df(workspace.spark, [], _STORED_SCHEMA)
    )
    metrics_df = weights_df.where("tensor_name = 'head.bias'")
    summary_df = member_summary(
        metrics_df.select("model_id", "member_no", "best_epoch", *_METRICS)
    )
    workspace.table("validation", file_format="csv").write(summary_df)
    training_sets = {
        row.model_id: row
        for row in metrics_df.select(
            "model_id", "train_samples", "train_mean"
        ).collect()
    }
    return TrainedModels(
        weights_df,
        {plan.model_id: plan.architecture for plan in plans},
        groups,
        training_sets,
    )


@scratch_scope()
def validate_sources(
    samples: DataFrame, plans: Sequence[ModelPlan], settings: TrainingSettings
) -> DataFrame:
    """Evaluate each plan's unmodified source members on the validation splits that their new heads would use."""
    members = _create_members(plans, settings)
    networks = {
        m.key: Ensemble(m.plan.architecture, {0: m.source_tensors}) for m in members
    }
    metrics = (
        _validate(
            repartition_for_compute(_with_splits(samples, members, settings)),
            members,
            networks,
        )
        if members
        else {}
    )
    rows = [
        (m.plan.model_id, m.number, *metrics[m.key][1:])
        for m in members
        if m.key in metrics
    ]
    schema = "model_id string, member_no int, " + ", ".join(
        f"{name} double" for name in _METRICS
    )
    return member_summary(create_small_df(samples.sparkSession, rows, schema))


class _MemberState:
    """The training state of one ensemble member, held on the driver between passes.

    ``state`` is a flat vector of the trainable weights, Adam's first and second moments, and the step count.
    """

    def __init__(self, plan: ModelPlan, number: int, settings: TrainingSettings):
        self.plan = plan
        self.number = number
        self.dataset = plan.dataset
        self.key = f"{plan.key(settings)}-{number}"
        self.settings = (
            replace(settings, loss="squared_error")
            if plan.architecture.outputs == 1
            else settings
        )
        self.network = plan.architecture.head if plan.source else plan.architecture
        self.source_tensors = plan.source.members[number] if plan.source else {}
        self.samples = 0
        self.target_mean = None
        self.target_scale = 1.0
        self.state = np.empty(0, np.float32)
        self.best_tensors: Tensors = {}
        self.best_epoch = 0
        self.best_metrics: Row | None = None

    @property
    def portions(self) -> int:
        return math.ceil(self.samples / self.settings.samples_per_update)

    def learn_about(self, dataset: Row) -> None:
        self.samples, self.target_mean = dataset.samples, dataset.mean
        # Scale regression targets to unit variance, so that one learning rate suits returns of any scale.
        if self.network.outputs == 1:
            self.target_scale = float(np.float32(dataset.deviation)) or 1.0

    def start(self) -> None:
        tensors = initialize_tensors(
            self.network, np.random.default_rng([self.settings.seed, self.number])
        )
        # Fitting only the head is a convex problem, so it needs no random initialization.
        tensors["head.weight"] *= 0 if self.plan.source else self.settings.head_start
        self.state = np.pad(
            to_vector(self.network, tensors), (0, 2 * self.network.size + 1)
        )

    def fixed_blocks(self) -> tuple[Architecture, Tensors] | None:
        """Return the frozen source network that feeds the head, or None if the whole network is trained."""
        if not self.plan.source:
            return None
        float32_tensors = {
            name: tensor.astype(np.float32)
            for name, tensor in self.source_tensors.items()
        }
        return fold_normalization(self.plan.architecture, float32_tensors)

    def in_target_units(self) -> Tensors:
        """Return all current tensors, including frozen blocks, with the head rescaled to the target's units."""
        tensors = self.source_tensors | from_vector(
            self.network, self.state[: self.network.size].copy()
        )
        return tensors | {
            name: tensors[name] * self.target_scale
            for name in ("head.weight", "head.bias")
        }

    def stops_after(self, epoch: int, metrics: Row | None) -> bool:
        """Record an epoch's validation metrics (None for an empty dataset) and return whether to stop training."""
        if metrics is not None and not math.isfinite(metrics.loss):
            raise FloatingPointError(
                f"member {self.number} of {self.plan.model_id} has a loss that is not finite"
            )
        if self.best_metrics is None or metrics.loss < self.best_metrics.loss:
            self.best_epoch, self.best_metrics, self.best_tensors = (
                epoch,
                metrics,
                self.in_target_units(),
            )
        if metrics is None or epoch - self.best_epoch >= self.settings.patience:
            return True
        if self.settings.max_epochs is None:
            # At 100% validation accuracy, the loss decreases indefinitely as the weights grow.
            return (
                self.network.outputs == 2
                and metrics.accuracy == 1
                and epoch >= self.settings.patience
            )
        return epoch + 1 == self.settings.max_epochs

    def finish(self) -> list[tuple]:
        """Return the rows to store and release the weights, so that only one group of members is ever in memory."""
        metrics = [
            self.best_metrics[name] if self.best_metrics else None for name in _METRICS
        ]
        metadata = (self.key, self.samples, self.target_mean, self.best_epoch, *metrics)
        tensors, self.best_tensors, self.state = (
            self.best_tensors,
            {},
            np.empty(0, np.float32),
        )
        member_id = (self.plan.model_id, self.number)
        return [
            (*member_id, name, tensor.shape, tensor.ravel(), *metadata)
            for name, tensor in tensors.items()
        ]


def _create_members(
    plans: Sequence[ModelPlan], settings: TrainingSettings
) -> list[_MemberState]:
    if len({plan.model_id for plan in plans}) < len(plans):
        raise ValueError("models that are trained together need different ids")
    for plan in plans:
        if plan.source and (
            missing := set(range(max(plan.source.members))) - plan.source.members.keys()
        ):
            raise ValueError(
                f"the source of {plan.model_id} lacks the member(s) {sorted(missing)}"
            )
    return [
        _MemberState(plan, number, settings)
        for plan in plans
        for number in (plan.source.members if plan.source else range(settings.members))
    ]


def _with_splits(
    samples: DataFrame, members: Sequence[_MemberState], settings: TrainingSettings
) -> DataFrame:
    """Return the members' samples with a hash of the sample key (``place``) and training flags (``trains``)."""
    input_cols = sorted(
        {name for member in members for name in member.plan.architecture.input_columns}
    )
    filtered_df = samples.where(
        col("dataset").isin(sorted({member.dataset for member in members}))
    )
    # Networks train in float32, and a binary column is much faster to transfer than an array column.
    pack_udf = arrow_udf(pack_singles, "binary")
    array_cols = [
        name
        for name, dtype in filtered_df.dtypes
        if name in input_cols and dtype.startswith("array")
    ]
    packed_df = filtered_df.withColumns(
        {name: pack_udf(expr(f"CAST({name} AS array<float>)")) for name in array_cols}
    )
    df = select_columns(
        packed_df, "dataset", "stock_id", "date", *input_cols, target="double(target)"
    )
    df = materialize(df)
    stats_df = aggregate(
        df,
        ["dataset"],
        samples="count(*)",
        mean="avg(target)",
        deviation="stddev_pop(target)",
    )
    for row, member in itertools.product(stats_df.collect(), members):
        if row.dataset == member.dataset:
            member.learn_about(row)
    num_splits = max(member.number for member in members) + 1
    flagged_df = with_training_flags(
        df, num_splits, settings.train_share, settings.seed, ["dataset"]
    )
    flags_sql = "array_join(CAST(CAST(trains AS array<int>) AS array<string>), '')"
    return select_columns(
        flagged_df,
        "dataset",
        "target",
        *input_cols,
        trains=flags_sql,
        place="xxhash64(date, stock_id)",
    )


def _write_partitioned_samples(
    flagged_df: DataFrame, members: Sequence[_MemberState]
) -> DataFrame:
    """Write samples partitioned by dataset and shard for partition pruning, with a bounded file count per shard."""
    spark = flagged_df.sparkSession
    shard_counts = {member.dataset: max(member.portions, 1) for member in members}
    total_shards = sum(shard_counts.values())
    files_per_shard = math.ceil(
        2 * spark.sparkContext.defaultParallelism / total_shards
    )
    layout = zip(
        shard_counts,
        shard_counts.values(),
        itertools.accumulate(shard_counts.values(), initial=0),
    )
    layout = broadcast(
        create_small_df(spark, layout, "dataset string, portions int, earlier int")
    )
    df = with_columns(
        flagged_df.join(layout, "dataset"),
        shelf="xxhash64(dataset)",
        portion="int(pmod(place, portions))",
    )
    file_id = expr(
        f"int((earlier + portion) * {files_per_shard} + pmod(place >> 32, {files_per_shard}))"
    )
    df = df.repartitionById(total_shards * files_per_shard, file_id).drop(
        "portions", "earlier"
    )
    return materialize(df, partition_by=["shelf", "portion"])


def _filter_by_dataset(portions: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's stored samples. The partition value is a hash, since not every name is path-safe."""
    return portions.where(
        (col("shelf") == xxhash64(lit(dataset))) & (col("dataset") == dataset)
    )


def _replicate_per_member(
    rows: DataFrame, members: Sequence[_MemberState]
) -> DataFrame:
    """Explode each sample into one row per member of its dataset, with that member's key as ``model_id``."""
    by_dataset: dict[str, list[dict]] = {}
    for job, member in enumerate(members):
        by_dataset.setdefault(member.dataset, []).append(
            {"model_id": member.key, "job": job, "split": member.number}
        )
    # Use a map literal, because joining a lookup table would add a broadcast job to every pass.
    member_map = from_json(
        lit(json.dumps(by_dataset)),
        "map<string, array<struct<model_id string, job int, split int>>>",
    )
    return rows.where(col("dataset").isin(list(by_dataset))).select(
        "*", inline(member_map[col("dataset")])
    )


def _train_together(
    portions: DataFrame,
    active: list[_MemberState],
    settings: TrainingSettings,
    store: Table,
) -> None:
    for member in active:
        member.start()
    for epoch in itertools.count():
        run_concurrently(
            store.spark,
            partial(_run_epoch, portions, settings, epoch),
            _split_into_concurrent_groups(active),
        )
        networks = {
            member.key: Ensemble(
                member.plan.architecture, {0: member.in_target_units()}
            )
            for member in active
        }
        metrics = _validate(portions, active, networks)
        if stopped := [
            member
            for member in active
            if member.stops_after(epoch, metrics.get(member.key))
        ]:
            weights_df = create_small_df(
                store.spark,
                (row for member in stopped for row in member.finish()),
                _STORED_SCHEMA,
            )
            store.write_parts(
                weights_df.repartition("member_key"), (member.key for member in stopped)
            )
        if not (active := [member for member in active if member not in stopped]):
            return


def _split_into_concurrent_groups(
    members: Sequence[_MemberState],
) -> list[Sequence[_MemberState]]:
    """Split members into groups that run an epoch independently, so that computation overlaps with averaging."""
    num_groups = min(
        len(members), STEPS_AT_ONCE, max(1, *(member.portions for member in members))
    )
    return [
        members[len(members) * i // num_groups : len(members) * (i + 1) // num_groups]
        for i in range(num_groups)
    ]


def _run_epoch(
    portions: DataFrame,
    settings: TrainingSettings,
    epoch: int,
    members: Sequence[_MemberState],
) -> None:
    sort_keys = np.random.default_rng([settings.seed, epoch]).random(
        max(member.portions for member in members)
    )
    # A member's cores are idle while its next pass is prepared, so the passes of an epoch reuse one query.
    distribute = cache(partial(_distribute_samples, portions, settings, epoch))
    for shard in np.argsort(sort_keys).tolist():
        shard_members = tuple(member for member in members if shard < member.portions)
        _update(
            distribute(shard_members).where(f"portion = {shard}"),
            shard_members,
            settings,
            (epoch, shard),
        )


@scratch_scope()
def _validate(
    rows: DataFrame, members: Sequence[_MemberState], networks: Mapping[str, Ensemble]
) -> dict[str, Row]:
    """Compute the loss and confusion rates of each member's network on its validation split."""
    validation_df = _replicate_per_member(rows, members).where(f"NOT {_IS_TRAIN_SQL}")
    outputs_df = predict_member_outputs(validation_df, networks, np.float32)
    jobs_by_loss: dict[str, list[int]] = {}
    for job, member in enumerate(members):
        loss_sql = sample_loss_sql(
            member.settings.loss, "output", "target", member.settings.hinge_margin
        )
        jobs_by_loss.setdefault(loss_sql, []).append(job)
    loss = coalesce(
        *(
            when(col("job").isin(jobs), expr(loss_sql))
            for loss_sql, jobs in jobs_by_loss.items()
        )
    )
    count_exprs = confusion_counts("(output > 0)", "(target > 0)")
    counts_df = aggregate(
        outputs_df.withColumn("loss", loss),
        ["model_id"],
        **count_exprs,
        loss="avg(loss)",
    )
    return {
        row.model_id: row
        for row in select_columns(
            counts_df, "model_id", "loss", **CONFUSION_RATES
        ).collect()
    }


@scratch_scope()
def _update(
    dealt: DataFrame,
    members: Sequence[_MemberState],
    settings: TrainingSettings,
    pass_id: tuple[int, int],
) -> None:
    """Train each replica on its assigned samples in a new random order, then average the states per member."""
    spark = dealt.sparkSession
    num_replicas = settings.replicas
    broadcast_states = scoped_broadcast(
        spark, [(member.state, member.fixed_blocks()) for member in members]
    )
    jobs = [
        (member.network, member.settings, member.number, member.target_scale)
        for member in members
    ]

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for global_replica_id, samples in iter_consecutive_groups(batches, "seat"):
            job, replica = divmod(global_replica_id, num_replicas)
            network, member_settings, number, target_scale = jobs[job]
            rng = np.random.default_rng([settings.seed, number, *pass_id, replica])
            state, frozen_blocks = broadcast_states.value[job]
            state = _run_adam_steps(
                network,
                member_settings,
                state,
                samples.sort_by("place"),
                target_scale,
                rng,
                frozen_blocks,
            )
            yield vector_to_blocks(job, len(samples) * np.append(state, 1.0))

    num_values = num_replicas * sum(len(member.state) + 1 for member in members)
    for job, weighted_sum in sum_blocks(
        dealt.mapInArrow(train_replicas, BLOCK_SCHEMA), num_values
    ).items():
        members[job].state = (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)


def _distribute_samples(
    portions: DataFrame,
    settings: TrainingSettings,
    epoch: int,
    members: Sequence[_MemberState],
) -> DataFrame:
    """Union :func:`_shares` over the members' datasets. Each pass filters to one ``portion`` before the scan."""
    datasets = dict.fromkeys(member.dataset for member in members)
    return union_all(
        _shares(portions, members, dataset, settings, epoch) for dataset in datasets
    )


def _shares(
    portions: DataFrame,
    members: Sequence[_MemberState],
    dataset: str,
    settings: TrainingSettings,
    epoch: int,
) -> DataFrame:
    """Assign a dataset's training samples a global replica id (``seat``), colocating each replica's rows in one task.

    Shard size is bounded, so every task reads the whole shard and filters it to its own replicas. A shuffle would
    write each sample to disk again for every member and epoch.
    """
    spark = portions.sparkSession
    num_replicas = settings.replicas
    by_job = {
        job: member for job, member in enumerate(members) if member.dataset == dataset
    }
    replicas = [
        {"seat": job * num_replicas + i, "split": by_job[job].number}
        for job in by_job
        for i in range(num_replicas)
    ]
    max_tasks = int(
        spark.conf.get(TRAINING_TASKS, None)
        or 2 * spark.sparkContext.defaultParallelism
    )
    num_tasks = min(len(replicas), max(max_tasks * len(by_job) // len(members), 1))
    assignments_json = json.dumps(
        [replicas[task::num_tasks] for task in range(num_tasks)]
    )
    replicas_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        f"inline(from_json('{assignments_json}', 'array<array<struct<seat int, split int>>>')[int(id)])"
    )
    hash_sql = f"xxhash64(place, split, {settings.seed}L, {epoch})"
    input_cols = sorted(
        {name for member in members for name in member.plan.architecture.input_columns}
    )
    joined_df = (
        _filter_by_dataset(portions, dataset)
        .coalesce(1)
        .crossJoin(replicas_df.hint("shuffle_replicate_nl"))
    )
    assigned_df = joined_df.where(
        f"{_IS_TRAIN_SQL} AND pmod({hash_sql}, {num_replicas}) = seat % {num_replicas}"
    )
    assigned_df = select_columns(
        assigned_df, "portion", "seat", "target", *input_cols, place=hash_sql
    )
    return (
        assigned_df
        if num_tasks == len(replicas)
        else assigned_df.sortWithinPartitions("seat")
    )


def _run_adam_steps(
    network: Architecture,
    settings: TrainingSettings,
    state: np.ndarray,
    samples: pa.Table,
    target_scale: float,
    rng: np.random.Generator,
    frozen_blocks: tuple[Architecture, Tensors] | None = None,
) -> np.ndarray:
    """Run one Adam step per mini-batch and return the updated member state.

    The output of frozen blocks is recomputed for each batch. It is many times the size of a sample and differs by
    member, so it is never stored or shuffled.
    """
    raise_mmap_threshold()
    state, (beta1, beta2) = state.copy(), _ADAM_BETAS
    weights, first_moment, second_moment = state[:-1].reshape(3, -1)
    tensors = from_vector(network, weights)
    flat_grad = np.zeros_like(weights)
    grad_views = from_vector(network, flat_grad)
    (rows,) = samples.combine_chunks().to_batches()
    bounds = (
        np.linspace(0, len(rows), math.ceil(len(rows) / settings.batch_size) + 1)
        .astype(int)
        .tolist()
    )
    read_inputs = input_reader(
        frozen_blocks[0] if frozen_blocks else network, rows, np.float32
    )
    targets = rows["target"].to_numpy() / target_scale
    for batch in itertools.starmap(slice, itertools.pairwise(bounds)):
        loss_grad_fn = partial(loss_slope, settings, targets[batch])
        step = float(state[-1]) + 1
        x = read_inputs(batch)
        momentum = max(_NORM_MOMENTUM, 1 / step)
        if frozen_blocks:
            x = head_input(*frozen_blocks, x)
        for name, grad in gradients(
            network, tensors, x, loss_grad_fn, rng, momentum
        ).items():
            grad_views[name][...] = (
                grad + settings.weight_decay * tensors[name]
                if settings.weight_decay
                else grad
            )
        first_moment += (1 - beta1) * (flat_grad - first_moment)
        second_moment += (1 - beta2) * (flat_grad**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - beta2**step)) + _ADAM_EPSILON
        weights -= (
            settings.learning_rate / (1 - beta1**step) * first_moment / denominator
        )
        state[-1] = step
    return state


def loss_slope(
    settings: TrainingSettings, target: np.ndarray, output: np.ndarray
) -> np.ndarray:
    """Return the gradient of :func:`tickloom.operators.evaluation.sample_loss_sql` with respect to the output."""
    if settings.loss == "squared_error":
        return 2 * (output - target)
    if settings.loss == "hinge":
        sign = 2 * target - 1
        return -sign * (sign * output < settings.hinge_margin) / 2
    residual = (1 + np.tanh(output / 2)) / 2 - target
    return residual / 2 if settings.loss == "kl_divergence" else residual
