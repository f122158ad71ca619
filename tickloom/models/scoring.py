"""Score samples with stored ensembles, evaluating all members in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tickloom.functions.arrays import raise_mmap_threshold, matrix_to_list_column
from tickloom.functions.frames import (
    with_columns,
    with_columns_evaluated_once,
    require_columns,
)
from tickloom.functions.numeric import sigmoid
from tickloom.models.architecture import Architecture
from tickloom.models.network import fold_normalization, input_reader, predict_each
from tickloom.models.weights import Ensemble
from tickloom.sources.store import scoped_broadcast

# Byte budget for a mini-batch's first-layer activations, chosen to keep them in the CPU cache.
_BYTES_PER_STEP = 1 << 19


def _samples_per_step(architecture: Architecture, dtype: type) -> int:
    """Return the mini-batch size, a power of two so that contiguous samples fill whole cache lines."""
    channels, rows, columns = architecture.input_shape
    values_per_sample = (
        max((channels, *architecture.channels[:1]))
        * rows
        * columns
        / architecture.stride
    )
    max_samples = int(_BYTES_PER_STEP / (values_per_sample * np.dtype(dtype).itemsize))
    return 1 << max(max_samples.bit_length() - 1, 3)


@dataclass(frozen=True)
class _BroadcastNetworks:
    """Ensemble members broadcast to the executors. Each scores the rows that match its ``model_id``."""

    columns: list[str]
    dtype: type
    architectures: dict[str, Architecture]
    weights: Broadcast

    def outputs(
        self, arrays: tuple[pa.Array, ...]
    ) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Yield ``(model_id, member_no, row_indices, predictions)``, decoding each input once for all members."""
        raise_mmap_threshold()
        batch = pa.record_batch(list(arrays), names=self.columns)
        for model_id, architecture in self.architectures.items():
            row_indices = pc.indices_nonzero(
                pc.equal(batch["model_id"], model_id)
            ).to_numpy()
            if not len(row_indices):
                continue
            read_inputs = input_reader(
                architecture, batch.take(row_indices), self.dtype
            )
            members, batch_size = self.weights.value[model_id], _samples_per_step(
                architecture, self.dtype
            )
            batch_predictions = [
                predict_each(
                    architecture,
                    members.values(),
                    read_inputs(slice(start, start + batch_size)),
                )
                for start in range(0, len(row_indices), batch_size)
            ]
            for member_no, chunks in zip(members, zip(*batch_predictions)):
                yield model_id, member_no, row_indices, np.concatenate(chunks)


def _broadcast_networks(
    samples: DataFrame, ensembles: Mapping[str, Ensemble], dtype: type
) -> _BroadcastNetworks:
    input_columns = sorted(
        {
            name
            for ensemble in ensembles.values()
            for name in ensemble.architecture.input_columns
        }
    )
    require_columns(samples, ["model_id", *input_columns], "the sample table")
    architectures = {}
    weights = {model_id: {} for model_id in ensembles}
    for model_id, ensemble in ensembles.items():
        for member_no, tensors in ensemble.members.items():
            cast_tensors = {
                name: tensor.astype(dtype) for name, tensor in tensors.items()
            }
            architectures[model_id], weights[model_id][member_no] = fold_normalization(
                ensemble.architecture, cast_tensors
            )
    return _BroadcastNetworks(
        ["model_id", *input_columns],
        dtype,
        architectures,
        scoped_broadcast(samples.sparkSession, weights),
    )


def _with_outputs(
    samples: DataFrame, ensembles: Mapping[str, Ensemble], dtype: type
) -> DataFrame:
    """Add an ``outputs`` array with one (member_no, output) struct per member of the row's model."""
    networks = _broadcast_networks(samples, ensembles, dtype)
    member_numbers = sorted(
        {member_no for ensemble in ensembles.values() for member_no in ensemble.members}
    )

    @arrow_udf("array<double>")
    def score(*arrays: pa.Array) -> pa.Array:
        outputs = np.zeros((len(arrays[0]), len(member_numbers)))
        null_mask = np.ones(outputs.shape, bool)
        for model_id, member_no, row_indices, predictions in networks.outputs(arrays):
            if not np.isfinite(predictions).all():
                raise FloatingPointError(
                    f"member {member_no} of {model_id} gives an output that is not finite"
                )
            (
                outputs[row_indices, member_numbers.index(member_no)],
                null_mask[row_indices, member_numbers.index(member_no)],
            ) = (predictions, False)
        return matrix_to_list_column(outputs, null_mask)

    member_numbers_sql = (
        f"CAST(array({', '.join(map(str, member_numbers))}) AS array<int>)"
    )
    entries_sql = f"zip_with({member_numbers_sql}, outputs, (member_no, output) -> struct(member_no, output))"
    scored = samples.withColumn("outputs", score(*networks.columns))
    return with_columns_evaluated_once(
        scored, outputs=f"filter({entries_sql}, e -> e.output IS NOT NULL)"
    )


def predict_member_outputs(
    samples: DataFrame, ensembles: Mapping[str, Ensemble], dtype: type = np.float64
) -> DataFrame:
    """Return one ``output`` row per sample and ``member_no`` of the ensemble given by the sample's ``model_id``.

    A classifier's output is its up logit minus its down logit. A non-finite output fails the job.
    """
    return _with_outputs(samples, ensembles, dtype).selectExpr(
        *samples.columns, "inline(outputs)"
    )


def with_forecast(
    samples: DataFrame,
    ensembles: Mapping[str, Ensemble],
    column: str = "up_prob",
    dtype: type = np.float64,
) -> DataFrame:
    """Add the ensemble's mean up probability, or its mean output for regression; null if no model matches the row."""
    regression_ids = [
        model_id
        for model_id, ensemble in ensembles.items()
        if ensemble.architecture.outputs == 1
    ]
    scored = _with_outputs(samples, ensembles, dtype)
    scored = scored.withColumn("_regression", col("model_id").isin(regression_ids))
    total_sql = f"aggregate(outputs, 0D, (total, e) -> total + IF(_regression, e.output, {sigmoid('e.output')}))"
    return with_columns(
        scored, **{column: f"try_divide({total_sql}, size(outputs))"}
    ).drop("outputs", "_regression")
