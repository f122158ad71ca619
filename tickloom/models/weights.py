"""Ensembles and their storage format: a table with one row per model, member and tensor."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.models.architecture import Architecture
from tickloom.models.network import Tensors

TENSOR_SCHEMA = "model_id string, member_no int, tensor_name string, dims array<int>, weights array<float>"

# The maximum number of weights to collect and broadcast at once (512 MB).
MAX_LOADED_WEIGHTS = 1 << 27

_HEAD_BIAS = 0.01

Item = TypeVar("Item")


@dataclass(frozen=True)
class Ensemble:
    """Members of one architecture, keyed by member number. Tensor names and shapes are validated on creation."""

    architecture: Architecture
    members: Mapping[int, Tensors]

    def __post_init__(self) -> None:
        for number, tensors in self.members.items():
            for name, shape in self.architecture.tensor_shapes.items():
                if name not in tensors:
                    raise ValueError(f"member {number} lacks the tensor {name}")
                if tensors[name].shape != shape:
                    raise ValueError(
                        f"{name} of member {number} has shape {tensors[name].shape}, not {shape}"
                    )

    @cached_property
    def digest(self) -> str:
        """The SHA-256 hash of all members' weights."""
        vectors = (
            to_vector(self.architecture, self.members[number])
            for number in sorted(self.members)
        )
        return hashlib.sha256(
            b"".join(hashlib.sha256(vector).digest() for vector in vectors)
        ).hexdigest()


def group_by_size_limit(sizes: Mapping[Item, int], limit: int) -> list[list[Item]]:
    """Split items into consecutive groups of total size at most ``limit``. An oversized item gets its own group."""
    groups: list[list[Item]] = []
    remaining_capacity = -1
    for item, size in sizes.items():
        if size > remaining_capacity:
            groups.append([])
            remaining_capacity = limit
        groups[-1].append(item)
        remaining_capacity -= size
    return groups


def group_models_for_loading(weight_counts: Mapping[str, int]) -> list[list[str]]:
    """Split models into groups that fit within the weight limit of :func:`load_ensembles`."""
    if oversized_ids := [
        model_id
        for model_id, count in weight_counts.items()
        if count > MAX_LOADED_WEIGHTS
    ]:
        raise ValueError(
            f"the members of {', '.join(oversized_ids)} have too many weights to be scored together"
        )
    return group_by_size_limit(weight_counts, MAX_LOADED_WEIGHTS)


def load_ensembles(
    weights_df: DataFrame, architectures: Mapping[str, Architecture]
) -> dict[str, Ensemble]:
    """Load models by id. Each block's channel count is inferred from the stored kernels."""
    filtered_df = weights_df.where(col("model_id").isin(list(architectures)))
    num_weights = filtered_df.selectExpr("sum(size(weights))").first()[0] or 0
    if num_weights > MAX_LOADED_WEIGHTS:
        raise ValueError(
            f"{num_weights} weights are too many to broadcast at once; load fewer models"
        )
    arrow_table = filtered_df.select(
        "model_id", "member_no", "tensor_name", "dims", "weights"
    ).toArrow()
    models: dict[str, dict[int, Tensors]] = {model_id: {} for model_id in architectures}
    for row, flat_weights in zip(
        arrow_table.drop_columns("weights").to_pylist(), arrow_table["weights"]
    ):
        if (
            len(flat_weights) != math.prod(row["dims"])
            or flat_weights.values.null_count
        ):
            raise ValueError(
                f"the values of {row['tensor_name']} in {row['model_id']} do not fill {row['dims']}"
            )
        tensors = models[row["model_id"]].setdefault(row["member_no"], {})
        tensors[row["tensor_name"]] = flat_weights.values.to_numpy().reshape(
            row["dims"]
        )
    return {
        model_id: _build_ensemble(model_id, architectures[model_id], members)
        for model_id, members in models.items()
    }


def _build_ensemble(
    model_id: str, architecture: Architecture, members: dict[int, Tensors]
) -> Ensemble:
    if not members:
        raise ValueError(f"there are no stored weights for the model {model_id!r}")
    first_member = members[min(members)]
    channels = tuple(
        (
            len(first_member[f"conv{block}.weight"])
            if f"conv{block}.weight" in first_member
            else expected
        )
        for block, expected in enumerate(architecture.channels, 1)
    )
    return Ensemble(
        replace(architecture, channels=channels), dict(sorted(members.items()))
    )


def initialize_tensors(architecture: Architecture, rng: np.random.Generator) -> Tensors:
    """Return random initial weights: Xavier-uniform, or uniform within ``1 / sqrt(fan_in)`` of zero."""
    shapes = architecture.tensor_shapes
    tensors = {}
    for name, shape in shapes.items():
        layer, param = name.split(".")
        if layer.startswith("norm"):
            tensors[name] = np.full(shape, param in ("var", "weight"))
        elif architecture.xavier and name == "head.bias":
            tensors[name] = np.full(shape, _HEAD_BIAS)
        else:
            out_dim, in_dim, *kernel_shape = shapes[f"{layer}.weight"]
            squared_scale = (
                6 / (in_dim + out_dim)
                if architecture.xavier and param == "weight"
                else 1 / in_dim
            )
            bound = math.sqrt(squared_scale / math.prod(kernel_shape))
            tensors[name] = rng.uniform(-bound, bound, shape)
    return {name: values.astype(np.float32) for name, values in tensors.items()}


def to_vector(architecture: Architecture, tensors: Tensors) -> np.ndarray:
    return np.concatenate(
        [tensors[name].ravel() for name in architecture.tensor_shapes]
    )


def from_vector(architecture: Architecture, vector: np.ndarray) -> Tensors:
    """Split a flat vector into tensors. The tensors are views that share memory with the vector."""
    shapes = architecture.tensor_shapes
    chunks = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: chunk.reshape(shape)
        for (name, shape), chunk in zip(shapes.items(), chunks)
    }
