"""A byte-level quality classifier whose only input is the full document text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from tickloom.functions.frames import with_columns, create_small_df
from tickloom.llm import byte_cnn
from tickloom.llm.batches import flatten_binary_column, split_ranges_by_size
from tickloom.llm.documents import doc_id, row_key, text_bytes
from tickloom.llm.prefix_sums import exclusive_prefix_sum
from tickloom.sources.store import materialize, scratch_scope

_SCORING_BATCH_BYTES = 1 << 20
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the classifier.

    Training uses a random sample of whole labelled documents, limited to ``sample_rows`` documents and
    ``sample_bytes`` in total. Documents larger than 1/16 of ``sample_bytes`` are excluded from the sample.
    """

    sample_rows: int = 8192
    sample_bytes: int = 48 << 20
    filters: int = 32
    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    weights: byte_cnn.Weights

    def score(self) -> Column:
        """Return the probability of label 1 for the ``text`` column. Null text is scored as empty text."""
        weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batch_ranges = split_ranges_by_size(
                flatten_binary_column(texts)[1], _SCORING_BATCH_BYTES
            )
            scores = [
                byte_cnn.predict_probabilities(weights, texts[start:end].to_pylist())
                for start, end in batch_ranges
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(text_bytes())

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, tensor.shape, tensor.ravel())
            for name, tensor in self.weights.items()
        ]
        return create_small_df(
            spark, rows, "tensor_name string, dims array<int>, weights array<float>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> QualityModel:
        return cls(
            {
                row.tensor_name: np.float32(row.weights).reshape(row.dims)
                for row in table.collect()
            }
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier on the binary ``quality`` label (0 or 1) of each ``doc_id`` in ``labels``.

    Null ids and other label values are ignored, and conflicting labels resolve to the minimum. With no labelled
    documents, the model scores every text 0.5. The sample and the model are independent of input partitioning.
    """
    texts, targets = _sample_training_data(docs, labels, settings)
    rng = np.random.default_rng(settings.seed)
    weights = byte_cnn.initialize_weights(settings.filters, rng)
    if not texts:
        return QualityModel(weights | {"output": np.zeros_like(weights["output"])})

    beta1, beta2 = _ADAM_BETAS
    moments = {
        name: np.zeros((2, *tensor.shape), np.float32)
        for name, tensor in weights.items()
    }
    for step, indices in zip(
        range(1, settings.steps + 1),
        _iter_batch_indices(len(texts), settings.batch_size, rng),
    ):
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - (step - 1) / settings.steps)
        )
        for name, gradient in byte_cnn.compute_gradients(
            weights, [texts[i] for i in indices], targets[indices]
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - beta1**step)
                / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + settings.weight_decay * weights[name]
            )
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids. Text is never truncated."""
    return docs.select(doc_id(), model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.where(model.score() >= threshold)


@scratch_scope()
def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> tuple[Sequence[bytes], np.ndarray]:
    """Collect a sample of texts and their labels. Ids are sampled first so that only sampled texts are shuffled."""
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    modulus = max(matched_labels.count() // (4 * settings.sample_rows), 1)
    candidates = with_columns(
        matched_labels, draw=f"xxhash64(doc_id, {settings.seed})"
    ).where(f"draw % {modulus} = 0")
    sampled_labels = broadcast(candidates.orderBy("draw").limit(settings.sample_rows))

    examples = docs.select(doc_id(), "text").join(sampled_labels, "doc_id")
    examples = materialize(
        examples.select(
            "draw", row_key(), "label", text_bytes().alias("text")
        ).distinct()
    )
    sizes = examples.selectExpr("draw", "row_key", "length(text) AS size").where(
        f"16L * size <= {settings.sample_bytes}"
    )
    sampled_sizes = sizes.orderBy("draw", "row_key").limit(settings.sample_rows)
    within_budget = with_columns(
        sampled_sizes,
        total=f"size + {exclusive_prefix_sum('size', [], 'draw, row_key')}",
    )
    within_budget = broadcast(
        within_budget.where(f"total <= {settings.sample_bytes}").select("row_key")
    )
    sample = (
        examples.join(within_budget, "row_key")
        .select("draw", "text", "label")
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return sample["text"].to_pylist(), sample["label"].to_numpy()


def _iter_batch_indices(
    num_rows: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield mini-batch row indices indefinitely, reshuffling after each epoch."""
    while True:
        yield from np.array_split(
            rng.permutation(num_rows), max(num_rows // batch_size, 1)
        )
