import numpy as np
import pytest

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm import byte_cnn
from tickloom.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)

FAST_SETTINGS = QualitySettings(steps=120)


def make_labelled_example(doc_id):
    """Return (doc_id, text, label). Every fourth text is synthetic junk: all caps or a single repeated word."""
    text = generate_text(doc_id, 20 + doc_id * 7 % 150)
    junk_text = (
        text.upper().replace(" ", "!! ")
        if doc_id % 8
        else f"{generate_text(doc_id, 1)} " * 90
    )
    return (doc_id, text, 1) if doc_id % 4 else (doc_id, junk_text, 0)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def fit_test_model(spark, settings, partitions=3):
    rows = [make_labelled_example(doc_id) for doc_id in range(400)]
    label_rows = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 0),
        (1, None),
        (2, 7),
        (9999, 0),
        (3, 1),
    ]
    return fit_quality_model(
        documents(spark, [row[:2] for row in rows], partitions),
        labels(spark, label_rows),
        settings,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, FAST_SETTINGS)


@pytest.mark.parametrize("size", [5, 255, 256, 257, 504, 505, 3000])
def test_chunks_cover_every_convolution_window(size):
    def get_windows(symbols):
        return set(zip(*(symbols[offset:] for offset in range(byte_cnn.KERNEL_BYTES))))

    text = np.random.default_rng(size).bytes(size)
    assert get_windows(text) <= set().union(
        *map(get_windows, byte_cnn.split_into_chunks(text).tolist())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64)
        for name, values in byte_cnn.initialize_weights(6, rng).items()
    }
    texts = [b"", b"short", generate_text(1, 150).encode(), b"ab" * 400]
    targets = np.array([0, 1, 1, 0])

    def loss(name, step):
        scores = byte_cnn.predict_probabilities(
            weights | {name: weights[name] + step}, texts
        )
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in byte_cnn.compute_gradients(weights, texts, targets).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_drops_unseen_low_quality_rows_and_preserves_clean_rows(spark, model):
    rows = [make_labelled_example(doc_id) for doc_id in range(1000, 1200)]
    docs = documents(spark, [row[:2] for row in rows])
    filtered_rows = drop_low_quality(
        docs, QualityModel.from_table(model.to_table(spark)), 0.3
    ).collect()
    assert set(filtered_rows) <= set(docs.collect())
    assert (
        len(
            {row.doc_id for row in filtered_rows}
            ^ {doc_id for doc_id, _, label in rows if label}
        )
        <= 6
    )


def test_end_of_long_text_affects_score(model):
    clean = generate_text(1, 20_000)
    corrupted = clean + generate_text(2, 60_000).upper().replace(" ", "!! ")
    assert list(
        byte_cnn.predict_probabilities(
            model.weights, [clean.encode(), corrupted.encode()]
        )
        >= 0.3
    ) == [True, False]


def test_edge_case_scores_match_local_predictions(spark, model):
    rows = make_edge_case_rows()
    actual = score_quality(documents(spark, rows), model).collect()
    expected = [
        (
            row[0],
            byte_cnn.predict_probabilities(
                model.weights, [(row[1] or "").encode()]
            ).item(),
        )
        for row in rows
    ]
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert (
            actual_row == pytest.approx(expected_row, abs=1e-5)
            and 0 <= actual_row[1] <= 1
        )


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    settings = QualitySettings(steps=5, sample_rows=100, sample_bytes=30_000)
    baseline = fit_test_model(spark, settings, 1)
    repartitioned = fit_test_model(spark, settings, 9)
    assert all(
        np.array_equal(baseline.weights[name], repartitioned.weights[name])
        for name in baseline.weights
    )


def test_model_fitted_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, [(1, "text")]), model).collect() == [(1, 0.5)]
    assert score_quality(documents(spark, []), model).collect() == []
