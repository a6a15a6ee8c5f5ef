"""Test the byte-level CNN's gradients, text coverage and held-out accuracy."""

import numpy as np
import pytest

from feedback_lake.llm import byte_cnn, queries
from feedback_lake.llm.quality_classifier import score_quality, train_quality_classifier
from feedback_lake.operators.frames import from_dicts
from tests.comparison import collect_values
from tests.llm.documents import make_documents_df, make_documents, generate_text


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_byte_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.tobytes() for chunk in byte_cnn.chunk_text(text)]
    windows = [
        text[start : start + byte_cnn.WIDTH]
        for start in range(length - byte_cnn.WIDTH + 1)
    ]
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = byte_cnn.initial_weights(rng, 0.5)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in initial_weights.items()
    }
    documents = [
        byte_cnn.chunk_text(generate_text(size, size).encode())
        for size in (0, 5, 60, 200)
    ]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(name, delta):
        probs = byte_cnn.predict(weights | {name: weights[name] + delta}, documents)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in byte_cnn.compute_gradients(
        weights, documents, labels
    ).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def junk(seed, n_words=60):
    """Generate synthetic spam text."""
    return generate_text(seed, n_words).replace(" ", "$$$ ")


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return from_dicts(spark, rows, "doc_id long, quality int")


def test_training_is_deterministic_and_scoring_covers_end_of_long_text(spark):
    rows = make_documents(generate_text(n) if n % 2 else junk(n) for n in range(200))
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    model, repartitioned_model = (
        train_quality_classifier(
            make_documents_df(spark, rows, partitions),
            labels_df,
            sample_rows=40,
            steps=40,
        )
        for partitions in (1, 4)
    )
    assert all(np.array_equal(model[name], repartitioned_model[name]) for name in model)
    texts = [
        generate_text("new", 5000),
        f"{generate_text('new', 5000)} {junk('new', 20_000)}",
    ]
    scores_df = score_quality(make_documents_df(spark, make_documents(texts)), model)
    (_, clean_score), (_, spam_score) = collect_values(scores_df, "doc_id", "score")
    assert spam_score < 0.3 < 0.7 < clean_score


def test_single_class_training_predicts_smoothed_prior(spark):
    docs_df = make_documents_df(
        spark, make_documents([generate_text(1), junk(2), None, "", "x"])
    )
    labels_df = make_labels_df(
        spark, [(0, 1), (1, 1), (2, 1), (3, None), (4, 0), (4, 1), (99, 0)]
    )
    scores = collect_values(
        score_quality(docs_df, train_quality_classifier(docs_df, labels_df)), "score"
    )
    assert scores == pytest.approx([0.8] * 5)


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read(spark, data_dir, "labels")
    pairs = collect_values(
        predictions_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert pairs.count((label, label)) > 5 * pairs.count((label, 1 - label))
