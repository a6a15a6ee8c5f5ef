"""Tests for model evaluation metrics, using cases small enough to verify by hand or brute force."""

import numpy as np
import pytest

from feedback_lake import schemas
from feedback_lake.operators.frames import as_dict, from_dicts
from feedback_lake.plans import calibration, intervals, metrics
from feedback_lake.queries import evaluation
from tests import brute_force
from tests.builders import read_rows
from tests.comparison import collect_rows, collect_values


def scores(spark, labels, probabilities):
    rows = [
        dict(zip(schemas.VALIDATION_SCORES.names, (str(index), "run", *pair)))
        for index, pair in enumerate(zip(labels, probabilities))
    ]
    return from_dicts(spark, rows, schemas.VALIDATION_SCORES)


@pytest.mark.parametrize(
    ("labels", "probabilities", "threshold"),
    [
        ([0, 0, 1, 1], [0.1, 0.2, 0.7, 0.8], 50),
        ([0, 1], [0.56, 0.57], 57),
        ([0, 1], [0.28, 0.29], 29),
        ([1, 0, 0, 1], [0.4, 0.45, 0.59, 0.9], 40),
        ([0, 0], [0.0, 1.0], 50),
    ],
)
def test_threshold_ties_prefer_closest_to_50_then_lowest(
    spark, labels, probabilities, threshold
):
    sweep_df = metrics.threshold_sweep(scores(spark, labels, probabilities))
    assert collect_values(sweep_df.filter("selected"), "threshold_pct") == [threshold]


def test_binary_metrics_for_perfect_classifier(spark):
    report = as_dict(
        metrics.binary_metrics(scores(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9]), 0.5)
    )
    assert list(report.values()) == [4, 2, 2, 1.0, 1.0, 1.0, 1.0, 1.0, 0.5, 2, 0, 0, 2]


def test_single_class_has_null_roc_auc_and_zero_for_undefined_ratios(spark):
    report = as_dict(metrics.binary_metrics(scores(spark, [0, 0], [0.1, 0.2]), 0.5))
    assert [report[name] for name in ("precision", "recall", "f1", "roc_auc")] == [
        0,
        0,
        0,
        None,
    ]


def assert_optimal(fit, labels, probabilities):
    clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
    raw_logits = np.log(clipped / (1 - clipped))
    calibrated_logits = fit["slope"] * raw_logits + fit["intercept"]
    residuals = np.exp(-np.logaddexp(0, -calibrated_logits)) - labels
    assert residuals @ raw_logits + fit["slope"] == pytest.approx(0, abs=1e-7)
    assert residuals.sum() + fit["intercept"] == pytest.approx(0, abs=1e-7)
    assert fit["row_count"] == len(labels)
    for name, logits in (
        ("log_loss_before", raw_logits),
        ("log_loss_after", calibrated_logits),
    ):
        loss = np.logaddexp(0, (1 - 2 * labels) * logits).mean()
        assert fit[name] == pytest.approx(loss, rel=1e-9)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_recalibration_converges_to_zero_gradient(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    scores_by_run = brute_force.valid_scores_by_run(
        read_rows(input_dir, "past_validation_scores")
    )
    fits = collect_rows(
        evaluation.probability_recalibration(spark, input_dir), "job_name"
    )
    assert [fit["job_name"] for fit in fits] == sorted(scores_by_run)
    for fit in fits:
        assert_optimal(fit, *scores_by_run[fit["job_name"]])


@pytest.mark.parametrize("spread", [1e-4, 0.5])
def test_recalibration_converges_on_separable_scores(spark, spread):
    probabilities = np.linspace(0.5 - spread, 0.5 + spread, 4000)
    labels = (probabilities < 0.5).astype(int)
    fit = as_dict(calibration.recalibration(scores(spark, labels, probabilities)))
    assert_optimal(fit, labels, probabilities)


def metric_values(confusion_counts):
    tn, fp, fn, tp = confusion_counts.T
    fractions = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: numer / np.maximum(denom, 1) for name, (numer, denom) in fractions.items()
    }


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    confusion_by_user = {}
    for row in read_rows(input_dir, "past_predictions"):
        actual = row["actual_low_rating"]
        predicted = row["predicted_low_rating"]
        if row["user_id"] is not None and {actual, predicted} <= {0, 1}:
            confusion_by_user.setdefault(row["user_id"], [0] * 4)[
                2 * actual + predicted
            ] += 1
    counts = np.array(list(confusion_by_user.values()))
    sample_indices = np.random.default_rng(5).integers(
        len(counts), size=(10_000, len(counts))
    )
    exact = metric_values(counts.sum(0))
    resampled = metric_values(counts[sample_indices].sum(1))

    result = collect_rows(
        evaluation.metric_confidence_intervals(spark, input_dir), "metric_name"
    )
    assert [row["metric_name"] for row in result] == sorted(exact)
    for name, value, lower, upper in (row.values() for row in result):
        expected = np.percentile(resampled[name], [2.5, 97.5])
        assert value == pytest.approx(exact[name])
        assert [lower, upper] == pytest.approx(expected, abs=np.ptp(expected) / 10)
    reversed_df = from_dicts(
        spark, read_rows(input_dir, "past_predictions")[::-1], schemas.PREDICTIONS
    )
    assert (
        collect_rows(intervals.bootstrap_intervals(reversed_df), "metric_name")
        == result
    )


def test_intervals_are_zero_for_empty_input(spark, empty_dir):
    result_df = evaluation.metric_confidence_intervals(spark, empty_dir)
    assert collect_values(result_df, *result_df.columns[1:]) == [(0.0, 0.0, 0.0)] * 4
