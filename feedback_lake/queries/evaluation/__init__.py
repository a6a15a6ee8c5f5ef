"""Queries that evaluate previous models using their saved predictions and validation scores."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.functions.labels import SERVING_THRESHOLD
from feedback_lake.operators.frames import materialize_summary
from feedback_lake.operators.scratch import scratch_path
from feedback_lake.plans import approval, calibration, intervals, metrics
from feedback_lake.queries import inputs
from feedback_lake.sources import predictions
from feedback_lake.sources.sinks import write_csv_report
from feedback_lake.sources.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_validation_scores")


def _star_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.star_confusion_matrix(
        read_table(spark, data_dir, "past_star_predictions")
    )


def predictions_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions as CSV, register the directory as a table and read it back."""
    with inputs.scratch_namespace(spark) as (namespace, root):
        path = predictions.predictions_path(root, "low-rating")
        predictions.write_predictions(_predictions(spark, data_dir), path)
        return predictions.register_predictions(namespace, path)


def predictions_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the confusion matrix from the predictions and report whether it covers all rows."""
    return metrics.prediction_reconciliation(_predictions(spark, data_dir))


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at 91 thresholds for each training run and flag the best threshold."""
    return metrics.threshold_sweep(_validation_scores(spark, data_dir), ["job_name"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at the serving threshold, plus exact ROC AUC."""
    return metrics.binary_metrics(_predictions(spark, data_dir), SERVING_THRESHOLD)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves."""
    return metrics.roc_curve(_predictions(spark, data_dir))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction errors by product category and by price status."""
    return metrics.error_slices(
        _predictions(spark, data_dir), inputs.products(spark, data_dir)
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the test metrics, clustered by reviewer."""
    return intervals.bootstrap_intervals(_predictions(spark, data_dir))


def star_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per star rating, plus accuracy, macro F1 and weighted F1."""
    return metrics.star_class_report(_star_matrix(spark, data_dir)).drop(
        *metrics.PREDICTED_STARS
    )


def star_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the 5x5 confusion matrix, including empty cells."""
    matrix = materialize_summary(_star_matrix(spark, data_dir))
    path = scratch_path(spark, "confusion-matrix")
    write_csv_report(metrics.labelled_star_matrix(matrix), path, ["actual"])
    return matrix


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed low-rating rates in ten equal-width bins per training run."""
    return calibration.calibration_bins(_validation_scores(spark, data_dir))


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration that maps each run's class-weighted scores to probabilities."""
    return calibration.recalibration(_validation_scores(spark, data_dir))


def model_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each training run with the previous one and approve it only if it performs better."""
    return approval.model_approval(_validation_scores(spark, data_dir))
