"""Jobs that train and publish the low-rating and star-rating text classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from feedback_lake.functions.labels import RATINGS, SPLITS
from feedback_lake.jobs import Report
from feedback_lake.models import features, low_rating, star_rating
from feedback_lake.models.low_rating import filter_split
from feedback_lake.operators.frames import as_dict, require_columns, materialize_summary
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import metrics
from feedback_lake.plans.quality import training_input_checks
from feedback_lake.session import run_concurrently
from feedback_lake.sources.predictions import predictions_path, write_predictions
from feedback_lake.sources.sinks import write_csv_report
from feedback_lake.sources.splits import read_splits
from feedback_lake.sources.storage import Location

_TEST_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "baseline_accuracy",
)
_OVERALL_STAR_METRICS = ("accuracy", "macro_f1", "weighted_f1")


def split_paths(training_path: str) -> list[str]:
    """Return the train, validation and test paths of a table partitioned by split."""
    return [f"{training_path}/split_name={split}" for split in SPLITS]


def check_splits(spark: SparkSession, train: str, validation: str, test: str) -> Report:
    """Report row count, class balance, data quality issues and class weights for each split."""
    dataset = read_splits(spark, dict(zip(SPLITS, (train, validation, test))))
    checks = training_input_checks(dataset).toArrow().to_pylist()
    return {check.pop("split_name"): check for check in checks}


@frees_its_scratch
def train_low_rating(
    spark: SparkSession,
    train: str,
    validation: str,
    test: str,
    model_dir: str,
    output_dir: str,
    job_name: str,
    max_features: int = features.MAX_FEATURES,
    min_df: int = features.MIN_DF,
) -> Report:
    """Train the low-rating classifier, tune its threshold, evaluate it once and publish it.

    The model is saved as a new version in `model_dir`. Metrics, test predictions and the
    confusion matrix are written under `job_name` in `output_dir`.
    """
    dataset = read_splits(spark, dict(zip(SPLITS, (train, validation, test))))
    split_sizes = low_rating.require_usable_splits(dataset)
    model = low_rating.train(dataset, split_sizes["train"], max_features, min_df)
    scores = low_rating.with_probabilities(filter_split(dataset, "test"), model)
    scores = materialize(scores.drop("review_text", "margins"))
    run_dir = Location(spark, output_dir) / job_name

    def evaluate() -> Report:
        summary = materialize_summary(
            metrics.binary_metrics(scores, model.settings["threshold"])
        )
        matrix = metrics.labelled_matrix(summary)
        write_csv_report(matrix, str(run_dir / "confusion_matrix"), ["actual"])
        return as_dict(summary)

    predictions = low_rating.as_predictions(scores, model)
    test_metrics, version, _ = run_concurrently(
        spark,
        evaluate,
        lambda: model.save(spark, model_dir),
        lambda: write_predictions(predictions, predictions_path(output_dir, job_name)),
    )
    report = {
        "job_name": job_name,
        "model_version": version,
        **{f"{split}_rows": split_sizes[split].rows for split in SPLITS},
        "vocabulary_size": len(model.terms),
        **model.settings,
        **{
            name: test_metrics[name]
            for name in (*_TEST_METRICS, *metrics.CONFUSION_CELLS)
        },
    }
    (run_dir / "metrics.json").write_json(report)
    return report


def train_star_rating(
    spark: SparkSession, features_path: str, output_dir: str
) -> Report:
    """Train and evaluate the five-class baseline; publish model, metrics and confusion matrix."""
    _, report = publish_star_model(spark.read.parquet(features_path), output_dir)
    return report


def publish_star_model(reviews: DataFrame, output_dir: str) -> tuple[DataFrame, Report]:
    """Train and publish the baseline on stored reviews; return per-class metrics and the report."""
    spark = reviews.sparkSession
    require_columns(reviews, ["review_id", "review_text", "rating"])
    splits = star_rating.split_by_rating(reviews.filter(col("rating").isin(*RATINGS)))
    train = filter_split(splits, "train")
    class_counts = dict.fromkeys(RATINGS, 0) | dict(
        train.groupBy("rating").count().collect()
    )
    model = star_rating.fit(train, class_counts)

    matrix = metrics.star_confusion_matrix(
        star_rating.predict(filter_split(splits, "test"), model)
    )
    training_rows = element_at(lit(list(class_counts.values())), col("rating")).cast(
        "bigint"
    )
    class_metrics = metrics.star_class_report(matrix).select(
        "rating",
        training_rows.alias("training_rows"),
        col("support").alias("test_rows"),
        *metrics.PREDICTED_STARS,
        "precision",
        "recall",
        "f1",
        *_OVERALL_STAR_METRICS,
    )
    output = Location(spark, output_dir)
    class_metrics, _ = run_concurrently(
        spark,
        lambda: materialize_summary(class_metrics.orderBy("rating")),
        lambda: model.save(spark, str(output / "model")),
    )
    labelled_matrix = metrics.labelled_star_matrix(class_metrics)
    write_csv_report(labelled_matrix, str(output / "confusion_matrix"), ["actual"])

    metrics_table = class_metrics.toArrow()
    report = {
        "target": star_rating.TARGET,
        "seed": star_rating.SEED,
        "trained_ratings": model.settings["ratings"],
        **{name: model.settings[name] for name in ("converged", "iterations")},
        **{
            name: sum(metrics_table[name].to_pylist())
            for name in ("training_rows", "test_rows")
        },
        **{name: metrics_table[name][0].as_py() for name in _OVERALL_STAR_METRICS},
        "classes": metrics_table.drop_columns(list(_OVERALL_STAR_METRICS)).to_pylist(),
    }
    (output / "metrics.json").write_json(report)
    return class_metrics, report
