"""Promotion of a retrained low-rating model when it outperforms the live one, and rollback.

A model directory holds immutable versions and a release log. The latest log entry identifies the
live version, so exactly one version is live even if a job fails midway.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from feedback_lake.errors import LakeError
from feedback_lake.functions.canonical import content_digest
from feedback_lake.jobs import Report
from feedback_lake.jobs.scoring import SCORES
from feedback_lake.models import low_rating
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import as_dict
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import metrics
from feedback_lake.schemas import STRING, struct
from feedback_lake.session import run_concurrently
from feedback_lake.sources.splits import TRAINING_INPUT_SCHEMA
from feedback_lake.sources.versions import VersionedTable, Versions, read_current

_TRAINING = StructType([*TRAINING_INPUT_SCHEMA, *struct(split_name=STRING)])
_REVIEWS = struct(review_id=STRING, parent_asin=STRING, review_text=STRING)
_TEST_METRICS = ("true_positive", "false_positive", "recall", "f1", "roc_auc")


@frees_its_scratch
def release_model(
    spark: SparkSession,
    training_path: str,
    facts_path: str,
    model_dir: str,
    output: str,
    first_model: str | None = None,
) -> Report:
    """Train a candidate, promote it if it outperforms the live model, and score with the winner.

    Both are evaluated on the same test split. Promotion requires a higher F1 and no lower recall.
    If no version is live yet and `first_model` is given, that saved model is made live first.
    """
    training_df = read_current(spark, training_path, _TRAINING)
    facts_df = read_current(spark, facts_path, _REVIEWS)
    split_sizes = low_rating.require_usable_splits(training_df)
    registry = Versions(spark, model_dir)
    live_version = _pin_live_version(registry, first_model)

    def train_and_evaluate() -> tuple[Report, DataFrame]:
        model = low_rating.train(training_df, split_sizes["train"])
        digest_input = concat_ws("|", "review_id", "low_rating", "split_name")
        lineage = {
            "training_path": training_path,
            "training_rows": {split: size.rows for split, size in split_sizes.items()},
            "training_digest": training_df.agg(content_digest(digest_input)).first()[0],
        }
        version = replace(model, settings=model.settings | lineage).save(
            spark, model_dir
        )
        return _evaluate_version(registry, version, training_df, facts_df)

    baseline_tasks = (
        [lambda: _evaluate_version(registry, live_version, training_df, facts_df)]
        if live_version
        else []
    )
    evaluations = run_concurrently(spark, *baseline_tasks, train_and_evaluate)
    reports = [report for report, _ in evaluations]
    best_report, scores_df = (
        evaluations[-1] if outperforms(reports[-1], reports[0]) else evaluations[0]
    )
    comparison = [report | {"released": report is best_report} for report in reports]
    registry.make_current(
        best_report["version_no"], reason="comparison", versions=comparison
    )
    VersionedTable(spark, output).replace(
        scores_df, model_version=best_report["version_no"]
    )
    return {
        "live_version": best_report["version_no"],
        "versions": comparison,
        "scores_path": output,
    }


def roll_back_model(
    spark: SparkSession, model_dir: str, version: int, facts_path: str, output: str
) -> Report:
    """Roll back to a saved model version and score with it, without retraining."""
    registry = Versions(spark, model_dir)
    if not registry.is_published(version):
        raise LakeError(f"{model_dir} has no version {version}")
    scores_df = _score_facts(
        read_current(spark, facts_path, _REVIEWS), registry, version
    )
    registry.make_current(version, reason="rollback")
    VersionedTable(spark, output).replace(scores_df, model_version=version)
    return {"live_version": version, "scores_path": output}


def outperforms(candidate: Report, baseline: Report) -> bool:
    """Return whether F1 is higher and recall no lower, compared exactly on the same test split."""

    def compute_f1(report: Report) -> Fraction:
        predicted_positives = report["true_positive"] + report["false_positive"]
        return Fraction(
            2 * report["true_positive"], predicted_positives + report["actual_low_rows"]
        )

    return (
        compute_f1(candidate) > compute_f1(baseline)
        and candidate["true_positive"] >= baseline["true_positive"]
    )


def _pin_live_version(registry: Versions, first_model: str | None) -> int | None:
    """Pin the live version so that a newly saved candidate does not become live by default."""
    if live_version := registry.marked():
        return live_version
    if first_model:
        live_version = TextModel.load(registry.spark, first_model).save(
            registry.spark, str(registry.root)
        )
    if live_version := live_version or registry.latest():
        registry.make_current(live_version, reason="first live version")
    return live_version


def _score_facts(facts_df: DataFrame, registry: Versions, version: int) -> DataFrame:
    scored_df = low_rating.score(
        facts_df, TextModel.load(registry.spark, str(registry.root), version)
    )
    return scored_df.select(*SCORES.names, lit(version).alias("version_no"))


def _evaluate_version(
    registry: Versions, version: int, training_df: DataFrame, facts_df: DataFrame
) -> tuple[Report, DataFrame]:
    """Evaluate a saved version and score all facts. Metrics are saved on first evaluation only."""
    model = TextModel.load(registry.spark, str(registry.root), version)
    threshold = model.settings["threshold"]
    scores_df = materialize(_score_facts(facts_df, registry, version))
    test_df = low_rating.with_probabilities(
        low_rating.filter_split(training_df, "test"), model
    )
    test_df = materialize(test_df.select("actual_low_rating", "probability_low_rating"))
    test_metrics = as_dict(metrics.binary_metrics(test_df, threshold))
    count_exprs = [
        "count(*) AS scored_rows",
        "count_if(predicted_low_rating = 1) AS flagged_rows",
    ]
    report = {
        "version_no": version,
        "vocabulary_size": model.term_frame(registry.spark).count(),
        "threshold": threshold,
        **as_dict(scores_df.selectExpr(*count_exprs)),
        "test_rows": test_metrics["row_count"],
        "actual_low_rows": test_metrics["actual_positive_rows"],
        **{name: test_metrics[name] for name in _TEST_METRICS},
    }
    if not (metrics_file := registry.folder(version) / "_metrics.json").exists():
        metrics_file.commit_json(report)
    return report, scores_df
