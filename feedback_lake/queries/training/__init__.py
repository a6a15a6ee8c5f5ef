"""Queries for dataset splits, text features and training both classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import CoverageError, ReconciliationError, TrainingInputError
from feedback_lake.jobs import checkpoint_run, raw_to_risk, releases, training
from feedback_lake.models import features, low_rating, star_rating
from feedback_lake.models.low_rating import filter_split
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.operators.terms import explode_terms
from feedback_lake.plans import gold, quality, risk
from feedback_lake.queries import inputs
from feedback_lake.schemas import DIM_PRODUCT, PREDICTIONS
from feedback_lake.sources.predictions import read_predictions, write_predictions
from feedback_lake.sources.splits import TRAINING_INPUT_SCHEMA
from feedback_lake.sources.tables import table_path

logger = logging.getLogger(__name__)

_METRIC_COLUMNS = """
    train_rows bigint, validation_rows bigint, test_rows bigint, vocabulary_size bigint,
    threshold double, validation_f1 double, accuracy double, precision double, recall double,
    f1 double, roc_auc double, baseline_accuracy double, true_negative bigint,
    false_positive bigint, false_negative bigint, true_positive bigint
"""
_RELEASE_COLUMNS = """
    version_no int, vocabulary_size bigint, threshold double, scored_rows bigint,
    flagged_rows bigint, test_rows bigint, actual_low_rows bigint, true_positive bigint,
    false_positive bigint, recall double, f1 double, roc_auc double, released boolean
"""
_CHECKPOINT_COLUMNS = """
    silver_rows bigint, distinct_review_ids bigint, missing_parent_asin bigint,
    empty_review_text bigint, model_accuracy double, model_macro_f1 double
"""


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.model_training(inputs.facts(spark, data_dir))


def _materialize_training(df: DataFrame) -> DataFrame:
    return materialize(
        df.select(*TRAINING_INPUT_SCHEMA.names, "split_name"), ["split_name"]
    )


def training_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, class balance, data quality issues and class weights per split."""
    return quality.training_input_checks(_training(spark, data_dir))


def split_user_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviewer leakage, expected in a time-based split but not in a reviewer-based one."""
    return quality.reviewers_across_splits(_training(spark, data_dir))


def stratified_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the facts, stratified exactly by star rating."""
    ratings = materialize(inputs.facts(spark, data_dir).select("review_id", "rating"))
    return star_rating.split_by_rating(ratings)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigram and bigram counts for each review."""
    return explode_terms(inputs.facts(spark, data_dir), ["review_id"])


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and its inverse document frequencies on the training split."""
    return features.fit_vocabulary(filter_split(_training(spark, data_dir), "train"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized TF-IDF weights for all splits, one row per review and term."""
    df = _training(spark, data_dir).select("review_id", "review_text", "split_name")
    df = materialize(df)
    vocabulary = features.collect_vocabulary(
        features.fit_vocabulary(filter_split(df, "train"))
    )
    return features.compute_tfidf_weights(df, vocabulary, ["review_id", "split_name"])


def low_rating_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and publish the low-rating classifier, and return its metrics."""
    root = scratch_path(spark, "training")
    _training(spark, data_dir).write.partitionBy("split_name").parquet(
        f"{root}/model_training"
    )
    splits = training.split_paths(f"{root}/model_training")
    report = training.train_low_rating(
        spark, *splits, f"{root}/model", root, "low-rating"
    )
    return from_dicts(spark, [report], _METRIC_COLUMNS)


def model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved and retrained models on the same test set and report which is released."""
    root = scratch_path(spark, "release")
    table = f"{root}/model_training"
    live_model_path = table_path(data_dir, "past_model_terms")
    _training(spark, data_dir).write.partitionBy("split_name").parquet(table)
    report = releases.release_model(
        spark, table, table, f"{root}/model", f"{root}/scores", live_model_path
    )
    return from_dicts(spark, report["versions"], _RELEASE_COLUMNS)


def low_rating_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and export probabilities and predicted labels for the test split."""
    df = _materialize_training(_training(spark, data_dir))
    split_sizes = low_rating.require_usable_splits(df, low_rating.DEVELOPMENT_SPLITS)
    model = low_rating.train(df, split_sizes["train"])
    scores = low_rating.with_probabilities(filter_split(df, "test"), model)
    path = scratch_path(spark, "predictions")
    write_predictions(low_rating.as_predictions(scores, model), path)
    return read_predictions(spark, path)


def low_rating_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, and rank its terms for human review."""
    train_df = _materialize_training(filter_split(_training(spark, data_dir), "train"))
    train_size = low_rating.require_usable_splits(train_df, ["train"])["train"]
    vocabulary = features.collect_vocabulary(features.fit_vocabulary(train_df))
    path = scratch_path(spark, "model")
    low_rating.fit(train_df, train_size, vocabulary).save(spark, path)
    return low_rating.term_weights(TextModel.load(spark, path).term_frame(spark))


def low_rating_temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews up to 2021, tune on 2022, and evaluate each later month."""
    return low_rating.temporal_holdout(inputs.facts(spark, data_dir))


def low_rating_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four vocabulary configurations on the validation split and select one."""
    return low_rating.parameter_search(_training(spark, data_dir))


def star_rating_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the five-class baseline, and return its per-class metrics."""
    reviews = materialize(gold.model_features(inputs.facts(spark, data_dir)))
    class_metrics, _ = training.publish_star_model(
        reviews, scratch_path(spark, "baseline")
    )
    return class_metrics


def checkpoint_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end smoke test on the head sample and return its summary."""
    source = table_path(data_dir, "review_lines")
    root = scratch_path(spark, "checkpoint-run")
    summary = checkpoint_run.checkpoint_run(
        spark, source, f"{root}/data", f"{root}/artifacts"
    )
    return from_dicts(spark, [summary], _CHECKPOINT_COLUMNS)


def raw_to_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the risk dashboard, which is empty if validation fails."""
    paths = [table_path(data_dir, name) for name in ("review_lines", "product_lines")]
    try:
        with inputs.scratch_namespace(spark) as (namespace, root):
            return raw_to_risk.LakeRun(spark, root, "risk", namespace.name).dashboard(
                *paths
            )
    except (CoverageError, ReconciliationError, TrainingInputError) as exc:
        logger.warning("the run stopped at a check: %s", exc)
        empty_dfs = [
            from_dicts(spark, [], schema) for schema in (PREDICTIONS, DIM_PRODUCT)
        ]
        return risk.risk_dashboard(*empty_dfs)
