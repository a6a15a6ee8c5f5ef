"""Scheduled scoring of reviews with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs import Report
from feedback_lake.models import low_rating
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import as_dict
from feedback_lake.schemas import DOUBLE, FACT_REVIEW, INT, STRING, struct
from feedback_lake.sources.sinks import read_parquet, write_parquet
from feedback_lake.sources.versions import read_current

SCORES = struct(
    review_id=STRING,
    parent_asin=STRING,
    known_terms=INT,
    probability_low_rating=DOUBLE,
    predicted_low_rating=INT,
)


def score_reviews(
    spark: SparkSession,
    facts_path: str,
    model_path: str,
    output: str,
    model_version: int | None = None,
) -> Report:
    """Score a stored fact table without retraining. A rerun overwrites the scores.

    Pass `model_version` to score with an earlier version.
    """
    facts_df = read_current(spark, facts_path, FACT_REVIEW)
    scores_df = write_scores(
        facts_df, TextModel.load(spark, model_path, model_version), output
    )
    counts_df = scores_df.selectExpr(
        "count(*) AS scored", "count_if(predicted_low_rating = 1) AS flagged"
    )
    return {**as_dict(counts_df), "scores_path": _scores_path(output)}


def _scores_path(output: str) -> str:
    return f"{output}/scores"


def write_scores(facts_df: DataFrame, model: TextModel, output: str) -> DataFrame:
    """Write one score per fact row and return the written table."""
    scores_df = low_rating.score(facts_df, model).select(*SCORES.names)
    write_parquet(scores_df, _scores_path(output), mode="overwrite")
    return read_parquet(facts_df.sparkSession, _scores_path(output), SCORES)
