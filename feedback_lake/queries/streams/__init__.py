"""Streaming jobs run as backfills. Each replays its stored input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.queries import inputs
from feedback_lake.sources.tables import SCHEMAS, table_path
from feedback_lake.streaming.coverage_gate import CoverageGate, union_input_streams
from feedback_lake.streaming.follow_up import FollowUp
from feedback_lake.streaming.incidents import LowRatingBursts, ProductAlerts
from feedback_lake.streaming.ingest import SilverIngest
from feedback_lake.streaming.job import StreamJob
from feedback_lake.streaming.model_monitor import ModelMonitor
from feedback_lake.streaming.rating_monthly import RatingMonthly
from feedback_lake.streaming.sources import replay, estimate_replay_parallelism


def _replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table), SCHEMAS[table])


def _backfill(job: StreamJob, data_dir: str, table: str = "raw_reviews") -> DataFrame:
    parallelism = estimate_replay_parallelism(job.spark, table_path(data_dir, table))
    return job.drain(_replay(job.spark, data_dir, table), parallelism)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by streaming ingestion of the landed review lines."""
    job = SilverIngest(spark, scratch_path(spark, "ingest"))
    return _backfill(job, data_dir, "review_lines").select(
        "review_id",
        "rating",
        "review_text",
        "parent_asin",
        "user_id",
        "review_ts",
        "review_year",
        "text_length",
        "helpful_vote",
        "verified_purchase",
    )


def stream_coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reviews and products, and return each review's status: 'released' or 'waiting'."""
    events = union_input_streams(
        *[_replay(spark, data_dir, name) for name in ("raw_reviews", "raw_products")]
    )
    parallelism = estimate_replay_parallelism(
        spark, table_path(data_dir, "raw_reviews")
    )
    return CoverageGate(spark, scratch_path(spark, "gate")).drain(events, parallelism)


def stream_rating_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly rating metrics from the stream. The result matches the batch table."""
    return _backfill(
        RatingMonthly(spark, scratch_path(spark, "rating-monthly")), data_dir
    )


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed reviews flagged for follow-up by the saved model, with product details."""
    products = inputs.products(spark, data_dir).select(
        "parent_asin", "product_title", "store"
    )
    model = inputs.saved_model(spark, data_dir)
    job = FollowUp(
        spark, scratch_path(spark, "follow-up"), model, materialize(products)
    )
    return _backfill(job, data_dir)


def stream_product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-weeks with 3+ low-rated reviews and a low-rating rate of at least 50%."""
    return _backfill(ProductAlerts(spark, scratch_path(spark, "alerts")), data_dir)


def stream_low_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product bursts of 3+ low-rated reviews with gaps of at most one week."""
    return _backfill(LowRatingBursts(spark, scratch_path(spark, "bursts")), data_dir)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's precision and recall per seven-day window."""
    job = ModelMonitor(spark, scratch_path(spark, "monitor"))
    return _backfill(job, data_dir, "past_predictions")
