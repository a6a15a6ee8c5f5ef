"""Entry points that run the streaming jobs on landing directories."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake import schemas
from feedback_lake.jobs import Report
from feedback_lake.models.text_model import TextModel
from feedback_lake.sources.versions import read_current
from feedback_lake.streaming.coverage_gate import CoverageGate, union_input_streams
from feedback_lake.streaming.follow_up import FollowUp
from feedback_lake.streaming.incidents import LowRatingBursts, ProductAlerts
from feedback_lake.streaming.ingest import SilverIngest
from feedback_lake.streaming.job import StreamJob
from feedback_lake.streaming.model_monitor import ModelMonitor
from feedback_lake.streaming.rating_monthly import RatingMonthly
from feedback_lake.streaming.sources import read_lines_stream, read_parquet_stream


def _run_job(job: StreamJob, stream: DataFrame, interval: str | None) -> Report:
    query = job.start(stream, interval)
    query.awaitTermination()
    progress = query.lastProgress
    return {
        "output": str(job.root),
        "last_batch_id": progress.batchId if progress else None,
    }


def _read_raw_review_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_stream(spark, path, schemas.RAW_REVIEWS)


def stream_ingest(
    spark: SparkSession, reviews_path: str, output: str, interval: str | None = None
) -> Report:
    """Ingest review JSONL into a Silver fact table as the files land."""
    return _run_job(
        SilverIngest(spark, output), read_lines_stream(spark, reviews_path), interval
    )


def stream_gate(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output: str,
    interval: str | None = None,
) -> Report:
    """Buffer raw reviews until their product arrives in the product crawl stream."""
    product_stream = read_parquet_stream(spark, products_path, schemas.PRODUCT_RECORD)
    combined_stream = union_input_streams(
        _read_raw_review_stream(spark, reviews_path), product_stream
    )
    return _run_job(CoverageGate(spark, output), combined_stream, interval)


def stream_monthly(
    spark: SparkSession, reviews_path: str, output: str, interval: str | None = None
) -> Report:
    """Maintain monthly rating aggregates from a stream of raw reviews."""
    return _run_job(
        RatingMonthly(spark, output),
        _read_raw_review_stream(spark, reviews_path),
        interval,
    )


def stream_follow_up(
    spark: SparkSession,
    reviews_path: str,
    model_path: str,
    products_path: str,
    output: str,
    interval: str | None = None,
) -> Report:
    """Score raw reviews as they arrive and queue predicted low ratings for manual follow-up."""
    products_df = read_current(spark, products_path, schemas.DIM_PRODUCT)
    job = FollowUp(spark, output, TextModel.load(spark, model_path), products_df)
    return _run_job(job, _read_raw_review_stream(spark, reviews_path), interval)


def stream_alerts(
    spark: SparkSession, reviews_path: str, output: str, interval: str | None = None
) -> Report:
    """Alert when a product receives many low-rated reviews within a week."""
    return _run_job(
        ProductAlerts(spark, output),
        _read_raw_review_stream(spark, reviews_path),
        interval,
    )


def stream_bursts(
    spark: SparkSession, reviews_path: str, output: str, interval: str | None = None
) -> Report:
    """Track bursts of low-rated reviews per product as incidents."""
    return _run_job(
        LowRatingBursts(spark, output),
        _read_raw_review_stream(spark, reviews_path),
        interval,
    )


def stream_monitor(
    spark: SparkSession, predictions_path: str, output: str, interval: str | None = None
) -> Report:
    """Monitor precision and recall of labelled predictions over a one-week sliding window."""
    prediction_stream = read_parquet_stream(
        spark, predictions_path, schemas.TIMED_PREDICTIONS
    )
    return _run_job(ModelMonitor(spark, output), prediction_stream, interval)
