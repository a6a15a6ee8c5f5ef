"""The live model's precision and recall over a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, timestamp_micros

from feedback_lake.functions.times import DAY_MICROS, utc_day_number
from feedback_lake.plans import metrics
from feedback_lake.sources.versions import VersionedTable
from feedback_lake.streaming.job import StreamJob, commit_batch, deduplicate_stream


class ModelMonitor(StreamJob):
    """Maintain a confusion matrix per sliding window of `window_days`, starting each UTC midnight.

    Predictions are pre-aggregated by day, so only the daily counts are exploded into windows.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str, window_days: int = 7):
        super().__init__(spark, root)
        self.windows = VersionedTable(spark, str(self.root / "windows"))
        self.window_days = window_days

    def transform(self, stream: DataFrame) -> DataFrame:
        predictions_df = metrics.filter_valid_labels(stream).select(
            "review_id",
            "actual_low_rating",
            "predicted_low_rating",
            utc_day_number("scored_at").alias("day"),
        )
        return (
            deduplicate_stream(predictions_df, "review_id")
            .groupBy("day")
            .agg(*metrics.confusion_counts())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start_days = sequence(col("day") - (self.window_days - 1), "day")
        windows_df = (
            batch_df.withColumn("first_day", explode(window_start_days))
            .groupBy(
                timestamp_micros(col("first_day") * DAY_MICROS).alias("window_start")
            )
            .agg(*metrics.confusion_sums())
            .select("*", *metrics.metric_columns("precision", "recall"))
        )
        commit_batch(windows_df, self.windows, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
