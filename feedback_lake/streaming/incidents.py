"""Streaming alerts for products that accumulate low ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.times import HOUR_MICROS, utc_week_start, utc_year
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import alias_columns, union_by_name
from feedback_lake.operators.scratch import cached
from feedback_lake.plans import reviews
from feedback_lake.sources.versions import VersionedTable
from feedback_lake.streaming.job import StreamJob, commit_batch, deduplicate_stream

MIN_LOW_REVIEWS = 3


class ProductAlerts(StreamJob):
    """Alert when a product's weekly low ratings reach `min_low_reviews` and half of its reviews.

    A review is low-rated if any of its duplicates is. Each record therefore emits up to two events,
    'seen' and 'low', which are deduplicated separately. Late reviews can raise or retract an alert.
    Alerts are partitioned by year, and a batch reads and overwrites only the affected partitions.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, min_low_reviews: int = MIN_LOW_REVIEWS
    ):
        super().__init__(spark, root)
        self.alerts = VersionedTable(spark, str(self.root / "alerts"), ["review_year"])
        self.min_low_reviews = min_low_reviews

    def transform(self, stream: DataFrame) -> DataFrame:
        event_kinds = when(is_low_rating(), lit(["seen", "low"])).otherwise(
            lit(["seen"])
        )
        events_df = (
            reviews.clean(stream)
            .withColumn("kind", explode(event_kinds))
            .select(
                "parent_asin",
                "kind",
                *alias_columns(
                    week_start=utc_week_start("review_ts"),
                    event=concat("review_id", "kind"),
                ),
            )
        )
        kind = col("kind")
        count_exprs = alias_columns(
            review_count=count_if(kind == "seen"),
            low_rating_count=count_if(kind == "low"),
        )
        return (
            deduplicate_stream(events_df, "event")
            .groupBy("parent_asin", "week_start")
            .agg(*count_exprs)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Both counts increase monotonically, so the row with the highest counts is the latest.
        latest_first = [desc("review_count"), desc("low_rating_count")]
        is_alert = (
            f"low_rating_count >= greatest({self.min_low_reviews}, review_count / 2)"
        )
        with cached(
            batch_df.withColumn("review_year", utc_year("week_start"))
        ) as updates_df:
            years = updates_df.select("review_year").distinct().collect()
            weekly_df = union_by_name(
                self.alerts.read_or_empty(updates_df.schema, only=years), updates_df
            )
            alerts_df = first_per_key(
                weekly_df, ["parent_asin", "week_start"], *latest_first
            ).filter(is_alert)
            commit_batch(alerts_df, self.alerts, batch_id, only=years)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("review_year")


class LowRatingBursts(StreamJob):
    """Sessionize each product's low-rated reviews into runs with no gap over `max_gap_hours`.

    Short runs are stored too, since a late review may extend one or merge two. New reviews are
    pre-aggregated to one interval per time bucket of `max_gap_hours`, within which a run cannot
    split. This bounds a product's rows in the merge by the time range rather than the review count.
    Runs are partitioned by start year, and a batch rewrites only the partitions it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap_hours: int = 168,
        min_low_reviews: int = MIN_LOW_REVIEWS,
    ):
        super().__init__(spark, root)
        self.runs = VersionedTable(spark, str(self.root / "runs"), ["review_year"])
        self.max_gap = max_gap_hours * HOUR_MICROS
        self.min_low_reviews = min_low_reviews

    def transform(self, stream: DataFrame) -> DataFrame:
        low_rated_df = reviews.clean(stream.filter(is_low_rating()))
        return deduplicate_stream(
            low_rated_df.select("review_id", "parent_asin", "review_ts"), "review_id"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = floor(unix_micros("review_ts") / self.max_gap).alias("period")
        incoming_df = batch_df.groupBy("parent_asin", time_bucket).agg(
            *alias_columns(
                burst_start=F.min("review_ts"),
                burst_end=F.max("review_ts"),
                low_rating_count=count("*"),
            )
        )
        start_year = utc_year("burst_start")
        with cached(
            incoming_df.drop("period").withColumn("review_year", start_year)
        ) as incoming_df:
            runs_df = self.runs.read_or_empty(incoming_df.schema)
            years = self._years_in_reach(runs_df, incoming_df)
            intervals_df = union_by_name(
                runs_df.filter(col("review_year").isin(years)), incoming_df
            )
            merged_df = self._joined(intervals_df).withColumn("review_year", start_year)
            commit_batch(
                merged_df, self.runs, batch_id, only=[(year,) for year in years]
            )

    def _years_in_reach(self, runs_df: DataFrame, incoming_df: DataFrame) -> list[int]:
        """Return years within `max_gap` of a new review, plus start years of runs overlapping them."""
        year_bounds = [
            utc_year(timestamp_micros(unix_micros(column) + offset))
            for column, offset in (
                ("burst_start", -self.max_gap),
                ("burst_end", self.max_gap),
            )
        ]
        year_ranges = union_by_name(
            incoming_df.select(
                *alias_columns(is_new=lit(True), years=sequence(*year_bounds))
            ),
            runs_df.select(
                sequence("review_year", utc_year("burst_end")).alias("years")
            ),
        )
        year_ranges = year_ranges.distinct().collect()
        affected = {year for is_new, years in year_ranges if is_new for year in years}
        return sorted(
            affected
            | {years[0] for _, years in year_ranges if affected.intersection(years)}
        )

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        product_window = Window.partitionBy("parent_asin").orderBy(
            "burst_start", "burst_end"
        )
        max_prior_end = F.max("burst_end").over(
            product_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_run = (
            unix_micros("burst_start") - unix_micros(max_prior_end) > self.max_gap
        )
        return (
            intervals_df.withColumn("breaks", starts_new_run)
            .withColumn("run", count_if("breaks").over(product_window))
            .groupBy("parent_asin", "run")
            .agg(
                *alias_columns(
                    burst_start=F.min("burst_start"),
                    burst_end=F.max("burst_end"),
                    low_rating_count=F.sum("low_rating_count"),
                )
            )
            .drop("run")
        )

    def result(self) -> DataFrame:
        runs_df = self.runs.read().drop("review_year")
        return runs_df.filter(col("low_rating_count") >= self.min_low_reviews)
