"""Monthly rating aggregates, updated incrementally from the review stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import union_by_name
from feedback_lake.plans import gold, reviews
from feedback_lake.sources.upserts import stage_upsert
from feedback_lake.sources.versions import Lake, VersionedTable
from feedback_lake.streaming.job import StreamJob

# A monthly ledger partition is compacted once this many batches have written to it.
MAX_LEDGER_VERSIONS = 16

_AGGREGATE_TABLE = "agg_rating_monthly"
_MONTH_COLUMNS = ("review_year", "review_month")
_REVIEW_COLUMNS = (
    "source_row",
    *_MONTH_COLUMNS,
    "rating",
    "helpful_vote",
    "verified_purchase",
)


class RatingMonthly(StreamJob):
    """Aggregate ratings by month, counting only each review's record with the lowest `source_row`.

    That record may arrive after a duplicate was counted, and Spark's streaming aggregations do not
    support retractions. A narrow ledger table, partitioned by month, therefore stores each counted
    record. A batch reads only its own months, adds its new records to the stored aggregates and
    retracts the superseded ones. The ledger and the aggregates are published together.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        facts_df = reviews.as_facts(
            reviews.clean(stream), reviews.DEFAULT_CATEGORY, "source_row"
        )
        return facts_df.select("review_id", *_REVIEW_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = Lake(batch_df.sparkSession, str(self.root))
        if lake.states.manifest().get("batch_id", -1) >= batch_id:
            return
        ledger = lake.member("ledger", _MONTH_COLUMNS)
        agg_table = lake.member(_AGGREGATE_TABLE)
        deduplicated_df = first_per_key(batch_df, ["review_id"], "source_row")
        update_condition = "new.source_row < old.source_row"
        upsert = stage_upsert(
            ledger, deduplicated_df, ["review_id"], changes_if=update_condition
        )
        changelog_df = union_by_name(
            upsert.touched.selectExpr(*_REVIEW_COLUMNS, "1 AS weight"),
            upsert.changes.selectExpr("old.*", "-1 AS weight"),
        )
        delta_df = gold.aggregate_rating_totals(
            changelog_df, *_MONTH_COLUMNS, weight=col("weight")
        )
        sums = [
            F.sum(name).alias(name) for name in delta_df.drop(*_MONTH_COLUMNS).columns
        ]
        monthly_df = (
            union_by_name(agg_table.read_or_empty(delta_df.schema), delta_df)
            .groupBy(*_MONTH_COLUMNS)
            .agg(*sums)
        )
        agg_version = agg_table.stage(monthly_df.withColumns(gold.rating_metrics(4)))
        lake.publish(
            {ledger.name: upsert.version, agg_table.name: agg_version},
            batch_id=batch_id,
        )
        ledger.compact(MAX_LEDGER_VERSIONS)

    def result(self) -> DataFrame:
        agg_table = VersionedTable(self.spark, str(self.root / _AGGREGATE_TABLE))
        return agg_table.read().select(*gold.RATING_MONTHLY_COLUMNS)
