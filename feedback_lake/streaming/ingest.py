"""Continuous ingestion of review JSONL into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when

from feedback_lake.operators.frames import union_by_name
from feedback_lake.operators.scratch import cached
from feedback_lake.plans import reviews
from feedback_lake.schemas import FACT_PARTITIONS, FACT_REVIEW, STRING, STRINGS, struct
from feedback_lake.sources.jsonl import parse_reviews
from feedback_lake.sources.lines import is_data_file
from feedback_lake.streaming.job import (
    StreamJob,
    append_batch,
    deduplicate_stream,
    read_appended,
)

_QUARANTINE_SCHEMA = struct(file_name=STRING, line=STRING, reasons=STRINGS)


class SilverIngest(StreamJob):
    """Write deduplicated valid reviews and quarantine invalid lines with their rejection reasons."""

    def __init__(
        self, spark: SparkSession, root: str, category: str = reviews.DEFAULT_CATEGORY
    ):
        super().__init__(spark, root)
        self.category = category

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed_df = parse_reviews(stream.filter(is_data_file()))
        facts_df = reviews.as_facts(reviews.clean(parsed_df), self.category).drop(
            "review_text"
        )
        violated_rules = [
            when(is_violated, rule)
            for rule, is_violated in reviews.violations().items()
        ]
        reasons = when(col("malformed"), lit(["malformed"])).otherwise(
            array_compact(array(*violated_rules))
        )
        rejected_df = parsed_df.filter(~reviews.is_valid().eqNullSafe(True))
        return union_by_name(
            deduplicate_stream(facts_df, "review_id"),
            rejected_df.select("file_name", "line", reasons.alias("reasons")),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            facts_df = reviews.as_facts(
                batch_df.filter("reasons IS NULL"), self.category
            )
            append_batch(facts_df, self.root / "fact_review", batch_id, FACT_PARTITIONS)
            rejected_df = batch_df.filter("reasons IS NOT NULL").select(
                *_QUARANTINE_SCHEMA.names
            )
            append_batch(rejected_df, self.root / "quarantine", batch_id)

    def result(self) -> DataFrame:
        return read_appended(self.root / "fact_review", FACT_REVIEW)

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines."""
        return read_appended(self.root / "quarantine", _QUARANTINE_SCHEMA)
