"""Immutable, fingerprinted versions of the training table for tracking model lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit
from pyspark.sql.types import StructType

from feedback_lake.errors import LakeError
from feedback_lake.functions.canonical import set_digest
from feedback_lake.functions.labels import SPLITS
from feedback_lake.jobs import Report
from feedback_lake.operators.frames import (
    from_dicts,
    alias_columns,
    build_spine,
    union_by_name,
)
from feedback_lake.plans import gold
from feedback_lake.plans.reviews import DEFAULT_CATEGORY, filter_category
from feedback_lake.schemas import FACT_REVIEW
from feedback_lake.sources.sinks import read_parquet, write_parquet
from feedback_lake.sources.versions import Versions, read_current

_HISTORY_COLUMNS = (
    "version_no int, split_name string, row_count bigint, low_rating_rows bigint,"
    " added_rows bigint, content_digest bigint"
)


class TrainingSets(Versions):
    """Versioned training tables with a pointer to the current version."""

    def add(self, dataset: DataFrame) -> int:
        """Write a version partitioned by split, profile the written files and make it current."""
        previous = self.latest()
        version = self.next_number()
        path = str(self.folder(version))
        write_parquet(dataset, path, ["split_name"])
        stored = read_parquet(self.spark, path, dataset.schema)
        stats = _compute_split_stats(
            stored, self.read(previous) if previous else stored.limit(0)
        )
        manifest = {
            "previous_version": previous,
            "splits": stats.toArrow().sort_by("split_name").to_pylist(),
            "schema": dataset.schema.jsonValue(),
        }
        self.publish(version, manifest)
        self.make_current(version)
        return version

    def current(self) -> int:
        """Return the version most recently marked as current."""
        if not (version := self.marked()):
            raise LakeError(f"{self.root} has no current version")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.current()
        schema = StructType.fromJson(self.manifest(version)["schema"])
        return read_parquet(self.spark, str(self.folder(version)), schema)

    def history(self) -> DataFrame:
        """Return row counts, added rows and content digest per split of each published version."""
        rows = [
            {"version_no": version, **split_stats}
            for version in filter(self.is_published, reversed(self.started()))
            for split_stats in self.manifest(version)["splits"]
        ]
        return from_dicts(self.spark, rows, _HISTORY_COLUMNS)


def _compute_split_stats(current: DataFrame, previous: DataFrame) -> DataFrame:
    previous_ids = previous.select("review_id", lit(True).alias("earlier"))
    joined = current.join(previous_ids, "review_id", "left")
    return (
        union_by_name(joined, build_spine(current.sparkSession, split_name=SPLITS))
        .groupBy("split_name")
        .agg(
            *alias_columns(
                row_count=count("review_id"),
                low_rating_rows=count_if(col("low_rating") == 1),
                added_rows=count("review_id") - count("earlier"),
                content_digest=set_digest(concat("review_id", lit("|"), "rating")),
            )
        )
    )


def version_training_set(
    spark: SparkSession, facts_path: str, root: str, category: str = DEFAULT_CATEGORY
) -> Report:
    """Build the training table from stored facts and publish it as the new current version."""
    training_sets = TrainingSets(spark, root)
    facts = filter_category(read_current(spark, facts_path, FACT_REVIEW), category)
    return _describe_version(
        training_sets, training_sets.add(gold.model_training(facts))
    )


def restore_training_set(spark: SparkSession, root: str, version: int) -> Report:
    """Roll back to an earlier training set version without modifying any data."""
    training_sets = TrainingSets(spark, root)
    training_sets.make_current(version)
    return _describe_version(training_sets, version)


def _describe_version(training_sets: TrainingSets, version: int) -> Report:
    stats = training_sets.manifest(version)["splits"]
    return {
        "current_version": version,
        "path": str(training_sets.folder(version)),
        "splits": stats,
    }
