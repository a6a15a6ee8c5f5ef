"""Shared streaming job utilities: query startup, deduplication and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import BooleanType, StructType
from pyspark.sql.streaming import StreamingQuery

from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.scratch import own_scratch
from feedback_lake.session import get_shuffle_partitions, temporary_settings
from feedback_lake.sources.sinks import read_parquet
from feedback_lake.sources.storage import Location
from feedback_lake.sources.versions import VersionedTable

# A duplicate may arrive years after the original, so there is no watermark and state never expires.
# RocksDB keeps the state on disk, and each batch uploads only its changelog to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so queries must not start concurrently.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one directory.

    When restarted with the same directory, a job resumes from its checkpoint. Spark may then
    replay the last batch, so `write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given.

        The number of state partitions is fixed on the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_adaptively)
            .option("checkpointLocation", str(self.root / "_checkpoint"))
            .trigger(**trigger)
        )
        num_partitions = state_partitions or get_shuffle_partitions(self.spark)
        settings = STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with _START_LOCK, temporary_settings(self.spark, settings):
            return writer.start()

    def drain(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop, and return the job's output table."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def _write_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch with the session's AQE settings, as Spark disables AQE in stateful streams."""
        config_keys = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
        session_settings = {key: self.spark.conf.get(key) for key in config_keys}
        with temporary_settings(batch_df.sparkSession, session_settings), own_scratch(
            self.spark, "batch"
        ):
            self.write_batch(batch_df, batch_id)


@arrow_udf(BooleanType())
def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    return pa.array(pc.index_in(keys, keys).to_numpy() == np.arange(len(keys)))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each key. Only the keys are stored as state.

    Streaming deduplication has no map-side step of its own. Dropping duplicates within each
    Arrow batch first prevents a hot key from overloading a single task.
    """
    return stream.filter(_is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def append_batch(
    df: DataFrame,
    table: Location,
    batch_id: int,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    """Append rows partitioned by `batch_id`. A replayed batch overwrites only its own partitions."""
    df = df.hint("rebalance", *partition_by).withColumn("batch_id", lit(batch_id))
    df = df.sortWithinPartitions(*partition_by, "batch_id", *order_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, "batch_id").parquet(str(table))


def read_appended(table: Location, schema: StructType) -> DataFrame:
    """Read all batches of a table written by `append_batch`."""
    if not table.exists():
        return from_dicts(table.spark, [], schema)
    return read_parquet(table.spark, str(table), schema)


def commit_batch(
    df: DataFrame,
    table: VersionedTable,
    batch_id: int,
    only: Iterable[Sequence] | None = None,
) -> None:
    """Overwrite the table, or the partitions in `only`, unless this batch is already committed."""
    if table.manifest().get("batch_id", -1) < batch_id:
        table.replace(df, only, batch_id=batch_id)
    else:
        # The batch must still be executed, or its state store updates would be lost.
        df.write.format("noop").mode("append").save()
