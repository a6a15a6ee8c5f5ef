"""Intermediate results on shared storage, where they survive the loss of any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import LakeError
from feedback_lake.sources.storage import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDERS: dict[str, Location] = {}
_JOB_FOLDER: ContextVar[Location] = ContextVar("job_folder")


def _scratch_folder(spark: SparkSession) -> Location:
    """The running job's folder, else the application's own folder inside the shared one."""
    application = spark.sparkContext.applicationId
    if application not in _RUN_FOLDERS:
        shared = Location(spark, _shared_root(spark))
        _RUN_FOLDERS[application] = TemporaryFolder(shared, "feedback-lake").location
    return _JOB_FOLDER.get(_RUN_FOLDERS[application])


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return root
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise LakeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in this run's own folder, which is removed when the application ends."""
    return str(_scratch_folder(spark) / f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def own_scratch(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Give a block a scratch folder of its own, which is removed as soon as the block succeeds.

    After a failure it stays until the application ends, since the error may point into it.
    """
    folder = TemporaryFolder(_scratch_folder(spark), purpose)
    outer = _JOB_FOLDER.set(folder.location)
    try:
        yield
    finally:
        _JOB_FOLDER.reset(outer)
    folder.remove()


def frees_its_scratch(job: Callable[..., Any]) -> Callable[..., Any]:
    """Run a job with its `own_scratch`."""

    @wraps(job)
    def run(spark: SparkSession, *arguments: Any, **options: Any) -> Any:
        with own_scratch(spark, job.__name__):
            return job(spark, *arguments, **options)

    return run


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a frame once into a scratch table, cutting its lineage.

    Unlike a cache, the table is pruned by column, has a size that the planner knows and needs no
    recomputation after an executor is lost.
    """
    path = scratch_path(frame.sparkSession, "table")
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Compute a step into a scratch table, and free the scratch tables that it made on the way."""
    path = scratch_path(spark, "table")
    with own_scratch(spark, "step"):
        frame = step()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a frame for the length of a block. Its lineage stays, so lost parts are recomputed."""
    frame.persist()
    try:
        if eager:
            frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()
