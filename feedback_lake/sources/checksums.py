"""SHA-256 checksums. Hashing is sequential, so each file group is streamed through one task."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedback_lake.operators.frames import from_dicts
from feedback_lake.session import get_shuffle_partitions
from feedback_lake.sources.task_files import open_for_reading

_READ_CHUNK_BYTES = 2**22


def compute_checksums(
    spark: SparkSession, file_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return (name, byte_count, sha256) for each named group of files, concatenated in order.

    Tasks read the files directly from storage, so only the paths are shuffled.
    """

    def hash_file_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (row for batch in batches for row in batch.to_pylist()):
            digest, byte_count = hashlib.sha256(), 0
            for uri in group["files"]:
                with open_for_reading(uri) as file:
                    while chunk := file.read(_READ_CHUNK_BYTES):
                        digest.update(chunk)
                        byte_count += len(chunk)
            checksum_columns = {
                "byte_count": [byte_count],
                "sha256": [digest.hexdigest()],
            }
            yield pa.record_batch({"name": [group["name"]], **checksum_columns})

    rows = [{"name": name, "files": list(files)} for name, files in file_groups.items()]
    num_partitions = max(1, min(len(rows), get_shuffle_partitions(spark)))
    groups_df = from_dicts(spark, rows, "name string, files array<string>")
    return groups_df.repartitionByRange(num_partitions, "name").mapInArrow(
        hash_file_groups, "name string, byte_count bigint, sha256 string"
    )
