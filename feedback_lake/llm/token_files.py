"""Store a corpus as a single indexed stream of token ids, in compressed byte or bit planes.

    shards/*.bin    concatenated chunks; each chunk has one zstandard frame per plane
    index/          Parquet, one row per shard: its file and token offset, the byte offset, id count
                    and frame sizes of each chunk, and the id and length of each document
    manifest.json   layout and totals; written last, so a folder without it is incomplete

Every chunk in a shard except the last has the same number of ids, so random access to a token
reads only one chunk. Documents never span shards. Each task attempt writes its own files, and
only those from the attempt that Spark commits are indexed, so a lost executor can leave orphaned
files but cannot corrupt the output.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    size,
    spark_partition_id,
)

from feedback_lake.errors import OutputExistsError
from feedback_lake.llm.corpus import (
    Columns,
    iter_blocks,
    map_batches,
    text_hash,
    select_texts,
)
from feedback_lake.llm.planes import PLANE_BITS, compress_planes, restore_planes
from feedback_lake.llm.tokenizing import build_batch_encoder
from feedback_lake.llm.words import Ragged, lengths_to_offsets
from feedback_lake.operators.frames import as_dict, alias_columns
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import materialize
from feedback_lake.session import get_shuffle_partitions
from feedback_lake.sources.storage import Location
from feedback_lake.sources.task_files import open_for_reading, open_for_writing

_SHARDS_SCHEMA = (
    "file string, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "chunks array<struct<offset: long, n_ids: long, frame_bytes: array<long>>>"
)
_INDEX_SCHEMA = f"{_SHARDS_SCHEMA}, start long"


@dataclass(frozen=True)
class TokenFormat:
    """Token storage options: 'byte' or 'bit' planes, one shard per `shard_text_bytes` of text."""

    layout: str = "byte"
    chunk_ids: int = 2**16
    shard_text_bytes: int = 8 * 2**20
    level: int = 1

    def __post_init__(self):
        if (
            self.layout not in PLANE_BITS
            or min(self.chunk_ids, self.shard_text_bytes) < 1
        ):
            raise ValueError(
                "layout must be 'byte' or 'bit', and sizes must be positive"
            )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    token_format: TokenFormat = TokenFormat(),
) -> dict[str, Any]:
    """Tokenize each text, append `end_id`, and write the ids in ascending `doc_id` order.

    Sorting the texts takes one shuffle. `folder` must be new or empty. Null and empty texts encode
    to `end_id` only. Null `doc_id` values sort first, ties are broken by text hash, and duplicate
    rows are preserved. An empty input produces a folder with no shards.
    Returns the manifest.
    """
    spark = docs.sparkSession
    root = Location(spark, folder)
    if root.names():
        raise OutputExistsError(f"{folder} is not empty")
    tokenizer_bytes = Location(spark, tokenizer_path).read_bytes()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_bytes.decode())
    shard_folder = (root / "shards").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = build_batch_encoder(tokenizer_bc.value)
        for block in iter_blocks(batches, token_format.shard_text_bytes):
            ids = encode(block["text"]).ended_with(end_id)
            file_name = f"{uuid.uuid4().hex}.bin"
            yield {
                "file": [file_name],
                "n_ids": [len(ids.values)],
                "doc_ids": [block["doc_id"].to_pylist()],
                "doc_lengths": [ids.lengths],
                "chunks": [
                    _write_shard(
                        f"{shard_folder}/{file_name}", ids.values, token_format
                    )
                ],
            }

    # Duplicates can sort in any order, so salt with the source partition id to reduce skew.
    texts_df = select_texts(docs, text_hash(), spark_partition_id().alias("origin"))
    sorted_df = texts_df.orderBy("doc_id", "text_hash", "origin")
    shards_df = map_batches(sorted_df, write_partition, _SHARDS_SCHEMA)
    numbered_df = materialize(
        shards_df.withColumn("place", monotonically_increasing_id())
    )
    offsets_df = running_totals(numbered_df, ["place"], {"end": "n_ids"})
    index_df = offsets_df.withColumn("start", expr("end - n_ids")).drop(
        "place", "end", "end_total"
    )
    index_df.write.parquet(str(root / "index"))
    totals = alias_columns(
        shards=count("*"), documents=F.sum(size("doc_ids")), ids=F.sum("n_ids")
    )
    manifest = {
        **asdict(token_format),
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_bytes).hexdigest(),
        **as_dict(read_index(spark, folder).agg(*totals).fillna(0)),
    }
    (root / "manifest.json").commit_json(manifest)
    return manifest


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read chunk and document metadata, one row per shard. `start` is its global token offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        str(Location(spark, folder) / "index")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored documents as `doc_id`, `start`, `n_tokens` and `ids`, including the end id."""
    return map_stored_tokens(
        spark, folder, lambda ids: {"ids": ids.to_arrow()}, "ids array<long>"
    )


def map_stored_tokens(
    spark: SparkSession,
    folder: str,
    compute_columns: Callable[[Ragged], Columns],
    schema: str,
) -> DataFrame:
    """Read each document's `doc_id`, `start` and `n_tokens`, plus columns derived from its ids."""
    root = Location(spark, folder)
    manifest = (root / "manifest.json").read_json()
    shard_folder = (root / "shards").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(len(batch)):
                (shard,) = batch.slice(row_idx, 1).to_pylist()
                uri = f"{shard_folder}/{shard['file']}"
                offsets = lengths_to_offsets(shard["doc_lengths"])
                ids = read_chunks(uri, shard["chunks"], manifest["layout"])
                yield {
                    "doc_id": shard["doc_ids"],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": shard["doc_lengths"],
                    **compute_columns(Ragged(ids, offsets)),
                }

    # The index is far smaller than the shards, so its input splits would leave most cores idle.
    num_partitions = max(1, min(manifest["shards"], get_shuffle_partitions(spark)))
    index_df = read_index(spark, folder).repartitionByRange(num_partitions, "start")
    return map_batches(
        index_df, read_partition, f"doc_id long, start long, n_tokens long, {schema}"
    )


def read_chunks(
    uri: str, chunks: Sequence[Mapping[str, Any]], layout: str
) -> np.ndarray:
    """Read token ids for the given chunk index entries, fetching only their byte ranges."""
    decoded_chunks = []
    with open_for_reading(uri) as file:
        for chunk in chunks:
            offsets = lengths_to_offsets(chunk["frame_bytes"])
            content = file.read_at(offsets[-1], chunk["offset"])
            frames = [content[start:end] for start, end in pairwise(offsets)]
            decoded_chunks.append(
                restore_planes(frames, chunk["n_ids"], layout).astype("<u4")
            )
    return np.concatenate(decoded_chunks)


def _write_shard(
    uri: str, ids: np.ndarray, token_format: TokenFormat
) -> list[dict[str, Any]]:
    chunks, offset = [], 0
    with open_for_writing(uri) as file:
        for start in range(0, len(ids), token_format.chunk_ids):
            chunk_tokens = ids[start : start + token_format.chunk_ids]
            frames = compress_planes(
                chunk_tokens, token_format.layout, token_format.level
            )
            sizes = [len(frame) for frame in frames]
            chunks.append(
                {"offset": offset, "n_ids": len(chunk_tokens), "frame_bytes": sizes}
            )
            offset += file.write(b"".join(frames))
    return chunks
