"""Compute the training count of the n-gram ending at each token of a corpus.

Counts are neither pruned nor broadcast. The corpus is stored as blocks of bounded size. Each block
sends its distinct n-grams, as 64-bit hashes with local counts, to shards partitioned by hash range.
Each shard sums the counts and returns the totals in request order. This pre-aggregation limits a
frequent n-gram to one entry per block, which avoids skew between shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedback_lake.llm.corpus import (
    Columns,
    iter_rows,
    iter_blocks,
    map_batches,
    select_texts,
)
from feedback_lake.llm.packing import (
    pack_counts,
    pack_hashes,
    unpack_counts,
    unpack_hashes,
)
from feedback_lake.llm.planes import compress_planes, restore_planes
from feedback_lake.llm.words import (
    Ragged,
    lengths_to_offsets,
    extend_hashes,
    hash_words,
    split_words,
)
from feedback_lake.operators.frames import union_by_name
from feedback_lake.operators.scratch import materialize
from feedback_lake.session import get_shuffle_partitions, temporary_settings

SHARD_TOKENS = 2**20

_BLOCK_BYTES = 4 * 2**20
_TOKENS_PER_BATCH = 2**17

# Sentinel hashes for the start-of-document context and the end-of-document token.
_BEGIN, _END = np.uint64(1), np.uint64(2)

_BLOCKS_SCHEMA = (
    "sequence int, tuning boolean, "
    "doc_ids array<long>, training array<boolean>, lengths array<long>, "
    "word_hashes binary, word_planes array<binary>, "
    "all_tokens long, train_tokens long, train_documents long"
)
_REQUESTS_SCHEMA = "block int, tuning boolean, shard long, keys binary, counts binary"
_RESPONSES_SCHEMA = (
    "block int, tuning boolean, shard long, totals binary, shard_ngrams long"
)

# Keep Arrow batches small because the JVM retains the off-heap buffers used to send them.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES // 2),
}


@dataclass(frozen=True)
class CountedBlock:
    """Documents with concatenated tokens, and one array per n-gram order, from 1 up.

    `ngrams` holds block-local n-gram IDs, and `counts` holds their training counts.
    """

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    ngrams: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks, their n-gram counts, and training set statistics."""

    blocks: DataFrame
    replies: DataFrame
    order: int
    block_count: int
    train_tokens: int
    train_documents: int
    vocabulary_size: int

    def map(
        self,
        func: Callable[[CountedBlock], Columns],
        schema: str,
        tuning_only: bool = False,
    ) -> DataFrame:
        """Cogroup each block with its counts and apply `func` to produce rows."""
        order = self.order
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            results = map(func, _iter_counted_blocks(block, responses, order))
            return pa.concat_tables(
                pa.Table.from_pydict(result, arrow_schema) for result in results
            )

        # Blocks are few and large, so assign them round-robin. Hash partitioning would cause skew.
        n_partitions = max(
            1, min(self.block_count, get_shuffle_partitions(self.blocks.sparkSession))
        )
        block_filter = col("tuning") if tuning_only else lit(True)
        grouped_blocks, grouped_responses = (
            df.where(block_filter)
            .repartitionById(n_partitions, "block")
            .groupBy("block", "tuning")
            for df in (self.blocks, self.replies)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )


def count_ngrams(
    docs: DataFrame,
    training: Column,
    tuning: Column,
    order: int,
    shard_tokens: int = SHARD_TOKENS,
) -> CountedCorpus:
    """Count n-grams up to `order` in the `training` rows, and look up the counts for all rows.

    Training rows flagged for `tuning` are stored separately from the rest of their block.
    """
    training = coalesce(training, lit(False))
    rows = select_texts(
        docs, training.alias("training"), (training & tuning).alias("tuning")
    )
    encoded = map_batches(rows, _encode_blocks, _BLOCKS_SCHEMA)
    blocks = materialize_and_free_shuffle(
        encoded.withColumn("task", spark_partition_id())
    )
    corpus_stats = blocks.agg(
        F.max("task") + 1,
        count_distinct("task", "sequence"),
        *map(F.sum, ("all_tokens", "train_tokens", "train_documents")),
    )
    n_partitions, block_count, total_tokens, *training_size = (
        value or 0 for value in corpus_stats.first()
    )
    blocks = blocks.withColumn("block", col("sequence") * n_partitions + col("task"))

    responses = {}
    for length in range(order, 0, -1):
        build_requests = partial(
            _build_count_requests,
            length=length,
            shards=total_tokens // shard_tokens + 1,
        )
        requests = map_batches(blocks.drop("doc_ids"), build_requests, _REQUESTS_SCHEMA)
        shard_totals = requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _RESPONSES_SCHEMA
        )
        responses[length] = materialize_and_free_shuffle(shard_totals).withColumn(
            "length", lit(length)
        )
    shard_vocabulary_sizes = (
        responses[1].groupBy("shard").agg(F.max("shard_ngrams").alias("words"))
    )
    (vocabulary_size,) = shard_vocabulary_sizes.agg(F.sum("words")).first()
    return CountedCorpus(
        blocks,
        union_by_name(*responses.values()),
        order,
        block_count,
        *training_size,
        vocabulary_size or 0,
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files before the next step writes more."""
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def lag_tokens(values: np.ndarray, lengths: np.ndarray, fill_value: Any) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` for the first token of each document."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(lengths)[:-1]] = fill_value
    return lagged


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for sequence, rows in enumerate(iter_blocks(batches, _BLOCK_BYTES)):
        for tuning in pc.unique(rows["tuning"]).to_pylist():
            block = _encode(rows.filter(pc.equal(rows["tuning"], tuning)))
            block |= {"sequence": sequence, "tuning": tuning}
            yield {name: [value] for name, value in block.items()}


def _encode(rows: pa.RecordBatch) -> dict[str, Any]:
    vocabulary, words = split_words(pc.ascii_lower(rows["text"]))
    tokens = words.ended_with(len(vocabulary))
    training_mask = rows["training"].to_numpy(zero_copy_only=False)
    # Assign small IDs to frequent words so that the high-order planes are mostly zero.
    frequency_order = np.argsort(-np.bincount(tokens.values))
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "training": training_mask,
        "lengths": tokens.lengths,
        "word_hashes": np.append(hash_words(vocabulary), _END)[
            frequency_order
        ].tobytes(),
        "word_planes": compress_planes(np.argsort(frequency_order)[tokens.values]),
        "all_tokens": len(tokens.values),
        "train_tokens": tokens.lengths[training_mask].sum(),
        "train_documents": training_mask.sum(),
    }


def _ngram_hashes(block: dict[str, Any], order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for each length up to `order`."""
    token_ids = restore_planes(block["word_planes"], block["all_tokens"])
    hashes = word_hashes = np.frombuffer(block["word_hashes"], np.uint64)[token_ids]
    yield hashes
    for _ in range(order - 1):
        hashes = extend_hashes(
            lag_tokens(hashes, block["lengths"], _BEGIN), word_hashes
        )
        yield hashes


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[Columns]:
    for block in iter_rows(batches):
        *_, hashes = _ngram_hashes(block, length)
        keys, counts = np.unique(hashes, return_counts=True)
        held_out_hashes = hashes[~np.repeat(block["training"], block["lengths"])]
        held_out_keys, held_out_counts = np.unique(held_out_hashes, return_counts=True)
        counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys))
        yield {
            "block": np.full(len(offsets) - 1, block["block"]),
            "tuning": np.full(len(offsets) - 1, block["tuning"]),
            "shard": shard_ids[offsets[:-1]],
            "keys": pack_hashes(Ragged(keys, offsets)),
            "counts": pack_counts(Ragged(counts, offsets)),
        }


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack_hashes(requests["keys"])
    _, ngram_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(ngram_ids, unpack_counts(requests["counts"])).astype(np.int64)
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "tuning", "shard")},
            "totals": pack_counts(Ragged(totals[ngram_ids], offsets)),
            "shard_ngrams": np.full(len(requests), np.count_nonzero(totals)),
        }
    )


def _iter_counted_blocks(
    stored: pa.Table, responses: pa.Table, order: int
) -> Iterator[CountedBlock]:
    """Yield a block and its counts in small batches, without splitting documents."""
    (block,) = iter_rows(stored.drop_columns("doc_ids").to_batches())
    ngram_ids, totals = [], []
    for length, hashes in enumerate(_ngram_hashes(block, order), 1):
        shard_responses = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")
        ngram_ids.append(np.unique(hashes, return_inverse=True)[1].astype(np.int32))
        totals.append(unpack_counts(shard_responses["totals"]))
    offsets = lengths_to_offsets(block["lengths"])
    _, batch_starts = np.unique(offsets[:-1] // _TOKENS_PER_BATCH, return_index=True)
    for start, end in pairwise([*batch_starts, len(offsets) - 1]):
        batch_ngram_ids = [ids[offsets[start] : offsets[end]] for ids in ngram_ids]
        yield CountedBlock(
            stored["doc_ids"][0].values[start:end],
            block["training"][start:end],
            block["lengths"][start:end],
            batch_ngram_ids,
            [counts[ids] for counts, ids in zip(totals, batch_ngram_ids)],
        )
