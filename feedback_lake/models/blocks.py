"""Sparse matrix blocks of training examples, with exact, order-independent summation."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row

from feedback_lake.functions.terms import tfidf
from feedback_lake.models.features import broadcast_vocabulary

# A chunk of rows, as arrays of labels, row lengths, term indices and feature values.
Run = tuple[np.ndarray, ...]
# The same `arrays` for a whole batch, serialized to bytes, with their dtypes in `kinds`.
Block = Row

# Feature values and loss derivatives are quantized to integer multiples of 1 / scale.
_QUANTIZATION_SCALE = 2**15

# Sized so that a chunk's arrays fit in the CPU cache.
_ROWS_PER_CHUNK = 1024
_SUMS_PER_MERGE = 64


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed-point precision so that pairwise products sum exactly."""
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def build_feature_blocks(
    reviews: DataFrame, vocabulary: pa.Table, label: Column
) -> RDD:
    """Build one `Block` of TF-IDF features per batch of reviews.

    Every row ends with a constant feature, whose coefficient is the intercept.
    """
    vocabulary_bc = broadcast_vocabulary(reviews.sparkSession, vocabulary)
    intercept_idx = len(vocabulary)
    dtypes = ["int8", "int32", np.min_scalar_type(intercept_idx).name, "uint16"]

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, term_idx, values = tfidf(batch["review_text"], *vocabulary_bc.value)
        lengths = np.bincount(row_idx, minlength=len(batch))
        row_ends = np.cumsum(lengths)
        arrays = [
            batch["label"].to_numpy(),
            lengths + 1,
            np.insert(term_idx, row_ends, intercept_idx),
            np.rint(np.insert(values, row_ends, 1) * _QUANTIZATION_SCALE),
        ]
        serialized = [
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, dtypes)
        ]
        return pa.record_batch({"arrays": [serialized], "kinds": [dtypes]})

    labelled_df = reviews.select(label.alias("label"), "review_text")
    schema = "arrays array<binary>, kinds array<string>"
    return labelled_df.mapInArrow(
        lambda batches: _spool_batches(map(pack_batch, batches)), schema
    ).rdd


def _spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spool all of a task's batches to a temporary file before yielding any.

    A task can stall if it emits a large batch while much of its input is unread on the socket.
    """
    if (first_batch := next(batches, None)) is None:
        return
    with tempfile.TemporaryFile() as spool_file:
        with pa.ipc.new_stream(spool_file, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        spool_file.seek(0)
        yield from pa.ipc.open_stream(spool_file)


def unpack_block(block: Block) -> Iterator[Run]:
    """Deserialize a block into row chunks with `intp` term indices and dequantized values."""
    labels, lengths, term_idx, values = map(np.frombuffer, block.arrays, block.kinds)
    end = 0
    for first_row in range(0, len(labels), _ROWS_PER_CHUNK):
        row_slice = slice(first_row, first_row + _ROWS_PER_CHUNK)
        start, end = end, end + lengths[row_slice].sum()
        entries = term_idx[start:end].astype(np.intp), values[start:end] * (
            1 / _QUANTIZATION_SCALE
        )
        yield labels[row_slice], lengths[row_slice], *entries


def exact_sum(blocks: RDD, sum_block: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum per-block arrays exactly. Each must be built from products of two quantized values."""

    def sum_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        # Sum the integer and fractional parts separately so that neither exceeds float64 precision.
        yield sum(np.array(np.modf(sum_block(block))) for block in partition)

    return sum_on_executors(blocks.mapPartitions(sum_partition), finish=sum)


def sum_on_executors(
    sums: RDD, finish: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> np.ndarray:
    """Tree-reduce one array per partition on the executors, collecting only the final sum."""
    while (num_partitions := sums.getNumPartitions()) > 1:
        num_reducers = math.ceil(num_partitions / _SUMS_PER_MERGE)
        sums = sums.repartition(num_reducers).mapPartitions(
            lambda partials: [sum(partials)]
        )
    (total,) = sums.map(finish).collect()
    return total
