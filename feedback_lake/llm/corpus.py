"""Reading a corpus: its texts, its folds, bounded samples and bounded blocks for Python."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedback_lake.operators.dedup import top_per_key

BLOCK_BYTES = 8 * 2**20

# Added to the size of every text, so that a block of empty texts is bounded too.
_ROW_BYTES = 64

Columns = Mapping[str, Any]


def sanitized_text() -> Column:
    """The `text` column as every operator sees it: never null, and valid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """The id and whole text of each row, with further columns if any are given."""
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *more
    )


def text_hash() -> Column:
    """Tells apart rows that share an id or have none."""
    return xxhash64(sanitized_text()).alias("text_hash")


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Each row packed into `document`, where no name can clash, beside a `row_key` to join on."""
    # With the exact type of a stored key, a join needs no cast and can reuse a partitioning.
    identity = struct("doc_id", text_hash()).cast(
        "struct<doc_id: long, text_hash: long>"
    )
    return docs.select(struct("*").alias("document"), identity.alias("row_key"))


def select_row_keys(results: DataFrame) -> DataFrame:
    """The `row_key` of each result. Being structs, keys match even where the id is null."""
    return results.select(struct("doc_id", "text_hash").alias("row_key"))


def is_held_out(folds: int) -> Column:
    """Whether a row is in fold 0, by the CRC-32 of its id as text. A row without an id is not."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def bounded_sample(
    rows: DataFrame, group: str, sizes: Mapping[Any, int], limit: int
) -> DataFrame:
    """At most `limit` rows of each group, whose `sizes` are known, numbered in `draw`.

    Rows are drawn by a hash of their content, so partitioning has no effect. A cut-off on that
    hash leaves about twice the limit to be shuffled.
    """
    lot = pmod(xxhash64(*rows.columns), lit(2**53))
    shares = map_from_arrays(
        lit(list(sizes)).cast(ArrayType(rows.schema[group].dataType)),
        lit([(2 * limit + 50) / size for size in sizes.values()]).cast("array<double>"),
    )
    likely = rows.where(lot < shares[col(group)] * 2**53)
    return top_per_key(likely, [group], [lot], limit, "draw")


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, for work that yields plain columns by name."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(run, declared)


def annotate(
    rows: DataFrame, prepare: Callable[[], Callable[[pa.Array], Columns]], schema: str
) -> DataFrame:
    """Replace `text` with columns computed from it, without a shuffle.

    `prepare` runs once in each task and returns the function that maps a block of texts to columns.
    """
    carried = [(name, kind) for name, kind in rows.dtypes if name != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compute = prepare()
        for block in iter_blocks(batches):
            yield {name: block[name] for name, _ in carried} | dict(
                compute(block["text"])
            )

    return map_batches(rows, work, ", ".join([*map(" ".join, carried), schema]))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that pass `block_bytes` of text by less than one document."""
    held, room = [], block_bytes
    for batch in batches:
        while len(batch):
            filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
            taken = min(int(np.searchsorted(filled, room)) + 1, len(batch))
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - filled[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.concat_batches(held)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Rows that hold large arrays, one at a time, with those arrays as numpy arrays."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.schema.names, map(_unwrap, cells)))


def as_columns(rows: Sequence[Sequence[Any]], names: Sequence[str]) -> Columns:
    """Turn tuples, possibly none, into columns by name."""
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def _unwrap(cell: pa.Scalar) -> Any:
    if isinstance(cell, pa.ListScalar):
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()
