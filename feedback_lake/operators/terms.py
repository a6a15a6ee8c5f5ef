"""Term statistics of a `review_text` column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import StructType

from feedback_lake.functions.terms import count_terms, distinct_words, unpack_pairs
from feedback_lake.schemas import BIGINT, INT, STRING, STRINGS, struct

_TERM_ROW = struct(term=STRING, word_count=INT, term_count=BIGINT)
_TERM_TOTAL = struct(term=STRING, document_count=BIGINT, corpus_count=BIGINT)


def explode_terms(reviews: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per review and term, with `word_count` and `term_count`, without a shuffle."""
    schema = StructType([*reviews.select(*keep_cols).schema, *_TERM_ROW])
    names = schema.names

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_terms(batch["review_text"])
            word_count = pc.add(
                pc.count_substring(counts.terms, " "), pa.scalar(1, pa.int32())
            )
            passthrough = [batch[name].take(counts.row) for name in keep_cols]
            terms = [
                counts.terms.take(counts.term),
                word_count.take(counts.term),
                counts.count,
            ]
            yield pa.record_batch([*passthrough, *terms], names)

    return reviews.select(*keep_cols, "review_text").mapInArrow(explode_batches, schema)


def term_totals(reviews: DataFrame, group_by: str | None = None) -> DataFrame:
    """Compute document and corpus frequency per term, optionally grouped by `group_by`.

    Each group has an extra row with a null term, whose `document_count` is the group's review
    count, including reviews without words. Batches are pre-aggregated before the shuffle.
    """
    group_col = group_by or "_everything"
    texts = reviews.select(group_by or lit(0).alias(group_col), "review_text")
    schema = StructType([texts.schema[group_col], *_TERM_TOTAL])
    names = schema.names

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[group_col].dictionary_encode(null_encoding="encode")
            group_ids = groups.indices.to_numpy().astype(np.int64)
            sizes = np.bincount(group_ids)
            null_terms = pa.nulls(len(sizes), pa.string())
            yield pa.record_batch(
                [groups.dictionary, null_terms, sizes, np.zeros_like(sizes)], names
            )

            counts = count_terms(batch["review_text"])
            pairs = pa.array(
                group_ids[counts.row] << 32 | counts.term
            ).dictionary_encode()
            pair_group_ids, pair_term_ids = unpack_pairs(pairs.dictionary.to_numpy())
            pair_ids = pairs.indices.to_numpy()
            totals = [
                np.bincount(pair_ids),
                np.bincount(pair_ids, counts.count).astype(np.int64),
            ]
            key_arrays = [
                groups.dictionary.take(pair_group_ids),
                counts.terms.take(pair_term_ids),
            ]
            yield pa.record_batch([*key_arrays, *totals], names)

    sums = [F.sum(name).alias(name) for name in ("document_count", "corpus_count")]
    keys = [group_by, "term"] if group_by else ["term"]
    return texts.mapInArrow(aggregate_batches, schema).groupBy(*keys).agg(*sums)


def frequent_term_lower_bounds(reviews: DataFrame, resolution: int) -> DataFrame:
    """Return lower bounds on term `occurrences`, with error below 1/resolution of the total.

    Each batch emits only the terms that reach 1/resolution of its own occurrences (at most
    `resolution` terms), so rare terms are never shuffled. The null term holds the exact total.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_terms(batch["review_text"])
            totals = np.bincount(counts.term, counts.count).astype(np.int64)
            frequent_ids = np.flatnonzero(totals * resolution >= totals.sum())
            terms = pa.concat_arrays(
                [counts.terms.take(frequent_ids), pa.nulls(1, pa.string())]
            )
            occurrences = np.append(totals[frequent_ids], totals.sum())
            yield pa.record_batch({"term": terms, "occurrences": occurrences})

    texts = reviews.select("review_text")
    partial_counts = texts.mapInArrow(
        count_frequent_terms, "term string, occurrences bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


@arrow_udf(STRINGS)
def words_in_order(texts: pa.Array) -> pa.Array:
    """Return the distinct words of each text in order of first occurrence."""
    return distinct_words(texts)
