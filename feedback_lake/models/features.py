"""TF-IDF over word unigrams and bigrams.

Fitting the vocabulary takes one aggregation. Applying it needs no shuffle: its size is capped by
a parameter regardless of data volume, so it can be broadcast.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, first, isnull, ln, row_number
from pyspark.sql.types import StructType

from feedback_lake.functions.terms import tfidf
from feedback_lake.operators.terms import term_totals
from feedback_lake.schemas import DOUBLE, INT, STRING, struct
from feedback_lake.session import get_shuffle_partitions

# Vocabulary settings for the low-rating classifier.
MAX_FEATURES = 50_000
MIN_DF = 2

# A vocabulary of this size takes about 40 MB in each task.
MAX_BROADCAST_TERMS = 1_000_000

# The global top-k merges one candidate list per partition, so cap the partition count.
_MAX_SHORTLISTS = 256


def select_vocabulary(
    term_counts: DataFrame, max_features: int = MAX_FEATURES, min_df: int = MIN_DF
) -> DataFrame:
    """Select the most frequent `term_totals` terms that meet `min_df`, adding index and IDF."""
    if not 1 <= max_features <= MAX_BROADCAST_TERMS:
        raise ValueError(f"max_features must lie between 1 and {MAX_BROADCAST_TERMS}")
    is_corpus_size = isnull("term")
    eligible_df = term_counts.filter(col("document_count") >= min_df)
    if get_shuffle_partitions(term_counts.sparkSession) > _MAX_SHORTLISTS:
        eligible_df = eligible_df.repartition(_MAX_SHORTLISTS, "term")
    frequency_order = [is_corpus_size.desc(), desc("corpus_count"), "term"]
    top_terms_df = eligible_df.orderBy(*frequency_order).limit(max_features + 1)

    # The null-term row holds the total review count. It sorts first and gets index -1.
    term_window = Window.orderBy("term")
    review_count = first("document_count").over(term_window)
    return top_terms_df.select(
        "term",
        (row_number().over(term_window) - 2).alias("term_index"),
        "document_count",
        "corpus_count",
        (ln((1 + review_count) / (1 + col("document_count"))) + 1).alias("idf"),
    ).filter("term_index >= 0")


def fit_vocabulary(
    reviews: DataFrame, max_features: int = MAX_FEATURES, min_df: int = MIN_DF
) -> DataFrame:
    """Fit a vocabulary on the given reviews. Pass the training split only."""
    return select_vocabulary(term_totals(reviews), max_features, min_df)


def collect_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect a fitted vocabulary (at most `max_features` rows) to the driver in index order."""
    return (
        vocabulary.toArrow()
        .sort_by("term_index")
        .select(["term", "document_count", "idf"])
    )


def broadcast_vocabulary(spark: SparkSession, vocabulary: pa.Table) -> Broadcast:
    """Broadcast a collected vocabulary as a (terms, idf) tuple."""
    lookup = vocabulary["term"].combine_chunks(), vocabulary["idf"].to_numpy()
    return spark.sparkContext.broadcast(lookup)


def compute_tfidf_weights(
    reviews: DataFrame, vocabulary: pa.Table, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per review and matching vocabulary term, with `term_index` and `weight`."""
    vocabulary_bc = broadcast_vocabulary(reviews.sparkSession, vocabulary)
    tfidf_fields = struct(term=STRING, term_index=INT, weight=DOUBLE)
    schema = StructType([*reviews.select(*passthrough_columns).schema, *tfidf_fields])
    column_names = schema.names

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf = vocabulary_bc.value
        for batch in batches:
            row_idx, term_idx, weights = tfidf(batch["review_text"], terms, idf)
            passthrough = [batch[name].take(row_idx) for name in passthrough_columns]
            yield pa.record_batch(
                [*passthrough, terms.take(term_idx), term_idx.astype("int32"), weights],
                column_names,
            )

    return reviews.select(*passthrough_columns, "review_text").mapInArrow(
        compute_weights, schema
    )
