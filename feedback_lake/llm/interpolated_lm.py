"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_(n-1)

P_0 is uniform over the vocabulary and one unknown word. The weight w depends on n and on the
context's frequency bucket, the bit length of its count. It is 0 for an unseen context.

The weights are fitted on tuning documents using leave-one-out counts. Starting with unigrams,
Spark aggregates the held-out events into a histogram of bounded size, and
expectation-maximisation (EM) runs on that histogram until it converges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from feedback_lake.llm.corpus import Columns, iter_rows, map_batches
from feedback_lake.llm.ngram_counts import (
    SHARD_TOKENS,
    CountedBlock,
    lag_tokens,
    count_ngrams,
    materialize_and_free_shuffle,
)
from feedback_lake.llm.planes import compress_planes, restore_planes
from feedback_lake.llm.words import lengths_to_offsets

BUCKETS = 64
BASE_PSEUDOCOUNT = 0.1

# Likelihood ratios are rounded to this many significant bits to bound the histogram size.
_RATIO_BITS = 6
_TOLERANCE = 1e-9

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double, deleted_perplexity double"
)


class ScoredCorpus(NamedTuple):
    """Document scores and per-bucket interpolation weights for each n-gram order, from 1 up."""

    scores: DataFrame
    weights: list[np.ndarray]


@dataclass(frozen=True)
class _TrainingSize:
    tokens: int
    documents: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_folds: int = 10,
    shard_tokens: int = SHARD_TOKENS,
) -> ScoredCorpus:
    """Train the model on rows where `training` is true, and score every row.

    Tokens are the ASCII-lowercased words of a text plus an end token. One training row in
    `tuning_folds`, chosen by hash, is also used to tune the weights. `score` is the log10
    probability of the text. `base_score` is the same under an add-0.1 unigram model, and `n_known`
    counts in-vocabulary tokens. Training rows score higher than `held_out` rows because they
    contribute to the counts. `deleted_perplexity` excludes a row's own n-grams from the counts, so
    it is comparable across all rows. For a held-out row it equals `perplexity`.

    Null and empty texts contain only the end token. Duplicate rows are counted and scored
    separately. Rows where `training` is null are held out. Without tuning rows the weights are
    0.5, and without training rows all scores are 0.
    """
    if order < 1 or tuning_folds < 1:
        raise ValueError("order and tuning_folds must be at least 1")
    tuning = xxhash64("doc_id", "text") % tuning_folds == 0
    corpus = count_ngrams(docs, training, tuning, order, shard_tokens)
    size = _TrainingSize(
        corpus.train_tokens, corpus.train_documents, corpus.vocabulary_size
    )
    schema = "lengths array<long>, count_planes array<binary>"
    held_out_counts = materialize_and_free_shuffle(
        corpus.map(_subtract_own_counts, schema, tuning_only=True)
    )

    weights: list[np.ndarray] = []
    for _ in range(order):
        count_events = partial(
            _count_events, order=order, size=size, weights=tuple(weights)
        )
        event_counts = map_batches(
            held_out_counts, count_events, "bucket int, ratio double, events long"
        )
        histogram = event_counts.groupBy("bucket", "ratio").sum("events").toArrow()
        sorted_histogram = histogram.sort_by(
            [("bucket", "ascending"), ("ratio", "ascending")]
        )
        weights.append(
            fit_weights(*[column.to_numpy() for column in sorted_histogram.columns])
        )
    return ScoredCorpus(
        corpus.map(partial(_score_block, size=size, weights=weights), _SCORES_SCHEMA),
        weights,
    )


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM, given likelihood `ratios` of the higher to the lower order.

    Add-one smoothing keeps fitted weights strictly between 0 and 1. Weights for buckets without
    events are interpolated from neighbouring buckets.
    """
    bucket_totals = np.bincount(buckets, event_counts, BUCKETS)
    weights, max_delta = np.full(BUCKETS, 0.5), 1.0
    while max_delta > _TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        responsibility = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        new_weights = (
            np.bincount(buckets, event_counts * responsibility, BUCKETS) + 1
        ) / (bucket_totals + 2)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    if (observed_buckets := np.flatnonzero(bucket_totals)).size:
        weights = np.interp(
            np.arange(BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0.0
    return weights


def _iter_mle_estimates(
    counts: Sequence[np.ndarray],
    lengths: np.ndarray,
    n_tokens: np.ndarray,
    n_documents: np.ndarray | int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token maximum-likelihood estimates and context buckets for each n-gram order.

    A context's count is that of the (n-1)-gram ending at the previous token. At the start of a
    document, it is the number of documents.
    """
    context_counts = n_tokens
    for ngram_counts in counts:
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = lag_tokens(ngram_counts, lengths, n_documents)


def _interpolate(
    weights: Sequence[np.ndarray],
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    vocabulary_size: int,
) -> np.ndarray | float:
    """Interpolate the first `len(weights)` estimates, leaving the rest unconsumed."""
    probability = 1 / (vocabulary_size + 1)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates):
        probability = probability + bucket_weights[bucket] * (estimate - probability)
    return probability


def _leave_one_out_counts(block: CountedBlock) -> list[np.ndarray]:
    """Return the training counts for each n-gram order, excluding each token's own document."""
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    adjusted_counts = []
    for ngram_ids, counts in zip(block.ngrams, block.counts):
        ngram_doc_keys = ngram_ids.astype(np.int64) * len(block.lengths) + doc_indices
        _, inverse, own_counts = np.unique(
            ngram_doc_keys, return_inverse=True, return_counts=True
        )
        adjusted_counts.append(
            counts - own_counts[inverse] * block.training[doc_indices]
        )
    return adjusted_counts


def _subtract_own_counts(block: CountedBlock) -> Columns:
    planes = compress_planes(np.concatenate(_leave_one_out_counts(block)))
    return {"lengths": [block.lengths], "count_planes": [planes]}


def _count_events(
    batches: Iterator[pa.RecordBatch],
    order: int,
    size: _TrainingSize,
    weights: Sequence[np.ndarray],
) -> Iterator[Columns]:
    """Yield likelihood-ratio histograms of the next unfitted order to the lower-order mixture."""
    for block in iter_rows(batches):
        lengths = block["lengths"]
        counts = restore_planes(block["count_planes"], order * lengths.sum()).reshape(
            order, -1
        )
        remaining_tokens = size.tokens - np.repeat(lengths, lengths)
        estimates = _iter_mle_estimates(
            counts, lengths, remaining_tokens, size.documents - 1
        )
        lower_order_probability = _interpolate(weights, estimates, size.vocabulary)
        estimate, buckets = next(estimates)
        mantissa, exponent = np.frexp(estimate / lower_order_probability)
        ratios = np.ldexp(
            np.round(np.ldexp(mantissa, _RATIO_BITS)), exponent - _RATIO_BITS
        )
        for bucket in np.flatnonzero(np.bincount(buckets)[1:]) + 1:
            unique_ratios, event_counts = np.unique(
                ratios[buckets == bucket], return_counts=True
            )
            yield {
                "bucket": np.full(len(unique_ratios), bucket),
                "ratio": unique_ratios,
                "events": event_counts,
            }


def _score_block(
    block: CountedBlock, size: _TrainingSize, weights: Sequence[np.ndarray]
) -> Columns:
    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])

    def compute_log_probability(
        counts: Sequence[np.ndarray], is_excluded: np.ndarray
    ) -> np.ndarray:
        remaining_tokens = np.repeat(
            size.tokens - is_excluded * block.lengths, block.lengths
        )
        estimates = _iter_mle_estimates(
            counts, block.lengths, remaining_tokens, size.documents - is_excluded
        )
        return sum_by_document(
            np.log10(_interpolate(weights, estimates, size.vocabulary))
        )

    unigram_counts = block.counts[0]
    score = compute_log_probability(block.counts, np.zeros_like(block.lengths))
    deleted_score = compute_log_probability(
        _leave_one_out_counts(block), block.training.astype(np.int64)
    )
    unigram_probability = (unigram_counts + BASE_PSEUDOCOUNT) / (
        size.tokens + BASE_PSEUDOCOUNT * (size.vocabulary + 1)
    )
    return {
        "doc_id": block.doc_ids,
        "held_out": ~block.training,
        "n_tokens": block.lengths,
        "n_known": sum_by_document((unigram_counts > 0).astype(np.int64)),
        "train_tokens": np.full(len(block.lengths), size.tokens),
        "base_score": sum_by_document(np.log10(unigram_probability)),
        "score": score,
        "perplexity": 10 ** (-score / block.lengths),
        "deleted_perplexity": 10 ** (-deleted_score / block.lengths),
    }
