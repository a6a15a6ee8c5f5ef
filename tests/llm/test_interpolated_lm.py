"""Test the n-gram model against pure-Python counting and expectation-maximisation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from feedback_lake.llm import queries
from feedback_lake.llm.corpus import is_held_out
from feedback_lake.llm.interpolated_lm import score_documents
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.llm.documents import (
    ascii_lower,
    document,
    assign_fold,
    make_documents_df,
    make_dirty_rows,
    split_words,
)

BEGIN, END = 0, 1
PHRASES = [
    "The cat sat",
    "the DOG ran",
    "on the mat",
    "in a box",
    "and then",
    "Été",
    "été",
    "so",
]


def events(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [BEGIN, BEGIN, *split_words(ascii_lower(text)), END]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def count(texts):
    ngrams = [ngram for text in texts for event in events(text) for ngram in event]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_probability(event, ngram_counts, context_counts, vocab_size, weights):
    probability = 1 / (vocab_size + 1)
    for ngram, bucket_weights in zip(event, weights):
        if context_count := context_counts[ngram[:-1]]:
            weight = bucket_weights[context_count.bit_length()]
            probability = (
                weight * ngram_counts[ngram] / context_count
                + (1 - weight) * probability
            )
    return probability


def make_patterned_rows():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices([*PHRASES, f"w{n % 40}", f"x{n}"], k=12))
        for n in range(80)
    ]
    return [document(100 + n, text) for n, text in enumerate(texts)]


@pytest.mark.usefixtures("without_broadcasts")
def test_scores_match_reference(spark):
    rows = make_dirty_rows() + make_patterned_rows()
    train_mask = [
        row["doc_id"] is None or assign_fold(row["doc_id"], 10) != 0 for row in rows
    ]
    ngram_counts, context_counts = count(
        row["text"] for row, is_train in zip(rows, train_mask) if is_train
    )
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    result = score_documents(
        make_documents_df(spark, rows), ~is_held_out(10), shard_tokens=2000
    )

    def build_expected_row(row, is_train):
        doc_events = events(row["text"])
        unigram_probs = [
            (ngram_counts[event[0]] + 0.1) / (train_tokens + 0.1 * (vocab_size + 1))
            for event in doc_events
        ]
        interpolated_probs = [
            reference_probability(
                event, ngram_counts, context_counts, vocab_size, result.weights
            )
            for event in doc_events
        ]
        return {
            "doc_id": row["doc_id"],
            "held_out": not is_train,
            "n_tokens": len(doc_events),
            "n_known": sum(event[0] in ngram_counts for event in doc_events),
            "train_tokens": train_tokens,
            "base_score": sum(map(math.log10, unigram_probs)),
            "score": sum(map(math.log10, interpolated_probs)),
        }

    assert_same_rows(
        collect_rows(result.scores), map(build_expected_row, rows, train_mask)
    )


def test_weights_match_reference_deleted_estimation_and_ignore_held_out_rows(spark):
    rows = make_patterned_rows()
    docs_df = make_documents_df(spark, [*rows, document(0, "the cat ran " * 500)])
    weights = score_documents(docs_df, col("doc_id") > 0, tuning_folds=1).weights
    ngram_counts, context_counts = count(row["text"] for row in rows)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    probs_by_bucket = defaultdict(list)
    for row in rows:
        doc_ngram_counts, doc_context_counts = count([row["text"]])
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for event in events(row["text"]):
            for level, ngram in enumerate(event):
                if context_count := leave_one_out_counts[1][ngram[:-1]]:
                    backoff_prob = reference_probability(
                        event, *leave_one_out_counts, vocab_size, weights[:level]
                    )
                    probs_by_bucket[level, context_count.bit_length()].append(
                        (leave_one_out_counts[0][ngram] / context_count, backoff_prob)
                    )
    for (level, bucket), pairs in probs_by_bucket.items():
        weight = 0.5
        for _ in range(150):
            posteriors = (
                weight * mle / (weight * mle + (1 - weight) * backoff)
                for mle, backoff in pairs
            )
            weight = (sum(posteriors) + 1) / (len(pairs) + 2)
        assert weights[level][bucket] == pytest.approx(weight, abs=0.01)
    assert len(probs_by_bucket) > 10


def test_deleted_perplexity_detects_shuffled_text_in_training_set(spark):
    # Synthetic text: known and unknown words in random order.
    shuffled_words = [*" ".join(PHRASES).split(), *[f"junk{n}" for n in range(30)]]
    random.Random(1).shuffle(shuffled_words)
    rows = [
        *make_patterned_rows(),
        document(1, " ".join(shuffled_words)),
        document(2, None),
    ]
    result = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 170, tuning_folds=1
    )
    ngram_counts, context_counts = count(
        row["text"] for row in rows if row["doc_id"] < 170
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_expected_perplexity(row):
        doc_ngram_counts, doc_context_counts = count(
            [row["text"]] if row["doc_id"] < 170 else []
        )
        model = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
            vocab_size,
            result.weights,
        )
        log_probs = [
            math.log10(reference_probability(event, *model))
            for event in events(row["text"])
        ]
        return 10 ** (-sum(log_probs) / len(log_probs))

    deleted_perplexities = dict(
        collect_values(result.scores, "doc_id", "deleted_perplexity")
    )
    assert deleted_perplexities == pytest.approx(
        {row["doc_id"]: compute_expected_perplexity(row) for row in rows}
    )
    perplexities = dict(collect_values(result.scores, "doc_id", "perplexity"))
    assert max(deleted_perplexities, key=deleted_perplexities.get) == 1
    assert max(perplexities, key=perplexities.get) != 1


def test_empty_training_set_yields_no_known_tokens(spark):
    scores_df = score_documents(
        make_documents_df(spark, make_patterned_rows()), lit(False), order=2
    ).scores
    assert set(collect_values(scores_df, "n_known", "base_score", "score")) == {
        (0, 0.0, 0.0)
    }


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_deleted_perplexity_is_finite_for_blocks_scored_in_chunks(spark, data_dir):
    perplexities = collect_values(
        queries.language_model_scores(spark, data_dir), "deleted_perplexity"
    )
    assert all(1 <= perplexity < math.inf for perplexity in perplexities)
