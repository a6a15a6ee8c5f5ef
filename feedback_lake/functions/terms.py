"""Unigram and bigram extraction for an Arrow batch of texts.

This runs on the executors. Counting dictionary-encoded terms per batch is about four times as fast
as exploding every occurrence into a row, and Spark has no built-in Unicode decomposition.
"""

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD = re.compile(r"\w{2,}")


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by row.

    `count[i]` is the number of occurrences of `terms[term[i]]` in text `row[i]`.
    """

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def words(text: str) -> list[str]:
    """Lowercase, strip accents and extract tokens of two or more letters, digits or underscores."""
    text = text.lower()
    if not text.isascii():
        decomposed = unicodedata.normalize("NFKD", text)
        text = "".join(char for char in decomposed if not unicodedata.combining(char))
    return _WORD.findall(text)


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, and each occurrence's row index and word code in text order.

    Each distinct whitespace-delimited token is processed in Python only once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_words = [
        words(tok) for tok in encoded_tokens.dictionary.to_numpy(zero_copy_only=False)
    ]
    token_words = pa.array(token_words, pa.list_(pa.string()))
    encoded_words = token_words.flatten().dictionary_encode()
    codes_by_token = pa.ListArray.from_arrays(
        token_words.offsets, encoded_words.indices
    )
    occurrences = codes_by_token.take(encoded_tokens.indices)
    rows = pc.list_parent_indices(tokens).take(pc.list_parent_indices(occurrences))
    codes = occurrences.flatten().to_numpy().astype(np.int64)
    return encoded_words.dictionary, rows.to_numpy(), codes


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct unigrams and bigrams, and each occurrence's row index and term code."""
    unigrams, rows, codes = _encode_words(texts)
    same_text = rows[1:] == rows[:-1]
    pairs = pa.array((codes[:-1] << 32 | codes[1:])[same_text]).dictionary_encode()
    first, second = unpack_pairs(pairs.dictionary.to_numpy())
    bigrams = pc.binary_join_element_wise(
        unigrams.take(first), unigrams.take(second), " "
    )
    return (
        pa.concat_arrays([unigrams, bigrams]),
        np.concatenate([rows, rows[1:][same_text]]),
        np.concatenate([codes, pairs.indices.to_numpy() + len(unigrams)]),
    )


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words of each text in order of first occurrence."""
    vocabulary, rows, codes = _encode_words(texts)
    first_indices = np.sort(np.unique(rows << 32 | codes, return_index=True)[1])
    offsets = np.searchsorted(rows[first_indices], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, vocabulary.take(codes[first_indices]))


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the unigrams and bigrams in each text, restricted to `vocabulary` if given."""
    terms, rows, codes = _encode_terms(texts)
    if vocabulary is not None:
        vocab_indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
        terms = vocabulary
        rows = rows[vocab_indices >= 0]
        codes = vocab_indices[vocab_indices >= 0]
    row_term_pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    return TermCounts(terms, *unpack_pairs(row_term_pairs), counts)


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack 64-bit integers into their high and low 32-bit codes."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def tfidf(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, vocabulary index and TF-IDF weight of each in-vocabulary term.

    Weights are (1 + ln count) * idf, L2-normalized per text. Each text's terms are in vocabulary
    order, so its weights do not depend on the rest of the batch.
    """
    counts = count_terms(texts, vocabulary)
    return counts.row, counts.term, normalized_tfidf_weights(counts, idf)


def normalized_tfidf_weights(counts: TermCounts, idf: np.ndarray) -> np.ndarray:
    """Convert term counts to TF-IDF weights, L2-normalized per text."""
    weight = (1 + np.log(counts.count)) * idf[counts.term]
    norm = np.sqrt(np.bincount(counts.row, weight * weight))
    return weight / np.where(norm > 0, norm, 1)[counts.row]
