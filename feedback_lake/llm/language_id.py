"""Compression-based language identification using one Zstandard dictionary per language."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedback_lake.errors import TrainingInputError
from feedback_lake.llm.corpus import (
    Columns,
    annotate,
    as_columns,
    bounded_sample,
    select_texts,
)

UNDETERMINED = "und"

_EXCERPT_BYTES = 256
# Compress in chunks; otherwise a long text would mostly match itself instead of the dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

_PREDICTION_SCHEMA = {
    "language": "string",
    "best_language": "string",
    "margin": "double",
    "confidence": "double",
}


def learn_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 400,
    dictionary_bytes: int = 2**17,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each value of `lang`, most frequent language first.

    Each dictionary holds excerpts taken from across at most `sample_rows` rows of its language.
    Rows with no label or no letters are ignored. To bound the model size, raise
    `TrainingInputError` if there are more than `max_languages` distinct labels.
    """
    rows = select_texts(labelled_docs, col("lang").cast("string"))
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    row_counts = dict(rows.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(row_counts) > max_languages:
        raise TrainingInputError(f"the labels name more than {max_languages} languages")

    def build_dictionary_row(sample: pa.Table) -> pa.Table:
        content = _build_dictionary(
            (text.as_py() for text in sample["text"]), dictionary_bytes
        )
        return pa.table({"lang": sample["lang"][:1], "content": [content]})

    samples = bounded_sample(rows, "lang", row_counts, sample_rows).groupBy("lang")
    dictionaries = dict(
        samples.applyInArrow(
            build_dictionary_row, "lang string, content binary"
        ).collect()
    )
    return {
        lang: bytes(dictionaries[lang])
        for lang in sorted(dictionaries, key=lambda x: (-row_counts[x], x))
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict languages by compressing each full normalised text with every dictionary.

    `best_language` has the smallest compressed size. Ties, common for one or two words, are broken
    by the best fit to the dictionary's byte frequencies, then by dictionary order. `margin` is the
    fraction of bytes saved over the runner-up, and `confidence` is the best language's softmax
    probability over the negated sizes. `language` is `best_language`, or 'und' if the margin is
    below `min_margin`. With a single dictionary the margin is 1. Null texts, texts with no letters,
    and all texts when `dictionaries` is empty get 'und' with margin and confidence 0. Duplicate
    rows are classified separately. No shuffle is required.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def make_classifier() -> partial[Columns]:
        coders = [
            _LanguageCompressor(language, content)
            for language, content in broadcast_dictionaries.value.items()
        ]
        return partial(_classify_block, coders=coders, min_margin=min_margin)

    return annotate(
        select_texts(docs),
        make_classifier,
        ", ".join(map(" ".join, _PREDICTION_SCHEMA.items())),
    )


def _normalize_letters(text: str) -> bytes:
    """Return lowercase words surrounded by single spaces, without ASCII digits or punctuation."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )


def _chunk_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _build_dictionary(texts: Iterable[str], size: int) -> bytes:
    excerpts = {
        excerpt
        for text in texts
        for excerpt in _chunk_bytes(_normalize_letters(text), _EXCERPT_BYTES)
    }
    return b"".join(sorted(excerpts, key=xxhash.xxh3_64_intdigest))[:size]


class _LanguageCompressor:
    """Measures the encoded size of texts using one language's dictionary."""

    def __init__(self, language: str, content: bytes):
        self.language = language
        # Use the same parameters for every language, regardless of dictionary size.
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, source_size=_CHUNK_BYTES, dict_size=2**17, min_match=4
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        byte_counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256) + 0.5
        self._bits = -np.log2(byte_counts / byte_counts.sum())

    def compressed_bytes(self, chunks: Sequence[bytes]) -> int:
        return sum(map(len, map(self._compressor.compress, chunks)))

    def literal_bits(self, chunks: Sequence[bytes]) -> float:
        return sum(self._bits[np.frombuffer(chunk, np.uint8)].sum() for chunk in chunks)


def _classify_block(
    block: pa.Array, coders: Sequence[_LanguageCompressor], min_margin: float
) -> Columns:
    def classify(text: str) -> tuple[str, str, float, float]:
        if not coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0, 0.0
        chunks = _chunk_bytes(_normalize_letters(text), _CHUNK_BYTES)
        sizes = [coder.compressed_bytes(chunks) for coder in coders]
        min_size, *other_sizes = sorted(sizes)
        best, *tied = (coder for coder, size in zip(coders, sizes) if size == min_size)
        if tied:
            best = min(best, *tied, key=lambda coder: coder.literal_bits(chunks))
        margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
        language = best.language if margin >= min_margin else UNDETERMINED
        return (
            language,
            best.language,
            margin,
            1 / np.exp(min_size - np.array(sizes)).sum(),
        )

    return as_columns(
        [classify(text) for text in block.to_pylist()], list(_PREDICTION_SCHEMA)
    )
