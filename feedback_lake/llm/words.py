"""Dictionary-encode a block of texts as flat arrays, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Ragged(NamedTuple):
    """A ragged array in which sequence i is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.ListArray:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def expand(self, replacements: "Ragged") -> "Ragged":
        """Replace each value v with the sequence at index v of `replacements`."""
        values = replacements.to_arrow().take(self.values).flatten().to_numpy()
        return Ragged(
            values, lengths_to_offsets(replacements.lengths[self.values])[self.bounds]
        )

    def ended_with(self, marker: int) -> "Ragged":
        """Append a marker to every sequence."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], marker),
            lengths_to_offsets(self.lengths + 1),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the distinct words and each text's word indices."""
    split_texts = pc.ascii_split_whitespace(texts)
    tokens = split_texts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word, using the SplitMix64 mixing function."""
    mixed = (prefix_hashes ^ (prefix_hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)) + word_hashes
