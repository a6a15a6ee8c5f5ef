"""Batch text tokenization using a `tokenizers` vocabulary file."""

import json
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from feedback_lake.llm.words import Ragged, lengths_to_offsets, split_words

# Settings for a lowercasing word-level BPE, under which each word is encoded independently.
_WORD_LEVEL_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Those settings split Latin-1 letters followed by this punctuation into two lowercased pieces.
_PUNCTUATION = '!"#$%&()*+,-./:;=?'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"

_PIECE_CACHE_SIZE = 2**18


def build_batch_encoder(tokenizer_json: str) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes texts as token ids, given a tokenizer's JSON definition.

    The output matches `Tokenizer.encode` without special tokens, truncation or padding. Each
    distinct word is encoded only once when the definition guarantees an identical result.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if encodes_word_by_word(json.loads(tokenizer_json)):
        return _WordEncoder(tokenizer)
    return lambda block: _encode_each(tokenizer, block)


def encodes_word_by_word(settings: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    return (
        all(settings.get(key) == value for key, value in _WORD_LEVEL_SETTINGS.items())
        and not settings["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and token["content"].split() == [token["content"]]
            and not token["normalized"]
            for token in settings["added_tokens"]
        )
    )


def _to_ragged(sequences: Sequence[Sequence[int]]) -> Ragged:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return Ragged(
        np.fromiter(chain.from_iterable(sequences), np.uint32, offsets[-1]), offsets
    )


def _encode_each(tokenizer: Tokenizer, block: pa.Array) -> Ragged:
    texts = block.to_numpy(zero_copy_only=False)
    return _to_ragged(
        [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    )


class _WordEncoder:
    """Encode plain words directly with the model, falling back to the full pipeline for others."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        model = tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        char_map = {
            code: byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(256)
        }

        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: str) -> tuple[int, ...]:
            byte_level_piece = piece if piece.isascii() else piece.translate(char_map)
            return tuple([token.id for token in model.tokenize(byte_level_piece)])

        self._encode_piece = encode_piece

    def __call__(self, block: pa.Array) -> Ragged:
        vocabulary, word_ids = split_words(block)
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_tokens = self._encode_plain(vocabulary.filter(is_plain))
        fallback_tokens = _encode_each(self._tokenizer, vocabulary.filter(~is_plain))
        word_tokens = Ragged(
            np.concatenate([plain_tokens.values, fallback_tokens.values]),
            lengths_to_offsets(
                np.concatenate([plain_tokens.lengths, fallback_tokens.lengths])
            ),
        )
        remap = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged(remap[word_ids.values], word_ids.bounds).expand(word_tokens)

    def _encode_plain(self, words: pa.Array) -> Ragged:
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_PUNCTUATION}]+", r" \0"
        )
        pieces, piece_ids = split_words(delimited)
        encoded = list(map(self._encode_piece, pieces.to_numpy(zero_copy_only=False)))
        return piece_ids.expand(_to_ragged(encoded))
