"""Cleaning and normalization of free text and keys."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    contains,
    length,
    lit,
    octet_length,
    regexp_replace,
    rlike,
    trim,
    when,
)

from feedback_lake.schemas import STRING

# The characters with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Nulls are preserved."""
    return btrim(text, lit(WHITE_SPACE))


def is_empty(text: Column | str) -> Column:
    """Check whether the text is null or the empty string."""
    return coalesce(octet_length(text), lit(0)) == 0


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Nulls are preserved."""
    return rlike(text, lit(r"(?U)\S"))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains more than periods and whitespace. Nulls are preserved."""
    return rlike(text, lit(r"(?U)[^.\s]"))


def normalize_text(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes the empty string."""
    # Fast path: most texts are single-spaced ASCII, and checking costs a third of a regexp_replace.
    needs_cleanup = contains(text, lit("  ")) | ~rlike(text, lit(r"^[ -~]*\z"))
    collapsed = when(needs_cleanup, regexp_replace(text, r"(?U)\s+", " "))
    return trim(coalesce(collapsed, text, lit("")))


def review_text(title: Column | str, body: Column | str) -> Column:
    """Concatenate a cleaned title and body into the text that identifies and describes a review."""
    separator = lit(". ")
    return btrim(concat(title, separator, body), separator)


@arrow_udf(STRING)
def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def to_nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization. Only non-ASCII text is passed to the Python UDF."""
    non_ascii_text = when(octet_length(text) != length(text), coalesce(text))
    return coalesce(_normalize_nfkc(non_ascii_text), text)
