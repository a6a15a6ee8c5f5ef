"""Detected text spans. Offsets are zero-based code point indices, and the end is exclusive."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean, score: double>>"


class Span(NamedTuple):
    """A span matched by a rule, or predicted by a model with a score."""

    kind: str
    start: int
    end: int
    by_rule: bool = True
    score: float | None = None


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each row that matches `pattern`, using one linear scan."""
    is_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row_idx in np.flatnonzero(is_match):
        yield row_idx, texts[row_idx].as_py()


def summarize(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-document counts and a hash of rule-based spans, plus all spans as a string."""
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")
