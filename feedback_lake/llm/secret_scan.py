"""Compression-based secret detection.

Identifiers, paths and words repeat substrings found nearby or in other code, so they add little to
the compressed size of their context. A randomly generated key is incompressible and adds roughly
its own length. Strings in a sensitive context are scored this way, and high-scoring ones are
reported along with the matches of three regex rules.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode_outer,
    lit,
    regexp_extract_all,
)

from feedback_lake.llm.corpus import Columns, annotate, select_texts, sanitized_text
from feedback_lake.llm.spans import SPANS_TYPE, Span, iter_matching_texts

# Rule name -> (pattern, minimum capture group length). The span covers the whole match.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*RULES, "novel")

# Context that precedes a credential: a keyword, or the username in a URL.
_CUE = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|signature"
    r"|(?:\b|_|api|access|private)(?:key|auth)\b)|://[^\s/:@]+:"
)
# The published prefixes of widely used access tokens.
_ISSUER_PREFIX = (
    r"A[KS]IA|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|hf_|[rs]k_live_|sk-|xox[abpr]-"
)
# A quoted string other than a URL, or an unquoted sequence of characters used in keys.
_CANDIDATE = r"""(?<=["'])(?![a-z+]+://)[!#-&(-~]{12,}(?=["'])|[A-Za-z0-9+/_!#$%^&*~-]{12,}={0,2}"""
_COMPOUND_IDENTIFIER = r"\b[A-Za-z][a-z]{1,15}(?:_[a-z]{2,15}|[A-Z][a-z]{2,15}){1,5}\b"

# Common words in identifiers and placeholders.
_IDENTIFIER_WORDS = b"""
access account address admin api application argument authentication authorization backend bucket
builder cache callback certificate change client config configuration connection constant content
context controller create credentials current customer data database decode default delete
development directory dummy encode encrypted endpoint environment error example expired factory
field file format from function generate get handler hash header here host identifier index input
insert instance internal invalid key length load local login manager message method missing name
number object options output parameter parse password path placeholder private production project
property provider public read redacted refresh replace request required reset resource response
result sample secret security server service session set settings storage store string system
temporary test timeout token type unknown update user username validate value variable version with
write your
"""

_CUE_WINDOW_CHARS = 48
_SURROUNDING_CHARS = 512
_COMPRESSION_LEVEL = 9


def find_common_identifiers(
    docs: DataFrame, limit: int = 2000, min_documents: int = 2
) -> list[str]:
    """Return the top `limit` snake_case and camelCase identifiers by document frequency.

    Only identifiers made of alphabetic segments count, which excludes frequently copied keys.
    """
    names = array_distinct(
        regexp_extract_all(sanitized_text(), lit(_COMPOUND_IDENTIFIER), 0)
    )
    doc_counts = (
        docs.select(explode_outer(names).alias("name")).dropna().groupBy("name").count()
    )
    common = doc_counts.filter(col("count") >= min_documents).orderBy(
        desc("count"), "name"
    )
    return [row.name for row in common.limit(limit).collect()]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = 0.7,
    min_bytes: int = 13,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start then kind, without a shuffle.

    A candidate is in a sensitive context if it follows a cue, has an issuer prefix or continues
    a reported string, as in a multiline private key. It is reported as `novel` if it adds at least
    `min_bytes`, and `min_novelty` bytes per character, to the compressed size of its context. That
    ratio is its score. Spans of different kinds may overlap. Null and empty texts have no spans,
    and duplicate rows each produce an output row.
    """
    scanner_factory = partial(SecretScanner, identifiers, min_novelty, min_bytes)
    return annotate(select_texts(docs), scanner_factory, f"spans {SPANS_TYPE}")


class SecretScanner:
    """Per-task scanner holding the compiled cue regex and a dictionary-primed compressor."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float, min_bytes: int):
        self._min_novelty = min_novelty
        self._min_bytes = min_bytes
        self._cue = re.compile(_CUE, re.ASCII)
        # Put the most frequent identifiers last, where back-references are cheapest to encode.
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(reversed(identifiers)).encode(),
            dict_type=zstandard.DICT_TYPE_RAWCONTENT,
        )
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        )

    def __call__(self, block: pa.Array) -> Columns:
        spans: list[list[Span]] = [[] for _ in range(len(block))]
        for kind, (pattern, min_length) in RULES.items():
            for row, text in iter_matching_texts(block, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                spans[row] += [
                    Span(kind, *match.span())
                    for match in matches
                    if len(match[1]) >= min_length
                ]
        for row, text in iter_matching_texts(block, f"{_CUE}|{_ISSUER_PREFIX}"):
            spans[row] += self._novel_spans(text)
        return {
            "spans": [sorted(matches, key=lambda span: span.start) for matches in spans]
        }

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the number of bytes `text[start:end]` adds to the compressed size of its context.

        Other occurrences are removed from the context so that a repeated key is still detected.
        Common words are compressed along with the context, since a raw dictionary supplies matches
        but no letter frequencies.
        """
        candidate = text[start:end]
        before = text[max(0, start - _SURROUNDING_CHARS) : start]
        after = text[end : end + _SURROUNDING_CHARS]
        context = (
            _IDENTIFIER_WORDS + f"{after}\n{before}".replace(candidate, "").encode()
        )
        compress = self._compressor.compress
        return len(compress(context + candidate.encode())) - len(compress(context))

    def _novel_spans(self, text: str) -> Iterator[Span]:
        continuation_offsets: set[int] = set()
        for candidate in re.finditer(_CANDIDATE, text):
            start, end = candidate.span()
            if not (
                start in continuation_offsets
                or re.match(_ISSUER_PREFIX, candidate[0])
                or self._cue.search(text, max(0, start - _CUE_WINDOW_CHARS), start)
            ):
                continue
            added_bytes = self.marginal_bytes(text, start, end)
            if added_bytes >= max(self._min_bytes, self._min_novelty * (end - start)):
                yield Span("novel", start, end, False, added_bytes / (end - start))
                separators = (
                    sep for sep in (".", "\n", "\r\n") if text.startswith(sep, end)
                )
                continuation_offsets = {end + len(sep) for sep in separators}
