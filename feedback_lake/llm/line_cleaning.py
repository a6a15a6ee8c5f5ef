"""Quality rules that filter lines, then filter documents by the fraction of text removed.

All rules are row-level built-in expressions, so they need no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedback_lake.llm.corpus import sanitized_text
from feedback_lake.llm.words import WORD_PATTERN
from feedback_lake.operators.frames import evaluate_once, alias_columns

WINDOW_WORDS = 8

_SYMBOLS = r"[#*$%&|<>]+"
_NOISY_PUNCTUATION = r"[#*$%&|<>=~^{}\\]+|[!?]{2,}"
_UP_TO_LAST_SENTENCE_END = (
    r"""(?s)^.*(?:[.!?…]["'”’»)\]]*+(?!\S)|[。！？؟।]|[:;]\s*+$)"""
)
_DOUBLED_WORD = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"
_MENU_SEPARATOR = r"[|·•]| [>›»/] "

# Navigation labels match whole lines. Legal and technical boilerplate matches anywhere in a line.
_NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
_BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level quality thresholds, followed by line-level thresholds."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost_share: float = 0.5
    max_clutter_share: float = 0.15
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, metrics of the original text, filter result and `clean_text`.

    A line containing a word is removed by the first of these rules that it fails, and counted in
    `n_<rule>_lines`:

    - navigation: it is a navigation label, or short items between menu separators;
    - boilerplate: it is short and contains a legal or technical notice;
    - punctuation: its symbol ratio is too high, or over half of it follows its last sentence end;
    - noise: it is all uppercase, or over half of its words repeat the previous word.

    Duplicate lines are also removed, keeping the first occurrence. All other lines, including
    blank ones, are unchanged.

    `base_failed` flags texts with too few words, or too many words in repeated 8-grams. A text is
    `kept` unless it is flagged or `lost_share`, the fraction of characters removed, exceeds its
    threshold. Values equal to a threshold pass. Null and empty texts have zero metrics and are
    rejected as too short. Duplicate rows are assessed separately.
    """
    return _with_quality_columns(
        docs.select("doc_id", sanitized_text().alias("text")), rules
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned `text`.

    `n_chars` is recomputed if present. Other columns pass through unchanged, regardless of name.
    """
    rows = docs.select(struct("*").alias("document"), sanitized_text().alias("text"))
    document = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("clean_text").cast("long"))
    return (
        _with_quality_columns(rows, rules)
        .filter("kept")
        .select(document.alias("row"))
        .select("row.*")
    )


def _with_quality_columns(rows: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    metrics = struct(
        *alias_columns(words=_word_stats(text), lines=_clean_lines(text, rules))
    )
    passthrough_columns = rows.drop("text").columns
    with_metrics = evaluate_once(rows, "found", metrics).select(
        *passthrough_columns, "found.words.*", "found.lines.*"
    )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    reject_reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("lost_share") > rules.max_lost_share, "lost_too_much")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | repetitive,
            "kept": reject_reason.isNull(),
            "reject_reason": reject_reason,
        }
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), func)[0]


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(regexp_replace(text, pattern, ""))


def _word_stats(text: Column) -> Column:
    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": _count_matching_chars(text, _SYMBOLS),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return _bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_stats)


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column], width: int
) -> Column:
    """Build all windows of `width` words, a power of two, by combining half-width windows."""
    if width == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        n_windows = size(halves) - width // 2
        return zip_with(
            F.slice(halves, 1, n_windows),
            F.slice(halves, 1 + width // 2, n_windows),
            combine,
        )

    return _bind_once(_sliding_windows(words, combine, width // 2), combine_halves)


def _repeated_words(words: Column) -> Column:
    """Count words in repeated windows, skipping the exact comparison if all hashes are distinct."""
    window_hashes = _sliding_windows(
        words, lambda left, right: xxhash64(left, right), WINDOW_WORDS
    )
    window_texts = _sliding_windows(
        words, lambda left, right: concat_ws(" ", left, right), WINDOW_WORDS
    )
    indexed_windows = transform(
        window_texts, lambda text, start: struct(*alias_columns(run=text, start=start))
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return (window.run == prev_window.run) | (window.run == next_window.run)

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        width = lit(WINDOW_WORDS)
        return aggregate(gaps, lit(0), lambda total, gap: total + least(gap, width))

    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(window_hashes)) > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            _bind_once(
                _bind_once(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    min_separators = greatest(lit(2), F.length(line) / rules.max_menu_item_chars - 1)
    is_nav_label = line.rlike(
        rf"(?i)^[\s\p{{Punct}}]*+(?:{'|'.join(_NAVIGATION_LABELS)})[\s\p{{Punct}}]*+$"
    )
    return is_nav_label | (regexp_count(line, lit(_MENU_SEPARATOR)) >= min_separators)


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    return (F.length(line) <= rules.max_notice_chars) & line.rlike(
        f"(?i){'|'.join(_BOILERPLATE_PHRASES)}"
    )


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    length = F.length(rtrim(line))
    sentence_chars = F.length(regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
    too_many_symbols = (
        _count_matching_chars(line, _NOISY_PUNCTUATION)
        > rules.max_clutter_share * length
    )
    return (2 * sentence_chars < length) | too_many_symbols


def _is_noise(line: Column, _: QualityRules) -> Column:
    def is_repetitive(n_repeats: Column) -> Column:
        return (n_repeats >= 3) & (
            2 * n_repeats > regexp_count(line, lit(WORD_PATTERN))
        )

    is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & (
        regexp_count(line, lit(r"\p{Lu}{2,}")) >= 3
    )
    return is_all_caps | _bind_once(
        regexp_count(line, lit(_DOUBLED_WORD)), is_repetitive
    )


_LINE_RULES = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "punctuation": _is_badly_punctuated,
    "noise": _is_noise,
}


def _deduplicate_lines(lines: Column) -> Column:
    """Keep the first occurrence of each line. Blank lines are keyed by index to preserve them."""

    def build_dedup_key(line: Column, index: Column) -> Column:
        return when(line.rlike(WORD_PATTERN), line).otherwise(
            concat_ws("\n", line, index)
        )

    distinct_keys = array_distinct(transform(lines, build_dedup_key))
    return transform(distinct_keys, lambda key: substring_index(key, "\n", 1))


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def tag_failed_rule(line: Column) -> Column:
        failures = [
            when(predicate(line, rules), name)
            for name, predicate in _LINE_RULES.items()
        ]
        return struct(
            *alias_columns(
                line=line, fault=when(line.rlike(WORD_PATTERN), coalesce(*failures))
            )
        )

    def build_result(tagged_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return size(F.filter(tagged_lines, lambda entry: entry.fault == rule))

        counts = {
            "n_dup_lines": size(tagged_lines)
            - size(_deduplicate_lines(tagged_lines.line))
        }
        counts |= {f"n_{rule}_lines": count_failures(rule) for rule in _LINE_RULES}
        valid_lines = F.filter(tagged_lines, lambda entry: entry.fault.isNull()).line
        return _bind_once(
            array_join(_deduplicate_lines(valid_lines), "\n"),
            lambda clean_text: struct(
                *[count.cast("long").alias(name) for name, count in counts.items()],
                *alias_columns(
                    lost_share=_removed_char_fraction(text, clean_text),
                    clean_text=clean_text,
                ),
            ),
        )

    return _bind_once(transform(split(text, "\n"), tag_failed_rule), build_result)


def _removed_char_fraction(text: Column, clean_text: Column) -> Column:
    return (F.length(text) - F.length(clean_text)) / greatest(F.length(text), lit(1))
