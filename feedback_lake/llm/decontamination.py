"""Detect benchmark items in training documents, including reworded or edited copies.

Texts are compared as word sequences, ignoring case and punctuation. Rare n-grams from the items
serve as seeds. The passage around each seed hit is joined to the items containing that seed, and
local alignment determines whether it is a match. Only these candidate passages are shuffled, they
are deduplicated before alignment, and the benchmark can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    log,
    percent_rank,
    posexplode,
    size,
    xxhash64,
)

from feedback_lake.llm.alignment import MATCH, align
from feedback_lake.llm.corpus import (
    Columns,
    annotate,
    as_columns,
    iter_rows,
    iter_blocks,
    pack_with_row_key,
    map_batches,
    select_row_keys,
    text_hash,
    select_texts,
    sanitized_text,
)
from feedback_lake.llm.key_filter import broadcast_filter, probe_filter
from feedback_lake.llm.words import Ragged, extend_hashes, hash_words, split_words
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize

_NOT_IN_WORDS = r"[^\p{L}\p{N}\p{M}]+"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"

# Smoothing term added to the total word count, so that no word looks common in a small corpus.
_PRIOR_WORD_COUNT = 10**6

_PASSAGES_SCHEMA = (
    "doc_id long, text_hash long, offset long, words array<long>, seeds array<long>"
)


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for selecting seeds and accepting alignments as matches.

    A seed is rare if the product of its words' corpus frequencies is at most `max_chance` and it
    occurs in at most `max_sharing` items. Each item also keeps the rarer half of its seeds, so
    items with common wording or many copies are still detected. A match must reach `min_score`
    times the points of a verbatim copy, or the points of `long_match` verbatim words. Every excerpt
    of that length contains a seed, unless too many items share its wording.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_sharing: int = 16
    min_score: float = 0.5
    long_match: int = 25


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return one row per document and matching benchmark item (`item_id`, `text`).

    `score` is the best alignment's `points` divided by those of a verbatim copy. The alignment
    spans the document's words from `start_word` to `end_word` (exclusive), taking the earliest span
    on ties. Clean documents produce no rows. Null texts and texts shorter than a seed never match.
    Duplicate documents or items are reported once, and rows with duplicate or null IDs are
    distinguished by `text_hash`.
    """
    corpus = select_texts(docs, text_hash())
    items = _encode_items(benchmark, rules.seed_words)
    seeds = materialize(_select_rare_seeds(items, corpus, rules))
    (max_item_length,) = items.agg(F.max(size("item_words"))).first()
    extract = partial(
        _extract_candidate_passages,
        seeds=broadcast_filter(seeds, "seed"),
        seed_words=rules.seed_words,
        reach=2 * (max_item_length or 1),
    )
    candidates = map_batches(corpus, extract, _PASSAGES_SCHEMA).withColumn(
        "passage", xxhash64("words", "seeds")
    )
    candidates = materialize(candidates)
    aligned = _align_passages(candidates, seeds, items, rules)
    locations = candidates.drop("words", "seeds")
    matches = lookup_join(
        locations, aligned, ["passage"], spread_by="doc_id", stored=True
    ).select(
        "doc_id",
        "text_hash",
        "item_id",
        "score",
        "points",
        *alias_columns(
            start_word=expr("offset + start"), end_word=expr("offset + end")
        ),
    )
    order_by = [desc("score"), desc("points"), "start_word", "end_word"]
    return first_per_key(matches, ["doc_id", "text_hash", "item_id"], *order_by)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns and clean duplicates."""
    contaminated = materialize(
        select_row_keys(find_contamination(docs, benchmark, rules)).distinct()
    )
    return (
        pack_with_row_key(docs)
        .join(contaminated, "row_key", "left_anti")
        .select("document.*")
    )


def _tokenize_block(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the token IDs of each text and the normalized word hashes of each distinct token."""
    vocabulary, token_ids = split_words(texts)
    cleaned = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD"))
    cleaned = pc.replace_substring_regex(cleaned, _NOT_IN_WORDS, " ")
    words, word_ids = split_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \1 ")
    )
    return token_ids, Ragged(hash_words(words)[word_ids.values], word_ids.bounds)


def _hash_block_words(texts: pa.Array) -> Ragged:
    token_ids, word_hashes = _tokenize_block(texts)
    return token_ids.expand(word_hashes)


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram starting at each word. A text's trailing n-grams extend past its end."""
    hashes = words
    for offset in range(1, length):
        hashes = extend_hashes(hashes, np.roll(words, -offset))
    return hashes


def _encode_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def encode(texts: pa.Array) -> Columns:
        words, bounds = _hash_block_words(texts)
        columns = {"item_words": words, "ngrams": _hash_ngrams(words, seed_words)}
        return {
            name: Ragged(x.view(np.int64), bounds).to_arrow()
            for name, x in columns.items()
        }

    item_texts = benchmark.select("item_id", sanitized_text().alias("text"))
    encoded = annotate(
        item_texts, lambda: encode, "item_words array<long>, ngrams array<long>"
    )
    valid_items = encoded.filter(size("item_words") >= seed_words).distinct()
    return materialize(valid_items.withColumn("item", xxhash64("item_words")))


def _compute_log_frequencies(items: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the corpus-wide log frequency of each benchmark word that occurs in the corpus."""
    word_filter = broadcast_filter(
        items.select(explode("item_words").alias("word")), "word"
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            token_ids, word_hashes = _tokenize_block(block["text"])
            occurrences = np.repeat(np.bincount(token_ids.values), word_hashes.lengths)
            hits = probe_filter(word_filter.value, word_hashes.values)
            yield {
                "word": word_hashes.values[hits].view(np.int64),
                "uses": occurrences[hits],
            }
            yield {
                "word": [None],
                "uses": [occurrences.sum() - occurrences[hits].sum()],
            }

    counts = map_batches(corpus.select("text"), count_words, "word long, uses long")
    counts = materialize(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    (total_words,) = counts.agg(F.sum("uses")).first()
    frequency = col("uses") / ((total_words or 0) + _PRIOR_WORD_COUNT)
    return counts.select(
        "word", log(frequency).cast("decimal(12,8)").alias("log_frequency")
    )


def _select_rare_seeds(
    items: DataFrame, corpus: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return (seed, item) rows. Skip n-grams with words not in the corpus, as they cannot match."""
    positions = (
        items.dropDuplicates(["item"])
        .select("item", posexplode(arrays_zip("item_words", "ngrams")))
        .selectExpr("item", "pos", "col.item_words AS word", "col.ngrams AS seed")
    )
    word_freqs = lookup_join(
        positions, _compute_log_frequencies(items, corpus), ["word"], spread_by="item"
    )
    window = (
        Window.partitionBy("item").orderBy("pos").rangeBetween(0, rules.seed_words - 1)
    )
    ngram_stats = alias_columns(
        known=count("*").over(window), log_chance=F.sum("log_frequency").over(window)
    )
    complete_ngrams = word_freqs.select("*", *ngram_stats).filter(
        col("known") == rules.seed_words
    )
    candidates = materialize(
        complete_ngrams.withColumn("rarest_nearby", _is_rarest_in_section(rules))
        .groupBy("item", "seed", "log_chance")
        .agg(bool_or("rarest_nearby").alias("rarest_nearby"))
    )
    item_counts = candidates.groupBy("seed").agg(count("*").alias("sharing"))
    rank = percent_rank().over(
        Window.partitionBy("item").orderBy("sharing", "log_chance")
    )
    is_unlikely = (exp("log_chance") <= rules.max_chance) | col("rarest_nearby")
    is_rare = is_unlikely & (col("sharing") <= rules.max_sharing)
    seed_stats = lookup_join(
        candidates, item_counts, ["seed"], spread_by="item", stored=True
    )
    return (
        seed_stats.withColumn("chosen", is_rare | (rank <= 0.5))
        .filter("chosen")
        .select("seed", "item")
    )


def _is_rarest_in_section(rules: OverlapRules) -> Column:
    """Flag the rarest n-grams in each full section. Every long match spans a full section."""
    width = max(1, (rules.long_match - rules.seed_words + 2) // 2)
    section_window = Window.partitionBy("item", floor(col("pos") / width))
    is_full_section = count("*").over(section_window) == width
    return is_full_section & (
        col("log_chance") == F.min("log_chance").over(section_window)
    )


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], seeds: Broadcast, seed_words: int, reach: int
) -> Iterator[Columns]:
    """Yield each `reach`-word span in which a seed starts, with `reach` context words per side."""
    for block in iter_blocks(batches):
        words, bounds = _hash_block_words(block["text"])
        ngrams = _hash_ngrams(words, seed_words)
        hits = probe_filter(seeds.value, ngrams)
        row_idx = np.searchsorted(bounds, hits, side="right") - 1
        in_bounds = hits + seed_words <= bounds[row_idx + 1]
        hits = hits[in_bounds]
        row_idx = row_idx[in_bounds]
        span_starts, hit_idx = np.unique(
            hits - (hits - bounds[row_idx]) % reach, return_index=True
        )
        row_idx = row_idx[hit_idx]
        starts = np.maximum(span_starts - reach, bounds[row_idx])
        ends = np.minimum(span_starts + 2 * reach, bounds[row_idx + 1])
        yield {
            "doc_id": block["doc_id"].take(row_idx),
            "text_hash": block["text_hash"].take(row_idx),
            "offset": starts - bounds[row_idx],
            "words": [
                words[start:end].view(np.int64) for start, end in zip(starts, ends)
            ],
            "seeds": Ragged(
                ngrams[hits].view(np.int64), np.append(hit_idx, len(hits))
            ).to_arrow(),
        }


def _align_passages(
    candidates: DataFrame, seeds: DataFrame, items: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Join deduplicated passages to items that share a seed, align them and keep the matches."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for pair in iter_rows([batch]):
                max_points = MATCH * len(pair["item_words"])
                min_points = min(rules.min_score * max_points, MATCH * rules.long_match)
                if best := align(pair["item_words"], pair["words"], min_points):
                    rows.append(
                        (pair["passage"], pair["item"], best.points / max_points, *best)
                    )
            yield as_columns(
                rows, ["passage", "item", "score", "points", "start", "end"]
            )

    passages = materialize(
        candidates.select("passage", "words", "seeds").dropDuplicates(["passage"])
    )
    hits = passages.select("passage", explode("seeds").alias("seed"))
    item_hits = lookup_join(hits, seeds, ["seed"], spread_by="passage", stored=True)
    pairs = (
        item_hits.select("passage", "item")
        .distinct()
        .join(passages.drop("seeds"), "passage")
    )
    distinct_items = items.select("item", "item_words").dropDuplicates(["item"])
    pairs = lookup_join(pairs, distinct_items, ["item"], spread_by="passage")
    schema = "passage long, item long, score double, points long, start long, end long"
    matches = map_batches(pairs, align_pairs, schema)
    item_ids = items.select("item", "item_id")
    return materialize(lookup_join(matches, item_ids, ["item"], spread_by="passage"))
