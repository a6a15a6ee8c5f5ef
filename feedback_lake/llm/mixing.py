"""Temperature sampling to rebalance the sources of a corpus within a token budget.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 preserves the original proportions, and 0 weights all sources equally. Only built-in expressions
are used and only aggregates are collected to the driver, so the number of sources is not limited.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from feedback_lake.errors import LakeError
from feedback_lake.llm.corpus import sanitized_text
from feedback_lake.llm.words import WORD_PATTERN
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import materialize
from feedback_lake.session import get_shuffle_partitions

_COPIES_PER_RUN = 2**14
_BISECTIONS_PER_PASS = 6
_PASSES = 4
_TOLERANCE = 1e-12


class BudgetError(LakeError):
    """The corpus cannot fill the token budget within `max_epochs`."""


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a data mix.

    `entropy` is the target entropy of the weights, as a fraction of that of uniform weights. No
    source is read more than `max_epochs` times; this limit takes precedence over `entropy`.
    `budget` is the number of tokens to sample, and defaults to the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_tokens must be positive, budget not negative"
            )


class Mix(NamedTuple):
    """The exponent, per-source weights and quotas, and one row per sampled document occurrence."""

    exponent: float
    sources: DataFrame
    draws: DataFrame


def temperature_mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    carry: Sequence[str] = ("*",),
    token_count: Column | None = None,
) -> Mix:
    """Compute a weight for each `source`, and sample documents up to its token quota.

    Each source is hash-partitioned into blocks of about `block_tokens`, so large sources are
    distributed across tasks. Every epoch reads the blocks in a new seeded order, and sampling stops
    within half a document of the quota. Sample counts within a source thus differ by at most one.

    Each sampled row has the `carry` columns in the `document` struct, plus its `epoch`, `block` and
    `source_offset` in tokens. Sorting by `progress`, source and offset interleaves the sources'
    blocks evenly.

    `token_count` defaults to the word count plus one end token. Every row counts as at least 1
    token, so null and empty texts are sampled too. Null is treated as a separate source. Duplicate
    rows are separate documents, and are salted across blocks if they would exceed the block size.
    An empty input gives exponent 1 and no sampled rows.
    """
    if token_count is None:
        token_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)) + 1
    rows = docs.select(
        *alias_columns(
            document=struct(*carry),
            source=col("source").cast("string"),
            source_key=to_json(array(col("source").cast("string"))),
            n_tokens=greatest(token_count.cast("long"), lit(1)),
            lot=xxhash64(lit(target.seed), "doc_id", "text"),
        )
    )
    doc_sizes = materialize(rows.drop("document"))
    skewed_keys = _find_skewed_keys(doc_sizes, target.block_tokens)
    if not skewed_keys.isEmpty():
        rows = _salt_skewed_keys(rows, materialize(skewed_keys))
        doc_sizes = materialize(rows.drop("document"))
    totals = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    exponent, sources = _compute_source_weights(materialize(totals), target)

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_counts = sources.select("source_key", "n_blocks")
        joined = lookup_join(
            df, block_counts, ["source_key"], spread_by="lot", stored=True
        )
        return joined.withColumn("block", pmod("lot", "n_blocks"))

    block_keys = ["source_key", "block"]
    blocks = (
        assign_blocks(doc_sizes)
        .groupBy(*block_keys)
        .agg(F.sum("n_tokens").alias("block_tokens"))
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_in_block = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    draws = (
        assign_blocks(rows)
        .withColumn("before", offset_in_block)
        .join(_plan_block_reads(blocks, sources, target.seed), block_keys)
        .withColumn("source_offset", col("block_start") + col("before"))
        .filter("2 * source_offset + n_tokens <= 2 * quota")
        .select(
            "document",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            "source_offset",
            "progress",
        )
    )
    return Mix(exponent, sources.drop("source_key"), draws)


def mix_documents(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Resample `docs` with `temperature_mix`, preserving all columns. Rows may be repeated."""
    return temperature_mix(docs, target).draws.select("document.*")


def _find_skewed_keys(doc_sizes: DataFrame, block_tokens: int) -> DataFrame:
    """Return the keys whose duplicate rows (same ID and text) total more than `block_tokens`."""
    duplicate_tokens = F.sum("n_tokens") - F.max("n_tokens")
    key_totals = doc_sizes.groupBy("source_key", "lot").agg(
        duplicate_tokens.alias("repeated")
    )
    return key_totals.filter(col("repeated") > block_tokens).drop("repeated")


def _salt_skewed_keys(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Salt the skewed keys in `crowded` so that each matching row gets its own `lot` hash.

    Hashing cannot distinguish identical rows, so they are collapsed to a count before the shuffle
    and exploded after it, in numbered batches distributed across tasks.
    """
    # Hash both forms: JSON preserves field boundaries but loses timestamp precision, and a string
    # cast does the reverse.
    content_hash = xxhash64("lot", to_json("document"), col("document").cast("string"))
    duplicate_counts = (
        rows.join(crowded, crowded.columns, "left_semi")
        .groupBy("source", "source_key", "n_tokens", content_hash.alias("lot"))
        .agg(*alias_columns(document=first("document"), copies=F.count("*")))
    )
    batch_starts = sequence(lit(1), "copies", lit(_COPIES_PER_RUN))
    salts = sequence(
        "run_start", least(col("run_start") + _COPIES_PER_RUN - 1, "copies")
    )
    salted_rows = (
        duplicate_counts.withColumn("run_start", explode(batch_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession), "lot", "run_start")
        .withColumn("copy", explode(salts))
        .withColumn("lot", xxhash64("lot", "copy"))
    )
    return rows.join(crowded, crowded.columns, "left_anti").unionByName(
        salted_rows.select(rows.columns)
    )


def _compute_source_weights(
    totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    n_sources, corpus_tokens = totals.agg(F.count("*"), F.sum("source_tokens")).first()
    budget = (corpus_tokens or 0) if target.budget is None else target.budget
    if n_sources and budget > target.max_epochs * corpus_tokens:
        raise BudgetError(
            f"{budget} tokens exceed {target.max_epochs} epochs of {corpus_tokens}"
        )
    exponent = (
        _choose_exponent(totals, n_sources, budget, target) if n_sources > 1 else 1.0
    )
    raw_weight = F.pow("source_tokens", lit(exponent))
    (total_weight,) = totals.agg(F.sum(raw_weight.cast("decimal(38,15)"))).first()
    weight = raw_weight / float(total_weight or 1)
    allocation_columns = {
        "weight": weight,
        "quota": F.round(weight * budget).cast("long"),
        "n_blocks": ceil(col("source_tokens") / target.block_tokens),
    }
    return exponent, materialize(totals.withColumns(allocation_columns))


def _choose_exponent(
    totals: DataFrame, count: int, budget: int, target: MixTarget
) -> float:
    """Find the smallest exponent that satisfies the entropy target and the epoch limit.

    Bisection works because entropy and the smallest source's epochs both fall as the exponent rises.
    """

    def meets_constraints(stats: Row) -> bool:
        entropy = math.log(stats.mass) - stats.exponent * stats.log_tokens / stats.mass
        epochs = budget * stats.fewest ** (stats.exponent - 1) / stats.mass
        return (
            entropy <= target.entropy * math.log(count) + _TOLERANCE
            and epochs <= target.max_epochs + _TOLERANCE
        )

    def evaluate_exponents(exponents: Sequence[float]) -> list[bool]:
        raw_weight = F.pow("source_tokens", "exponent")
        candidates = totals.withColumn("exponent", explode(lit(list(exponents))))
        exponent_stats = candidates.groupBy("exponent").agg(
            *alias_columns(
                mass=F.sum(raw_weight),
                log_tokens=F.sum(raw_weight * log("source_tokens")),
                fewest=F.min("source_tokens"),
            )
        )
        return [meets_constraints(stats) for stats in sorted(exponent_stats.collect())]

    return _bisect(evaluate_exponents)


def _bisect(predicate: Callable[[Sequence[float]], list[bool]]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does.

    Each pass evaluates all possible midpoints of the next few bisection steps in one batch.
    """
    low, high = 0.0, 1.0
    steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        points = [low + (high - low) * step / steps for step in range(steps + 1)]
        passed = predicate(points)
        if passed[0] or not passed[-1]:
            return low if passed[0] else high
        first_passing = passed.index(True)
        low, high = points[first_passing - 1], points[first_passing]
    return high


def _plan_block_reads(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each block read that starts within its source's quota, with its start offset."""
    eligible_blocks = lookup_join(
        blocks, sources.filter("quota > 0"), ["source_key"], spread_by="block"
    )
    epochs = sequence(lit(0), expr("(quota - 1) DIV source_tokens").cast("int"))
    sort_keys = ["epoch", xxhash64(lit(seed), "source_key", "epoch", "block"), "block"]
    block_reads = running_totals(
        eligible_blocks.withColumn("epoch", explode(epochs)),
        sort_keys,
        {"block_end": "block_tokens"},
        within=["source_key"],
    )
    start = col("block_end") - col("block_tokens")
    midpoint = (start + least("block_end", "quota")) / 2
    return block_reads.filter(start < col("quota")).select(
        "source_key",
        "block",
        "epoch",
        "weight",
        "quota",
        *alias_columns(block_start=start, progress=midpoint / col("quota")),
    )
