"""Sampling jobs for review sources that are too large to develop against."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import SampleError
from feedback_lake.jobs import Report
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import sampling
from feedback_lake.plans.sampling import ByteSource
from feedback_lake.sources.lines import land_lines


class Sample(NamedTuple):
    """The sampled lines, with their source positions, and the sample's manifest."""

    lines: DataFrame
    manifest: Report


@frees_its_scratch
def head_sample(
    spark: SparkSession,
    source: str,
    output: str,
    byte_budget: int = sampling.HEAD_BYTES,
    strict: bool = False,
) -> Report:
    """Write the complete lines within the first `byte_budget` bytes of a JSONL source.

    With `strict`, any malformed sampled line fails the job before anything is written.
    """
    return land_head(ByteSource(spark, source), output, byte_budget, strict).manifest


def land_head(
    source: ByteSource, output: str, byte_budget: int, strict: bool = False
) -> Sample:
    """Write the head sample and return its lines and manifest."""
    if byte_budget < 1:
        raise SampleError("the byte budget must be at least 1")
    sampled_df = materialize(source.head(byte_budget))
    row_count, malformed_count = _validate(sampled_df, strict)
    if not row_count:
        raise SampleError(f"the first {byte_budget} bytes hold no whole line")
    manifest = {
        "method": "whole lines within the first bytes of the source",
        "source_path": source.path,
        "source_bytes": source.size,
        "requested_bytes": byte_budget,
        "malformed_rows": malformed_count,
    }
    return Sample(sampled_df, land_lines(sampled_df, "line_no", output, manifest))


@frees_its_scratch
def segment_sample(
    spark: SparkSession,
    source: str,
    output: str,
    segments: int = sampling.SEGMENTS,
    window_bytes: int = sampling.WINDOW_BYTES,
    seed: int = sampling.SEED,
    strict: bool = False,
) -> Report:
    """Sample one seeded byte window per equal-sized segment and write the deduplicated records.

    This is less biased by source order than a head sample, but short lines are still slightly more
    likely to be sampled than long ones. With `strict`, any malformed sampled line fails the job.
    """
    sample = land_segments(
        ByteSource(spark, source), output, segments, window_bytes, seed, strict
    )
    return sample.manifest


def land_segments(
    source: ByteSource,
    output: str,
    segments: int,
    window_bytes: int,
    seed: int,
    strict: bool = False,
) -> Sample:
    """Write the segment sample and return its lines and manifest."""
    start_offsets = source.window_starts(segments, window_bytes, seed)
    return land_windows(source, output, start_offsets, window_bytes, seed, strict)


def land_windows(
    source: ByteSource,
    output: str,
    start_offsets: Sequence[int],
    window_bytes: int,
    seed: int,
    strict: bool = False,
) -> Sample:
    """Write the deduplicated records from the byte windows at the given seeded offsets."""
    sampled_df = materialize(source.caught(start_offsets, window_bytes))
    row_count, malformed_count = _validate(sampled_df, strict)
    deduped_df = materialize(sampling.deduplicate_sample(sampled_df))
    manifest = {
        "method": "one seeded byte window in each equal segment of the source",
        "source_path": source.path,
        "source_bytes": source.size,
        "seed": seed,
        "window_bytes": window_bytes,
        "window_starts": start_offsets,
        "requested_bytes": len(start_offsets) * window_bytes,
        "caught_rows": row_count,
        "malformed_rows": malformed_count,
        "repeated_rows": row_count - malformed_count - deduped_df.count(),
    }
    return Sample(deduped_df, land_lines(deduped_df, "line_no", output, manifest))


def _validate(lines_df: DataFrame, strict: bool) -> tuple[int, int]:
    row_count, malformed_count = lines_df.selectExpr(
        "count(*)", "count_if(malformed)"
    ).first()
    if strict and malformed_count:
        raise SampleError(
            f"{malformed_count} of {row_count} sampled lines are not a JSON object"
        )
    return row_count, malformed_count
