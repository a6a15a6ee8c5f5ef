"""Byte-offset sampling of a JSONL source."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
)

from feedback_lake.errors import SampleError
from feedback_lake.functions.canonical import record_key
from feedback_lake.functions.labels import RATINGS
from feedback_lake.functions.numbers import or_zero, total
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import alias_columns, build_spine, union_by_name
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import materialize
from feedback_lake.sources.byte_ranges import read_ranges
from feedback_lake.sources.jsonl import parse_reviews, with_parsed_record
from feedback_lake.sources.lines import (
    data_file_extents,
    is_line_table,
    line_bytes,
    read_line_table,
)
from feedback_lake.sources.listing import decode_path

# Default sizes and seed for the head and segment samples.
HEAD_BYTES = 16_777_216
SEGMENTS = 32
WINDOW_BYTES = 1_048_576
SEED = 59990

# Line numbers are unique, so a block holds at most 2**10 lines regardless of the data.
_BLOCK_BITS = 10
_MAX_SCAN_RANGES = 64


@dataclass(frozen=True)
class _Windows:
    """Equal-sized byte ranges, each inside its own segment of `width` bytes."""

    starts: Sequence[int]
    size: int
    width: int

    def segment_at(self, offset: str) -> Column:
        return expr(
            f"int(least(({offset}) DIV {max(self.width, 1)}, {len(self.starts) - 1}))"
        )

    def start_of(self, segment: Column) -> Column:
        return expr(f"array({', '.join(f'{start}L' for start in self.starts)})")[
            segment
        ]

    def overlap(self, start_byte: str, end_byte: str) -> Column:
        """Return a predicate that is true if any window overlaps the given byte range."""

        def overlaps(segment: Column) -> Column:
            start = self.start_of(segment)
            return (expr(end_byte) > start) & (expr(start_byte) < start + self.size)

        segments = sequence(self.segment_at(start_byte), self.segment_at(end_byte))
        return exists(segments, overlaps)


class ByteSource:
    """A JSONL source that supports reading lines by byte offset without a full shuffle.

    For a file or directory, only the requested bytes are read. A line table is not seekable by
    byte offset, so it is scanned once to index the size of each block of consecutive lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = self._table = None
        if is_line_table(path):
            self._table = _BlockIndex(read_line_table(spark, path))
            size_df = self._table.blocks.agg(F.max("block_end"))
        else:
            self._files = data_file_extents(spark, path)
            size_df = self._files.agg(F.sum("extent"))
        self.size: int = size_df.first()[0] or 0

    def head(self, max_bytes: int) -> DataFrame:
        """Return the complete lines in the first `max_bytes` bytes, flagged if malformed."""
        lines = self._lines_near(_Windows([0], max_bytes, self.size))
        return _validate_lines(lines.filter(col("byte_end") <= max_bytes))

    def window_starts(
        self, num_segments: int, window_bytes: int, seed: int
    ) -> list[int]:
        """Return one seeded offset per equal-sized segment; the last includes any remainder."""
        if num_segments < 1 or window_bytes < 1:
            raise SampleError("segment count and window bytes must be at least 1")
        width = self.size // num_segments
        if window_bytes >= width:
            raise SampleError(
                f"a window must be smaller than a segment ({width} bytes)"
            )
        bounds = [*range(0, width * num_segments, width), self.size]
        return [
            start + _seeded_hash(seed, segment_no) % (end - start - window_bytes + 1)
            for segment_no, (start, end) in enumerate(pairwise(bounds))
        ]

    def caught(self, starts: Sequence[int], window_bytes: int) -> DataFrame:
        """Return the lines inside the windows, with `segment_no`, `window_start` and `malformed`.

        A line that begins exactly at a window's start is excluded: a reader of that byte range
        could not distinguish it from the tail of a longer line.
        """
        windows = _Windows(starts, window_bytes, self.size // len(starts))
        return _validate_lines(
            self._lines_near(windows)
            .withColumn("segment_no", windows.segment_at("byte_start"))
            .withColumn("window_start", windows.start_of(col("segment_no")))
            .filter(
                f"byte_start > window_start AND byte_end <= window_start + {window_bytes}"
            )
        )

    def _lines_near(self, windows: _Windows) -> DataFrame:
        if self._table:
            return self._table.lines_near(windows)
        bounds = [
            windows.segment_at(offset)
            for offset in ("file_offset", "file_offset + extent")
        ]
        start = windows.start_of(col("segment")) - col("file_offset")
        ranges = self._files.withColumn("segment", explode(sequence(*bounds))).select(
            "file_offset",
            *alias_columns(
                uri=decode_path("file_path"),
                first=greatest(start, lit(0)),
                end=least(start + windows.size, "extent"),
            ),
        )
        return read_ranges(ranges)


class _BlockIndex:
    """A line table indexed by the byte range of each block of lines."""

    def __init__(self, lines: DataFrame):
        self.lines = lines.withColumn("block", shiftright("line_no", _BLOCK_BITS))
        block_sizes = self.lines.groupBy("block").agg(
            F.sum(line_bytes()).alias("bytes")
        )
        self.blocks = materialize(
            running_totals(block_sizes, ["block"], {"so_far": "bytes"}).selectExpr(
                "block", "so_far - bytes AS block_start", "so_far AS block_end"
            )
        )

    def lines_near(self, windows: _Windows) -> DataFrame:
        """Return the lines of all blocks that overlap a window, with their byte offsets.

        The blocks are merged into a few line-number range filters to enable data skipping.
        """
        blocks = self.blocks.filter(windows.overlap("block_start", "block_end"))
        range_id = floor(
            windows.segment_at("block_end") / len(windows.starts) * _MAX_SCAN_RANGES
        )
        block_ranges = (
            blocks.groupBy(range_id).agg(F.min("block"), F.max("block")).collect()
        )
        predicates = [
            f"line_no BETWEEN {first << _BLOCK_BITS} AND {((last + 1) << _BLOCK_BITS) - 1}"
            for _, first, last in block_ranges
        ]
        lines = self.lines.filter(" OR ".join(predicates) or "false").join(
            blocks, "block"
        )
        block_window = Window.partitionBy("block").orderBy("line_no")
        byte_end = col("block_start") + F.sum(line_bytes()).over(block_window)
        return lines.withColumn("byte_end", byte_end).select(
            "line_no",
            (col("byte_end") - line_bytes()).alias("byte_start"),
            "byte_end",
            "line",
        )


def _seeded_hash(seed: int, value: int) -> int:
    return int(hashlib.sha256(f"{seed}|{value}".encode()).hexdigest()[:15], 16)


def _validate_lines(lines: DataFrame) -> DataFrame:
    return with_parsed_record(lines).drop("record")


def resolve_head_bytes(source: ByteSource) -> int:
    """Return the default head sample size, capped at half the source size."""
    return min(HEAD_BYTES, source.size // 2)


def resolve_window_bytes(source: ByteSource, num_segments: int = SEGMENTS) -> int:
    """Return the default window size, capped at half the segment size."""
    return min(WINDOW_BYTES, source.size // num_segments // 2)


def deduplicate_sample(sampled_lines: DataFrame) -> DataFrame:
    """Drop malformed lines and deduplicate records, keeping the first occurrence."""
    keyed = sampled_lines.filter("NOT malformed").withColumn(
        "record_key", record_key("line")
    )
    return first_per_key(keyed, ["record_key"], "line_no").select(
        "line_no", "segment_no", "window_start", "byte_start", "line"
    )


def default_segment_sample(source: ByteSource) -> DataFrame:
    """Return the default segment sample, which is empty if the source is too small for a window."""
    window_bytes = resolve_window_bytes(source)
    starts = source.window_starts(SEGMENTS, window_bytes, SEED) if window_bytes else [0]
    return deduplicate_sample(source.caught(starts, window_bytes))


def bias_report(source: DataFrame, samples: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each named sample's ratings and text length with the source (labelled 'all')."""
    datasets = {"all": source, **samples}
    lines = [
        df.select("line", lit(name).alias("sample_name"))
        for name, df in datasets.items()
    ]
    reviews = parse_reviews(union_by_name(*lines)).filter(col("rating").isin(*RATINGS))
    reviews = reviews.selectExpr(
        "sample_name",
        "CAST(rating AS INT) AS rating",
        "user_id",
        "text",
        "1 AS reviews",
    )
    spine = build_spine(source.sparkSession, sample_name=datasets, rating=RATINGS)
    stats = union_by_name(reviews, spine).groupBy("sample_name", "rating")
    stats = stats.agg(
        *alias_columns(
            review_count=total("reviews"),
            reviewer_count=count_distinct("user_id"),
            average_text_length=avg(length("text")),
        )
    )
    sample_size = F.sum("review_count").over(Window.partitionBy("sample_name"))
    source_share = when(col("sample_name") == "all", col("share"))
    return stats.withColumn(
        "share", or_zero(try_divide("review_count", sample_size))
    ).select(
        "sample_name",
        "rating",
        "review_count",
        "reviewer_count",
        "share",
        F.max(source_share).over(Window.partitionBy("rating")).alias("source_share"),
        "average_text_length",
    )
