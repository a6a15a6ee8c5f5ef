"""Read lines from byte ranges of files using random access."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from feedback_lake.session import get_shuffle_partitions
from feedback_lake.sources.task_files import open_for_reading

SPLIT_BYTES = 8 * 2**20

_LOOK_AHEAD_BYTES = 2**14


def read_ranges(ranges: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return (line_no, byte_start, byte_end, line) for each line fully contained in a range.

    Each range covers [first, end) of the file at `uri`, and `file_offset` is added to the output
    offsets. Large ranges are split across tasks. `line_no` is the line's starting byte offset.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            first, end = split["first"], split["end"]
            with open_for_reading(split["uri"]) as file:
                lines = list(
                    iter_complete_lines(file, first, min(first + split_bytes, end), end)
                )
            if lines:
                offsets = [split["file_offset"]] * len(lines)
                yield pa.record_batch(
                    [offsets, *zip(*lines)], ["offset", "first", "end", "line"]
                )

    split_starts = sequence("first", col("end") - 1, lit(split_bytes))
    splits = ranges.filter("first < end").withColumn("first", explode(split_starts))
    lines = splits.repartition(get_shuffle_partitions(ranges.sparkSession)).mapInArrow(
        read_splits, "offset bigint, first bigint, end bigint, line binary"
    )
    return lines.selectExpr(
        "offset + first AS line_no",
        "offset + first AS byte_start",
        "offset + end AS byte_end",
        "string(line) AS line",
    )


def iter_complete_lines(
    file: pa.NativeFile, first: int, stop: int, end: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, content) for each line that starts in [first, stop) and ends by `end`.

    The byte before `first` is read to detect a line boundary. EOF terminates the last line.
    """
    offset = max(first - 1, 0)
    chunks = [file.read_at(stop - offset, offset)]
    buffer_end = stop
    is_complete = chunks[0].endswith(b"\n")
    while not is_complete and buffer_end < end:
        chunks.append(
            file.read_at(min(_LOOK_AHEAD_BYTES, end - buffer_end), buffer_end)
        )
        buffer_end += len(chunks[-1])
        is_complete = b"\n" in chunks[-1] or not chunks[-1]
    *complete_lines, remainder = b"".join(chunks).split(b"\n")
    for line in complete_lines:
        if first <= offset < stop:
            yield offset, offset + len(line) + 1, line
        offset += len(line) + 1
    if first <= offset < stop and buffer_end == file.size():
        yield offset, buffer_end, remainder
