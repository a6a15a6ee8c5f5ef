"""Serialize integer sequences as binary values, for columns that Spark only passes through.

Spark copies a binary value in one piece. Arrays are converted element by element, and Parquet
readers keep repetition and definition levels for each, so a small count takes 16 heap bytes, not 1.
"""

import numpy as np
import pyarrow as pa

from feedback_lake.llm.words import Ragged, lengths_to_offsets

# Counts are varints: seven bits per byte, least significant first. The top bit marks continuation.
_VARINT_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_BITS


def pack_hashes(hashes: Ragged) -> pa.Array:
    """Encode each sequence of 64-bit hashes as one binary value."""
    return _to_binary_array(
        Ragged(hashes.values.astype("<u8").view(np.uint8), 8 * hashes.bounds)
    )


def unpack_hashes(packed: pa.ChunkedArray) -> Ragged:
    """Decode the output of `pack_hashes` into the original sequences."""
    data, offsets = _from_binary_array(packed)
    return Ragged(data.view("<u8"), offsets // 8)


def pack_counts(counts: Ragged) -> pa.Array:
    """Varint-encode each sequence of counts as one binary value. Counts must be non-negative."""
    widths = np.ones(len(counts.values), np.uint8)
    for shift in range(
        _VARINT_BITS, int(counts.values.max(initial=0)).bit_length(), _VARINT_BITS
    ):
        widths += counts.values >> shift > 0
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions, remaining = offsets[:-1], counts.values
    while positions.size:
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> _VARINT_BITS
    return _to_binary_array(Ragged(data, offsets[counts.bounds]))


def unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_counts` into one flat array of counts."""
    data = _from_binary_array(packed).values
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    widths = np.diff(ends, prepend=-1)
    counts = data[ends].astype(np.int64)
    for offset in range(1, widths.max(initial=1)):
        pending = np.flatnonzero(widths > offset)
        counts[pending] = (counts[pending] << _VARINT_BITS) + data[
            ends[pending] - offset
        ] % _CONTINUATION_BIT
    return counts


def _to_binary_array(data: Ragged) -> pa.Array:
    _, offsets = pa.array(data.bounds, pa.int32()).buffers()
    buffers = [None, offsets, pa.py_buffer(data.values)]
    return pa.Array.from_buffers(pa.binary(), len(data.bounds) - 1, buffers)


def _from_binary_array(packed: pa.ChunkedArray) -> Ragged:
    combined = packed.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )
