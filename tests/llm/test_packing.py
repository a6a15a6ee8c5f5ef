"""Test round-trip binary encoding of hashes and counts."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedback_lake.llm.packing import (
    pack_counts,
    pack_hashes,
    unpack_counts,
    unpack_hashes,
)
from feedback_lake.llm.words import Ragged, lengths_to_offsets


def make_ragged(sequences, dtype):
    return Ragged(
        np.array([*chain(*sequences)], dtype),
        lengths_to_offsets([*map(len, sequences)]),
    )


def chunk_without_first_row(packed):
    return pa.chunked_array([packed[1:2], packed[2:]])


def test_counts_are_varint_encoded():
    packed = pack_counts(make_ragged([[0, 127], [], [128, 300]], np.int64))
    assert packed.to_pylist() == [b"\x00\x7f", b"", b"\x80\x01\xac\x02"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=2))
def test_counts_round_trip_through_sliced_arrays(sequences):
    packed = chunk_without_first_row(pack_counts(make_ragged(sequences, np.int64)))
    assert unpack_counts(packed).tolist() == [*chain(*sequences[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=2))
def test_hashes_round_trip_through_sliced_arrays(sequences):
    packed = chunk_without_first_row(pack_hashes(make_ragged(sequences, np.uint64)))
    assert unpack_hashes(packed).to_arrow().to_pylist() == sequences[1:]
