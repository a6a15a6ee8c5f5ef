"""A Bloom filter of bounded size, used to drop non-matching keys before a join."""

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_SLOTS = 2**22

_SLOTS_PER_KEY = 8
# A key's low bits select a 64-bit slot. The six bits at each of these offsets select a bit in it.
_PROBES = (40, 46, 52, 58)


def broadcast_filter(rows: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit hashes, capped at `MAX_SLOTS` slots (32 MiB).

    Exceeding its capacity only raises the false positive rate; there are no false negatives.
    """
    n_slots = min(MAX_SLOTS, 2 ** (_SLOTS_PER_KEY * rows.count()).bit_length())
    probe_bits = [
        expr(f"shiftleft(1L, int(shiftrightunsigned({key}, {offset}) & 63))")
        for offset in _PROBES
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), probe_bits)
    slot_masks = (
        rows.groupBy(col(key).bitwiseAND(n_slots - 1)).agg(bit_or(mask)).toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(slots.view(np.uint64))


def probe_filter(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the filter might contain."""
    slot_values = slots[(keys & np.uint64(len(slots) - 1)).view(np.int64)]
    candidates = np.flatnonzero(slot_values)
    for offset in _PROBES:
        candidates = candidates[
            slot_values[candidates] >> (keys[candidates] >> offset & 63) & 1 == 1
        ]
    return candidates
