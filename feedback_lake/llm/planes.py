"""Bit-plane and byte-plane compression for integer arrays.

Plane k holds bit k, or byte k, of every value. Token ids and counts are mostly small, so their
high planes are nearly constant. Compressing planes separately gives each its own entropy coding.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

PLANE_BITS = {"bit": 1, "byte": 8}


def compress_planes(
    values: np.ndarray, layout: str = "byte", level: int = 1
) -> list[bytes]:
    """Compress each plane into a zstandard frame, lowest first, omitting all-zero high planes."""
    num_planes = -(-int(values.max(initial=1)).bit_length() // PLANE_BITS[layout])
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    if layout == "bit":
        bit_planes = (
            byte_planes[bit // 8] & (1 << bit % 8) for bit in range(num_planes)
        )
        planes = [np.packbits(plane, bitorder="little") for plane in bit_planes]
    else:
        planes = byte_planes[:num_planes]
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def restore_planes(
    frames: Sequence[bytes], num_values: int, layout: str = "byte"
) -> np.ndarray:
    """Decompress `num_values` integers from `compress_planes` output. Raises on a corrupt frame."""
    decompressor = zstandard.ZstdDecompressor()
    value_bytes = np.zeros((num_values, 8), np.uint8)
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if layout == "bit":
            bits = np.unpackbits(plane, count=num_values, bitorder="little")
            value_bytes[:, plane_index // 8] |= bits << plane_index % 8
        else:
            value_bytes[:, plane_index] = plane
    return value_bytes.view("<i8").ravel()
