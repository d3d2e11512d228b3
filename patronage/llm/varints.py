"""Vectorized encoding and decoding of sequences of integer triples as compact byte strings.

Integers are zigzag varints: seven bits per byte, with the sign in the lowest bit. The first element of each triple
is delta-encoded against the previous triple, so closely spaced ids take one byte each.
"""

import numpy as np
import pyarrow as pa

from patronage.llm.batches import build_string_array, flatten_bytes
from patronage.llm.ragged import lengths_to_offsets, ranges

_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)
_DIGIT, _MORE = np.uint8(0x7F), np.uint8(0x80)


def pack_triples(triples: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a (3, n) matrix as one binary value per range of columns between consecutive offsets."""
    values = np.array(triples.T, np.int64, order="C")
    delta_indices = np.flatnonzero(ranges(0, np.diff(offsets)))
    values[delta_indices, 0] -= triples[0, delta_indices - 1]
    zigzag = (values << 1 ^ values >> 63).ravel().view(np.uint64)
    lengths = 1 + np.searchsorted(1 << _SHIFTS[1:], zigzag, "right")
    shifted = np.repeat(zigzag, lengths) >> _SHIFTS[ranges(0, lengths)]
    encoded = (shifted & _DIGIT).astype(np.uint8) | (shifted > _DIGIT) * _MORE
    return (
        build_string_array(encoded, lengths_to_offsets(lengths)[3 * offsets])
        .view(pa.large_binary())
        .cast(pa.binary())
    )


def unpack_triples(values: pa.Array) -> np.ndarray:
    """Decode binary values into a single (3, n) matrix. Null values contribute no triples."""
    encoded, byte_offsets = flatten_bytes(values)
    varint_offsets = np.append(0, np.flatnonzero(encoded < _MORE) + 1)
    shifted = (encoded & _DIGIT).astype(np.uint64) << _SHIFTS[
        ranges(0, np.diff(varint_offsets))
    ]
    zigzag = np.add.reduceat(shifted, varint_offsets[:-1])
    triples = (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).reshape(-1, 3).T
    offsets = np.searchsorted(varint_offsets, byte_offsets) // 3
    prefix_sums = lengths_to_offsets(triples[0])
    triples[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return triples
