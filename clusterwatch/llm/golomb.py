"""Golomb-Rice coding (power-of-two divisor) for ascending non-negative integers.

The deltas between n random values below u take about log2(u / n) + 1.5 bits each. All remainders
are written before all quotients, so that both sections can be decoded with vectorized operations.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: the number of values and the remainder width in bits.
HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.sum() // max(len(deltas), 1)).bit_length() - 1, 0)
    remainders = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    unary_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(HEADER, len(deltas), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, 64 - width :] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | np.packbits(padded).view(">i8"))
