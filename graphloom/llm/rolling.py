"""Polynomial prefix hashes over byte buffers: any span's hash in constant time.

``prefix[i]`` sums ``value(byte) * B**position`` over the first ``i`` bytes modulo 2**64,
so the hash of a span is a difference of two prefixes, shifted back by ``B**-start``.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64, endpoint=False)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)``, from a table that doubles as longer buffers come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.ones(1, np.uint64)
        while len(have) < n:
            have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
        _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``len(data) + 1`` prefix hashes of a uint8 buffer."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal bytes give equal hashes at any place."""
    return mixed((prefix[end] - prefix[start]) * _power(pow(BASE, -1, 2**64), len(prefix))[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
