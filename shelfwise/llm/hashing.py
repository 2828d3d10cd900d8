"""Hashes of any piece of a byte string from one pass over it."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(2024).integers(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, at least ``size`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(1 << 16, 1 << size.bit_length()), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:size]


def prefix_sums(data: bytes | np.ndarray) -> np.ndarray:
    """Running sums from which :func:`piece_hashes` takes the hash of any piece."""
    values = _BYTES[np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data]
    values *= _table(_BASE, len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def piece_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the pieces [start, end): equal bytes give equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _table(_INVERSE, len(sums))[starts])
