"""64-bit hashes of byte and word windows, computed for whole arrays at once.

A window's hash is a polynomial in a fixed odd base modulo 2**64 over random
values of its elements, so one running sum gives the hash of every window.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


_PIECE = 1 << 16


def _table(base: int) -> np.ndarray:
    steps = np.full(_PIECE, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _table(_BASE), _table(_INVERSE)


def _jumps(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` at the beginning of each piece of n elements."""
    steps = np.full(n // _PIECE + 1, pow(base, _PIECE, 2**64), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _scaled(values: np.ndarray, base: int, table: np.ndarray, out: np.ndarray) -> None:
    """Each value times the power of ``base`` at its place, piece by piece, as texts can be very long."""
    for k, jump in enumerate(_jumps(base, len(values))):
        part = out[k * _PIECE: (k + 1) * _PIECE]
        np.multiply(values[k * _PIECE: (k + 1) * _PIECE], table[: len(part)], out=part)
        part *= jump


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    _scaled(values, _BASE, _UP, out[1:])
    np.cumsum(out[1:], out=out[1:])
    return out


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for many spans."""
    sums = _sums(values)
    back = _DOWN[starts % _PIECE] * _jumps(_INVERSE, len(values))[starts // _PIECE]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` elements; empty if there are fewer."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    sums = _sums(values)
    found = sums[size:] - sums[: len(values) - size + 1]
    _scaled(found, _INVERSE, _DOWN, found)
    return mix(found)


def of_bytes(data: np.ndarray) -> np.ndarray:
    """The random value of each byte, for ``spans`` and ``windows``."""
    return _BYTES[data]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of texts laid end to end, and each text's first word.

    ``inside`` says for each of the 256 byte values whether it belongs to a word.
    """
    is_word = np.zeros(len(data) + 1, bool)
    is_word[:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = is_word[:-1]
    starts = np.flatnonzero(is_word & (~before | cut))
    ends = np.flatnonzero(before & (~is_word | cut))
    return starts, ends, np.searchsorted(starts, offsets)
