"""Vectorised XXH64 (Collet, 2014) for many short slices of one buffer, avoiding a call per slice."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
# At this size and above, XXH64 processes stripes and the xxhash library is as fast as NumPy.
_STRIPE_BYTES = 32


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each `data[start:end]`. Short slices are batched by size."""
    sizes = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    hashes = np.empty(len(sizes), np.uint64)
    rows_by_size = np.split(
        np.argsort(sizes, kind="stable"), np.bincount(sizes).cumsum()
    )
    for size, rows in enumerate(rows_by_size):
        if size == _STRIPE_BYTES:
            spans = zip(starts[rows].tolist(), ends[rows].tolist())
            hashes[rows] = [
                xxh64_intdigest(data[start:end], seed) for start, end in spans
            ]
        elif len(rows):
            hashes[rows] = _hash_short_slices(data, starts[rows], size, seed)
    return hashes


def _hash_short_slices(
    data: bytes, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        values = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        return values[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + int(_P5) + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_left(state ^ _rotate_left(read_uint(offset, 8) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if size % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(size - size % 8, 4) * _P1, 23) * _P2 + _P3
        )
    for offset in range(size - size % 4, size):
        state = _rotate_left(state ^ read_uint(offset, 1) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
