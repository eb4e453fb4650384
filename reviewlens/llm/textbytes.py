"""Vectorised work on UTF-8 text inside tasks: words, their hashes and per-text sums.

Texts of a batch are laid end to end, each followed by a line break, so one
pass over a byte array serves many texts. Words are maximal runs of bytes
other than the six ASCII white-space characters (space and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RNG = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, size: int) -> np.ndarray:
    """Powers 0 to size - 1 of the hash base (or of its inverse), modulo 2 to the 64."""
    if len(_powers[sign]) < size:
        steps = np.full(max(size, 2 * _CHUNK), _BASE if sign > 0 else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, each followed by a line break, and where each begins."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return buffer, np.cumsum(lengths) - lengths


def slices(texts: list[bytes], most: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts in order, in runs of about ``most`` bytes, so that work arrays stay small."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def is_space(buffer: np.ndarray) -> np.ndarray:
    return _SPACE[buffer]


def _pieces(buffer: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about a megabyte that never cut a word."""
    at, size = 0, len(buffer)
    while at < size:
        end, step = min(size, at + _CHUNK), 4096
        while end < size and not _SPACE[buffer[end - 1]]:
            spaces = np.flatnonzero(_SPACE[buffer[end : end + step]])
            end = end + int(spaces[0]) + 1 if len(spaces) else min(size, end + step)
            step *= 2
        yield at, end
        at = end


def word_hashes(buffer: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word; ``lower`` reads A-Z as a-z.

    The hash is a polynomial over random codes of the bytes, so the hash of
    any stretch comes from one running sum.
    """
    codes = _LOWER if lower else _CODES
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, end in _pieces(buffer):
        piece = buffer[at:end]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~_SPACE[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * _power(1, len(piece)), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power(-1, len(piece))[first]))
        starts.append(first + at)
    return np.concatenate(starts), np.concatenate(hashes)


def running_sums(buffer: np.ndarray) -> np.ndarray:
    """Sums from which :func:`stretch_hashes` takes the hash of any stretch of the buffer."""
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_CODES[buffer] * _power(1, len(buffer)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each stretch from ``first`` up to, not including, ``last``; equal bytes hash alike anywhere."""
    return mix((sums[last] - sums[first]) * _power(-1, len(sums))[first])


def sums_by_text(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array over each text."""
    if not len(begins):
        return np.zeros(0, np.int64)
    return np.add.reduceat(values, begins, dtype=np.int64)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, in order."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i : len(hashes) - width + 1 + i]
    return mix(total)
