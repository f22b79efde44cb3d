"""Distinct word shingles of texts as sorted 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space and the control characters tab to
carriage return, with A-Z in lower case.  Word hashes come from prefix sums
of a polynomial over the bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; a single longer text is hashed alone.  Hashing takes some 50 bytes of memory for each.
SLICE_BYTES = 256 << 10
#: A word, as a pattern.
WORD = r"[^\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, inverse: bool) -> np.ndarray:
    """Powers 0 to n-1 of the polynomial's base, or of its inverse, modulo 2**64."""
    key = "inverse" if inverse else "base"
    if len(_powers.get(key, ())) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        made = np.cumprod(steps)
        if n > SLICE_BYTES + 1:
            return made
        _powers[key] = made
    return _powers[key]


def word_hashes(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and each text's first word index.

    ``space`` tells for each byte value whether it lies between words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power(n, False)[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(n, True)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes and text offsets, some rows at a time; a null text has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words_of(column: pa.Array, space: np.ndarray = _SPACE) -> Iterator[np.ndarray]:
    """Each text's words as hashes, in order; a null text has none."""
    for data, offsets in _slices(column):
        words, bounds = word_hashes(data, offsets, space)
        yield from np.split(words, bounds[1:-1])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as ascending hashes.

    A text with fewer words has its whole word sequence as its only shingle;
    a null text or one without words has none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for data, offsets in _slices(column):
        words, bounds = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled += words[k : k + n] * weights[k]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(rolled[a : b - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix((words[a:b] * weights[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def word_counts(column: pa.Array) -> np.ndarray:
    """Words of each text; a null text has none."""
    counts = []
    for data, offsets in _slices(column):
        first = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        first[1:] &= _SPACE[data[:-1]] | cut[1:-1]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(first), offsets)))
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)
