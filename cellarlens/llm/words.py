"""Vectorised hashes of words and word shingles over Arrow text columns.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array, target: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``target`` bytes.

    Yields (first row, row after the last, bytes, offsets of the texts in these bytes); a longer text
    comes alone.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        after = max(first + 1, int(np.searchsorted(ends, ends[first] + target, "right")) - 1)
        yield first, after, data[ends[first]:ends[after]], ends[first:after + 1] - ends[first]
        first = after


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the number of words of every text."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    gap = _GAP[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= gap[:-1]
    after = edge[1:].copy()
    after[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap)
    up, down = _power_tables(n)
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    codes *= up[:n]
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes, out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles.

    Letters A-Z are lower-cased.  A text of fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has an empty set.
    """
    words, counts = word_hashes(data, offsets)
    windows = np.zeros(len(words), np.uint64)
    for k in range(size):
        windows[:len(words) - k] += words[k:] * _SHINGLE_POWERS[k]
    windows = mix(windows)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= size:
            sets.append(np.unique(windows[at:at + count - size + 1]))
        elif count:
            short = (words[at:at + count] * _SHINGLE_POWERS[1:count + 1]).sum(keepdims=True)
            sets.append(mix(short + np.uint64(count)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += count
    return sets
