"""A minimal perfect hash for string keys that is looked up a column at a time."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from cellarlens.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(keys: Sequence[str], seed: int = 42) -> np.ndarray:
    """64-bit hashes of strings; with the default seed they are those of Spark's ``xxhash64``."""
    return np.fromiter((xxh64_intdigest(key, seed) for key in keys), np.uint64, len(keys))


class PerfectHash:
    """Maps each of n distinct keys to its own slot below n, and every other string to -1.

    Keys are thrown into a table twice their number; those alone in their place stay, and the others go on to the next
    table.  A key's slot is the number of occupied places before its own.  The hash takes about four bits a
    key; the keys are stored in the order of their slots, so a string that isn't a key is told apart.
    """

    def __init__(self, keys: Sequence[str]):
        self.seed = 42
        while True:  # different keys with one hash would never part
            left = string_hashes(keys, self.seed)
            if len(np.unique(left)) == len(keys):
                break
            self.seed += 1
        tables, self._starts = [], [0]
        while len(left):
            places = self._places(left, len(tables), size := -(-len(left) // 32) * 64)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            tables.append(np.packbits(alone, bitorder="little").view("<u8"))
            self._starts.append(self._starts[-1] + size)
            left = left[~alone[places]]
        self._bits = np.concatenate([*tables, np.zeros(1, np.uint64)])
        self._before = np.cumsum(np.bitwise_count(self._bits), dtype=np.int64) - np.bitwise_count(self._bits)
        order = np.empty(len(keys), np.int64)
        order[self._slots(string_hashes(keys, self.seed))] = np.arange(len(keys))
        self.keys = pa.array(keys, pa.string()).take(pa.array(order))

    def state(self) -> bytes:
        """The hash without its keys."""
        return pickle.dumps((self.seed, self._starts, self._bits, self._before))

    @classmethod
    def restored(cls, state: bytes, keys: pa.Array) -> PerfectHash:
        """The hash with this ``state`` and these ``keys``, in the order of their slots."""
        made = cls.__new__(cls)
        made.seed, made._starts, made._bits, made._before = pickle.loads(state)
        made.keys = keys
        return made

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _places(hashes: np.ndarray, table: int, size: int) -> np.ndarray:
        return mix(hashes + np.uint64(table + 1) * _STEP) % np.uint64(size)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for table, (start, end) in enumerate(zip(self._starts, self._starts[1:])):
            places = self._places(hashes[left], table, end - start) + np.uint64(start)
            words, bits = self._bits[places >> np.uint64(6)], places & np.uint64(63)
            found = (words >> bits & np.uint64(1)).astype(bool)
            earlier = words & ((np.uint64(1) << bits) - np.uint64(1))
            slots[left[found]] = (self._before[places >> np.uint64(6)] + np.bitwise_count(earlier))[found]
            left = left[~found]
        return slots

    def slots(self, strings: Sequence[str], hashes: np.ndarray | None = None) -> np.ndarray:
        """Slot of each string, -1 where it isn't a key; ``hashes`` may give their hashes for the default seed."""
        if hashes is None or self.seed != 42:
            hashes = string_hashes(strings, self.seed)
        slots = self._slots(hashes)
        maybe = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[maybe])), pa.array([strings[i] for i in maybe], pa.string()))
        slots[maybe[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots
