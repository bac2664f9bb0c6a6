"""Minimal perfect hashes: dense slots for a fixed set of byte strings."""

from __future__ import annotations

import pickle
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: Levels tried before the keys are hashed anew. Each level places over half of the keys left.
LEVELS = 60


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of ``keys`` a slot of its own from 0 to n - 1, and -1 to any other string.

    Each level is a table of twice as many places as keys are left. A key that has its place to
    itself gets the next slot; the others go on to the next level. The keys are stored in the order
    of their slots, and a lookup compares them, so it can't take one string for another.
    """

    def __init__(self, keys: list[bytes]):
        for self.seed in count():
            hashes = self._hashes(keys)
            slots = np.full(len(keys), -1)
            left, self.levels, used = np.arange(len(keys)), [], 0
            while len(left) and len(self.levels) < LEVELS:
                places = _places(hashes[left], len(self.levels), 2 * len(left))
                alone = np.bincount(places, minlength=2 * len(left))[places] == 1
                table = np.full(2 * len(left), -1, np.int32)
                slots[left[alone]] = table[places[alone]] = np.arange(used, used + alone.sum())
                used += int(alone.sum())
                self.levels.append(table)
                left = left[~alone]
            if not len(left):
                break
        ordered = np.empty(len(keys), np.int64)
        ordered[slots] = np.arange(len(keys))
        self.keys = pa.array(keys, pa.large_binary()).take(pa.array(ordered))

    def __len__(self) -> int:
        return len(self.keys)

    def _hashes(self, keys: list[bytes]) -> np.ndarray:
        return np.fromiter((xxh3_64_intdigest(key, self.seed) for key in keys), np.uint64, len(keys))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key, -1 for those that have none."""
        hashes = self._hashes(keys)
        slots = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[_places(hashes[open_], level, len(table))]
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[found])), pa.array([keys[i] for i in found], pa.large_binary()))
        slots[found[~np.asarray(same, bool)]] = -1
        return slots

    def dump(self) -> bytes:
        return pickle.dumps(self)

    @staticmethod
    def load(data: bytes) -> PerfectHash:
        return pickle.loads(data)
