"""A cuckoo filter: a set of 128-bit keys kept as 16-bit prints, which also forgets keys."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # prints in a bucket
FULL = 0.8  # share of filled slots from which a filter takes no more keys
MOVES = 500  # rounds of moving prints before a filter counts as full


class CuckooFilter:
    """Each key has two buckets, and its print lies in a slot of one of them.

    A newcomer to a full bucket pushes out a print, which moves to its other
    bucket.  All keys of a call move together, one for each bucket at a time.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots  # buckets x SLOTS; 0 is an empty slot

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with ``keys`` and room for about as many again."""
        buckets = 1 << max(3, int(2 * len(keys) / SLOTS).bit_length())
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Print and both buckets of each key, a row of two 64-bit numbers."""
        prints = (keys[:, 1] % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        first = (keys[:, 0] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, first, self.other(first, prints)

    def other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 >> 8 & len(self.slots) - 1)

    def add(self, keys: np.ndarray) -> bool:
        """Take in distinct new keys; False, with nothing changed, if there is no room."""
        before = self.slots.copy()
        if np.count_nonzero(before) + len(keys) > FULL * before.size:
            return False
        prints, buckets, _ = self.places(keys)
        for turn in range(MOVES):
            if not len(prints):
                return True
            _, chosen = np.unique(buckets, return_index=True)
            bucket, newcomer = buckets[chosen], prints[chosen]
            empty = self.slots[bucket] == 0
            slot = np.where(empty.any(axis=1), empty.argmax(axis=1), (newcomer + turn) % SLOTS)
            pushed = self.slots[bucket, slot]
            self.slots[bucket, slot] = newcomer
            waiting = np.ones(len(prints), bool)
            waiting[chosen] = False
            out = pushed > 0
            prints = np.concatenate([prints[waiting], pushed[out]])
            buckets = np.concatenate([buckets[waiting], self.other(bucket[out], pushed[out])])
        self.slots = before
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added."""
        prints, first, second = self.places(keys)
        while len(prints):
            # Keys with the same print and buckets go one after the other.
            _, chosen = np.unique(np.minimum(first, second) << 16 | prints, return_index=True)
            sought = prints[chosen][:, None]
            in_first = (self.slots[first[chosen]] == sought).any(axis=1)
            bucket = np.where(in_first, first[chosen], second[chosen])
            match = self.slots[bucket] == sought
            found = match.any(axis=1)
            self.slots[bucket[found], match.argmax(axis=1)[found]] = 0
            prints, first, second = (np.delete(x, chosen) for x in (prints, first, second))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the filter; always true for one that is."""
        prints, first, second = self.places(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)
