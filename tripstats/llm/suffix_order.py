"""Suffixes of a text in alphabetical order, one bucket of them at a time.

A difference cover is a set of places in every period of a text so that any two positions
reach two of these places after the same number of bytes, less than one period. The suffixes
at these places are ranked beforehand. Any two suffixes that agree for a whole period are
then told apart by the ranks of the places they reach together, however long they agree. So
only the ranks and one bucket need be in memory besides the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from itertools import combinations

import numpy as np

PERIOD = 16     # two 64-bit words


@lru_cache(maxsize=1)
def difference_cover() -> tuple[np.ndarray, np.ndarray]:
    """The first smallest cover of the period, and how far two remainders must go to meet it."""
    for size in range(1, PERIOD + 1):
        for cover in combinations(range(PERIOD), size):
            if len({(a - b) % PERIOD for a in cover for b in cover}) == PERIOD:
                steps = [[next(s for s in range(PERIOD) if (i + s) % PERIOD in cover and (j + s) % PERIOD in cover)
                          for j in range(PERIOD)] for i in range(PERIOD)]
                return np.array(cover), np.array(steps)
    raise AssertionError("all remainders together are a cover")


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as a number; zeros follow the text."""
    words = np.concatenate([text, np.zeros(PERIOD * 2, "u1")]).astype("u8")
    for n in (1, 2, 4):
        words = (words[:-n] << np.uint64(8 * n)) | words[n:]
    return words


def starts_of_equal(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by the keys, whether each is the first of its value."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


class SuffixOrder:
    """Order of the suffixes of ``text``, an array of bytes, 0 being the smallest.

    Suffixes that differ only in the zeros at their ends are ordered by position.
    """

    def __init__(self, text: np.ndarray):
        self.words = eight_bytes(text)
        cover, self.steps = difference_cover()
        self.slot = np.full(PERIOD, -1)
        self.slot[cover] = np.arange(len(cover))
        self.per_period = len(cover)
        places = (np.arange(0, len(text) + PERIOD, PERIOD)[:, None] + cover).ravel()
        places = places[places < len(text) + PERIOD]
        self.ranks = self._rank(places)
        # for comparing single suffixes, which numpy is slow at
        self.view, self.steps_list, self.slots_list = memoryview(self.ranks), self.steps.tolist(), self.slot.tolist()

    def _rank(self, places: np.ndarray) -> np.ndarray:
        """Ranks of the suffixes at the cover's places, by doubling the length compared."""
        first, second = (self.words[np.minimum(places + n, len(self.words) - 1)] for n in (0, 8))
        order = np.lexsort((second, first))
        new = starts_of_equal(first[order], second[order])
        ranks = np.empty(len(places), "i8")
        ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        ahead = self.per_period
        while True:
            alone = new & np.r_[new[1:], True]
            order = order[~alone]
            if not len(order) or ahead >= len(places):
                break
            own = ranks[order]
            later = np.where(order + ahead < len(places), ranks[np.minimum(order + ahead, len(places) - 1)], -1)
            again = np.lexsort((later, own))
            order, own, later = order[again], own[again], later[again]
            new, group = starts_of_equal(own, later), starts_of_equal(own)
            row = np.arange(len(order))
            since = np.maximum.accumulate(np.where(new, row, 0)) - np.maximum.accumulate(np.where(group, row, 0))
            ranks[order] = own + since
            ahead *= 2
        return ranks

    def rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[positions // PERIOD * self.per_period + self.slot[positions % PERIOD]]

    def _compare(self, a: int, b: int) -> int:
        step = self.steps_list[a % PERIOD][b % PERIOD]
        (n, i), (m, j) = divmod(a + step, PERIOD), divmod(b + step, PERIOD)
        slots, per_period = self.slots_list, self.per_period
        return self.view[n * per_period + slots[i]] - self.view[m * per_period + slots[j]] or a - b

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        first, second = self.words[positions], self.words[positions + 8]
        order = np.lexsort((second, first))
        positions = positions[order]
        new = starts_of_equal(first[order], second[order])
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            return positions
        group, some = np.cumsum(new)[tied], positions[tied]
        remainder = some % PERIOD
        # positions of one remainder reach the same place of the cover
        again = np.lexsort((some, self.rank_at(some + self.steps[remainder, remainder]), group))
        some, remainder = some[again], remainder[again]
        first_rows = np.flatnonzero(starts_of_equal(group))
        mixed = np.minimum.reduceat(remainder, first_rows) != np.maximum.reduceat(remainder, first_rows)
        ends = np.r_[first_rows[1:], len(some)]
        for a, b in zip(first_rows[mixed], ends[mixed], strict=True):
            some[a:b] = sorted(some[a:b].tolist(), key=cmp_to_key(self._compare))
        positions[tied] = some
        return positions

    def buckets(self, positions: np.ndarray, size: int = 1 << 19) -> Iterator[np.ndarray]:
        """The suffixes at ``positions`` in order, in arrays of about ``size``.

        A bucket has all suffixes that start with certain pairs of bytes; no pair is split.
        """
        pairs = (self.words[positions] >> np.uint64(48)).astype("i4")
        before = np.r_[0, np.cumsum(np.bincount(pairs, minlength=1 << 16))]
        bucket = (before[:-1] // size)[pairs]
        for number in np.unique(bucket):
            yield self._sorted(positions[bucket == number])

    def same_as_previous(self, ordered: np.ndarray, length: int) -> np.ndarray:
        """For each of these suffixes, whether it starts with the same ``length`` (8 or more)
        bytes as the one before."""
        same = np.zeros(len(ordered), bool)
        rows = np.arange(1, len(ordered))
        for at in [*range(0, length - 8, 8), length - 8]:
            rows = rows[self.words[ordered[rows] + at] == self.words[ordered[rows - 1] + at]]
        same[rows] = True
        return same
