"""A full-text index of word sequences: where does a phrase occur?

Words are numbered, and a text is a sequence of numbers that ends with 0.  The
index keeps the Burrows-Wheeler transform of all texts in a wavelet matrix,
one row of bits for each bit of a word number.  Backward search narrows a
phrase, from its last word to its first, to the suffixes that begin with it.
Where those lie is known for every ``SAMPLE``-th position; from any other, the
search steps back word by word until it meets a known one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Positions fit this many bits, so that three numbers sort as one of 64 bits.
POSITION_BITS = 21
SAMPLE = 16
#: Occurrences that are located at a time.
LOCATED = 1 << 16

_LOW = np.uint64((1 << POSITION_BITS) - 1)
_ONE = np.uint64(POSITION_BITS)
_TWO = np.uint64(2 * POSITION_BITS)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in rising order; every 0 differs from the others.

    Suffixes are ordered by their first word, then by twice as many each time.
    Only those that are still tied take part.
    """
    n = len(codes)
    keys = np.sort(codes.astype(np.uint64) << _ONE | np.arange(n, dtype=np.uint64))
    order = (keys & _LOW).astype(np.int64)
    new = np.ones(n, dtype=bool)
    new[1:] = keys[1:] >> _ONE != keys[:-1] >> _ONE
    new |= keys <= _LOW
    slots, rank, step = np.arange(n), np.empty(n, np.uint64), 1
    while True:
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        keys = np.sort(rank[tied] << _TWO | rank[tied + step] << _ONE | tied.astype(np.uint64))
        order[slots] = (keys & _LOW).astype(np.int64)
        new = np.ones(len(slots), dtype=bool)
        new[1:] = keys[1:] >> _ONE != keys[:-1] >> _ONE
        step *= 2


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in rising order, and each hash's number from 1."""
    at = np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(hashes & ~_LOW | at) & _LOW).astype(np.int64)
    found = hashes[order]
    if len(found) and (found[1:] < found[:-1]).any():  # two hashes differ in their low bits only
        order = np.argsort(hashes, kind="stable")
        found = hashes[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(new)
    return found[new], codes


class Bits:
    """A row of bits that knows how many are set before a position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.zeros(len(words), np.int64)
        np.cumsum(np.bitwise_count(words[:-1]), out=self.before[1:])

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return packed.view(np.uint64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


@dataclass
class FullTextIndex:
    """Searchable sequences; all fields are arrays that can be stored as bytes.

    ``known`` marks the suffixes whose position ``samples`` has, ``levels`` are
    the wavelet matrix's rows one after another, and ``shifts`` lead from a
    word's place behind the last row to its suffixes.
    """

    n: int
    vocabulary: np.ndarray
    shifts: np.ndarray
    levels: np.ndarray
    known: np.ndarray
    samples: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, ends: np.ndarray) -> FullTextIndex:
        """Index words by their hashes; ``ends`` are the positions that end a text, the last one too."""
        n = len(hashes)
        inner = np.ones(n, dtype=bool)
        inner[ends] = False
        codes = np.zeros(n, np.int64)
        vocabulary, codes[inner] = numbered(hashes[inner])
        order = suffix_order(codes)
        sampled = np.zeros(n, dtype=bool)
        sampled[::SAMPLE] = True
        sampled[ends[:-1] + 1] = True  # nothing comes before a text
        known = sampled[order]
        row, levels = codes[order - 1].astype(np.uint32), []
        for bit in reversed(range(len(vocabulary).bit_length())):
            high = (row >> np.uint32(bit) & np.uint32(1)).astype(bool)
            levels.append(Bits.pack(high))
            row = np.concatenate([row[~high], row[high]])
        sizes = np.bincount(codes, minlength=len(vocabulary) + 1)
        places = np.zeros(len(sizes), np.int64)
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        places[row[first]] = first
        shifts = np.cumsum(sizes) - sizes - places
        empty = np.zeros(0, np.uint64)
        return cls(n, vocabulary, shifts.astype(np.int32), np.concatenate(levels or [empty]), Bits.pack(known), order[known].astype(np.int32))

    def __post_init__(self) -> None:
        size = self.n // 64 + 1
        self._rows = [Bits(self.levels[i : i + size]) for i in range(0, len(self.levels), size)]
        self._zeros = [self.n - int(x.rank(np.array([self.n]))[0]) for x in self._rows]
        self._known = Bits(self.known)

    def _before(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The first suffix that has ``codes`` before one from ``at`` on."""
        for i, (row, zeros) in enumerate(zip(self._rows, self._zeros, strict=True)):
            ones = row.rank(at)
            at = np.where(codes >> (len(self._rows) - 1 - i) & 1, zeros + ones, at - ones)
        return self.shifts[codes] + at

    def _step_back(self, at: np.ndarray) -> np.ndarray:
        """For each suffix, the one that begins a word earlier."""
        codes = np.zeros(len(at), np.int64)
        for row, zeros in zip(self._rows, self._zeros, strict=True):
            bit, ones = row.get(at), row.rank(at)
            codes = codes << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return self.shifts[codes] + at

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) suffix that begins with each phrase.

        A row of ``phrases`` has the word hashes right-aligned.
        """
        low, high = np.zeros(len(phrases), np.int64), np.where(lengths > 0, self.n, 0)
        if not len(self.vocabulary):
            return low, low.copy()
        codes = np.minimum(np.searchsorted(self.vocabulary, phrases), len(self.vocabulary) - 1)
        present = self.vocabulary[codes] == phrases
        for back in range(1, phrases.shape[1] + 1):
            left = np.flatnonzero((lengths >= back) & (low < high))
            high[left[~present[left, -back]]] = 0
            left = left[present[left, -back]]
            words = codes[left, -back] + 1
            low[left], high[left] = self._before(words, low[left]), self._before(words, high[left])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Number of the range and position of everything in some ranges of suffixes."""
        ends = np.cumsum(high - low)
        for first in range(0, int(ends[-1]) if len(ends) else 0, LOCATED):
            entry = np.arange(first, min(first + LOCATED, int(ends[-1])))
            which = np.searchsorted(ends, entry, "right")
            at = high[which] - (ends[which] - entry)
            places, left, steps = np.empty(len(at), np.int64), np.arange(len(at)), 0
            while len(left):
                known = self._known.get(at).astype(bool)
                places[left[known]] = self.samples[self._known.rank(at[known])] + steps
                left, at, steps = left[~known], self._step_back(at[~known]), steps + 1
            yield which, places
