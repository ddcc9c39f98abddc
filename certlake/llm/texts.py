"""Words of a text column as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space and tab to carriage return.  Its
hash is a polynomial over its bytes, taken from running sums, so that the cost
is a few vector operations per batch and no Python object per word.  Memory is
bounded by ``SLICE_BYTES`` of text, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
SLICE_ROWS = 16_000

_BASE = np.uint64(0x9E6C63D0876A9A35)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed random-looking value for every code point of the basic plane.
SYMBOLS = mix(np.arange(1, 65537, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWERED = SYMBOLS[:256].copy()
_LOWERED[65:91] = SYMBOLS[97:123]

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True

_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; ``values`` are 64-bit symbols."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8(texts: pa.Array) -> pa.Array:
    """The column as strings with 64-bit offsets, null as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``SLICE_ROWS`` texts and ``most`` bytes, or one longer text."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    at = 0
    while at < len(texts):
        to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(ends, ends[at] + most, "right")) - 1))
        yield at, to
        at = to


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column, and the offset of each text (and of the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions) have an entry per
    word; words ``firsts[i]`` up to ``firsts[i + 1]`` belong to text ``i``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of ``texts`` (as ``utf8`` returns them).

    With ``lower``, A to Z count as a to z; nothing else is folded.
    """
    data, offsets = raw_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:n])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside[:n] & ~inside[1:]
    # A text that begins or ends inside a word cuts it there.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes((_LOWERED if lower else SYMBOLS)[data], starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def _long_text(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in pieces of about ``SLICE_BYTES`` that end between words."""
    at = 0
    while at < len(data):
        to = at
        while to < len(data):
            near, to = to, min(to + SLICE_BYTES, len(data))
            gaps = np.flatnonzero(_SPACE[data[near:to]])
            if len(gaps) and to < len(data):
                to = near + int(gaps[-1]) + 1
                break
        yield data[at:to]
        at = to


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and each text's first (and the end).

    The same as ``words`` finds, in memory that a very long text only raises by
    its hashes.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at, to in slices(texts):
        part = texts.slice(at, to - at)
        data, _ = raw_bytes(part)
        if len(data) <= SLICE_BYTES:
            found = words(part, lower)
            hashes.append(found.hashes)
            counts.append(found.counts)
            continue
        pieces = [
            words(pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(piece)], np.int64)), pa.py_buffer(np.ascontiguousarray(piece))]), lower).hashes
            for piece in _long_text(data)
        ]
        hashes += pieces
        counts.append(np.array([sum(map(len, pieces))]))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, over text borders too."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total, done, level, span = None, 0, hashes, 1
    while True:
        if size & span:
            part = level[done : done + len(hashes) - size + 1]
            total = part if total is None else mix(total * np.uint64(0xD6E8FEB86659FD93) + part)
            done += span
        if 2 * span > size:
            return total
        level = mix(level[:-span] * np.uint64(0xA0761D6478BD642F) + level[span:])
        span *= 2


def within(firsts: np.ndarray, size: int) -> np.ndarray:
    """Which of the runs of ``windows`` lie in one text."""
    n = int(firsts[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    left = np.repeat(firsts[1:], np.diff(firsts))[:n] - np.arange(n)
    return left >= size
