"""Fast, exact subword encoding of text columns with a ``tokenizers`` file.

Natural text repeats its words, so each different piece is merged once per
worker by the tokenizer's own model and then looked up.  Texts are split into
pieces on whole columns: every character has a class (letter, number, other,
space), and the two split patterns in use follow from changes of class.  A
text with characters whose class or case could differ between Unicode
versions, or with an added token's text, goes through the library whole, as
do all texts if the file has another normalizer or split pattern.

Pieces are recognised by a 64-bit hash.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certlake.llm.texts import SYMBOLS, raw_bytes, slices, span_hashes, utf8

LETTER, NUMBER, OTHER, SPACE, UNSURE = range(5)
MOST_PIECES = 2_000_000

BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> str:
    """The printable character that stands for each byte in byte-level models."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case form of every code point of the basic plane.

    Only characters that are as old as Unicode 3.2, unchanged since, and that
    neither combine nor decompose are sure.
    """
    kinds, lower = np.full(65537, UNSURE, np.uint8), np.arange(65537, dtype=np.uint32)
    old = unicodedata.ucd_3_2_0
    for code in range(33, 65536):
        char = chr(code)
        kind = unicodedata.category(char)
        small = char.lower()
        if kind[0] in "LNPS" and kind == old.category(char) and len(small) == 1 and not 0x1100 <= code < 0x1200 and unicodedata.normalize("NFC", char) == char:
            kinds[code] = {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)
            lower[code] = ord(small)
    kinds[[9, 10, 13, 32]] = SPACE
    return kinds, lower


_made: dict[str, object] = {}


def _table() -> tuple[np.ndarray, np.ndarray]:
    if "tables" not in _made:
        _made["tables"] = _tables()
    return _made["tables"]


@dataclass
class Pieces:
    """Pieces of some texts: ``codes[start:end]`` each, ``firsts`` as for words.

    ``whole`` lists texts that were not split.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray
    whole: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen pieces as text."""
        lengths = self.ends[which] - self.starts[which]
        codes = gather(self.codes, self.starts[which], lengths)
        sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
        data = codes.tobytes().decode("utf-32-le").encode()
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def split(texts: pa.Array, words_only: bool, added: list[str]) -> Pieces:
    """Split texts; ``words_only`` drops spaces, folds case and parts digits."""
    kinds, lower = _table()
    codes = np.frombuffer(str(raw_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())]).astype(np.int64)
    n = len(codes)
    small = np.minimum(codes, 65536)
    kind = kinds[small]
    unsure = np.searchsorted(offsets, np.flatnonzero(kind == UNSURE), "right") - 1
    hit = np.zeros(len(texts), dtype=bool)
    hit[unsure] = True
    for token in added:
        hit |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    whole = np.flatnonzero(hit)
    if words_only:
        codes = lower[small]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    before = np.full(n, SPACE, np.uint8)
    before[1:] = kind[:-1]
    before[first[:n]] = SPACE
    begins = kind != before
    begins[first[:n]] = True
    if words_only:
        begins |= kind == NUMBER
        begins &= kind != SPACE
        glued = None
    else:
        # Of several spaces before a word, the last one stands apart; a plain
        # one belongs to the word.
        last = np.zeros(n, dtype=bool)
        last[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
        begins |= last
        glued = np.zeros(n, dtype=bool)
        glued[1:] = last[:-1] & (codes[:-1] == 32)
        begins &= ~glued
    # 's 't 'm 'd 're 've 'll are pieces of their own where a piece can begin.
    quotes = np.flatnonzero((codes == 39) & begins)
    quotes = quotes[quotes + 1 < n]
    quotes = quotes[~first[quotes + 1]]
    if len(quotes):
        one = codes[quotes + 1]
        two = np.where(quotes + 2 < n, codes[np.minimum(quotes + 2, n - 1)], 0)
        two[first[np.minimum(quotes + 2, n)]] = 0
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        begins[quotes[short | long] + 1] = False
        for found, size in ((quotes[short], 2), (quotes[long], 3)):
            after = found + size
            after = after[after < n]
            begins[after[kind[after] == LETTER]] = True
    starts = np.flatnonzero(begins)
    if words_only:
        stops = np.zeros(n + 1, dtype=bool)
        stops[starts] = True
        stops[:n] |= (kind == SPACE) & (before != SPACE)
        stops |= first
        stops = np.flatnonzero(stops)
        ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    else:
        ends = np.append(starts[1:], n)[: len(starts)]
    hashes = span_hashes(SYMBOLS[np.minimum(codes, 65535)], starts, ends)
    return Pieces(codes, starts, ends, np.searchsorted(starts, offsets), hashes, whole)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + length]`` of all entries."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class SubwordEncoder:
    """Encodes text columns as ``encode(text, add_special_tokens=False).ids``.

    Truncation and padding of the file are not used.
    """

    def __init__(self, path: str, pieces: int = MOST_PIECES):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        made = json.loads(self.tokenizer.to_str())
        steps = (made["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.words_only = made["normalizer"] == WORD_NORMALIZER and steps[0].get("pattern") == {"Regex": WORD_PATTERN}
        self.known = self.words_only or made["normalizer"] is None and made["pre_tokenizer"] == BYTE_LEVEL
        self.added = [x["content"] for x in made["added_tokens"]]
        self.most = pieces
        self.tokens = None
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece, by the tokenizer's own merges."""
        return [x.id for x in self.model.tokenize("".join([BYTE_LETTERS[b] for b in piece.encode()]))]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each hash, and whether there is one."""
        at = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == hashes if len(self.keys) else np.zeros(len(hashes), dtype=bool)

    def learn(self, pieces: Pieces, hashes: np.ndarray, samples: np.ndarray) -> None:
        """Merge the sampled pieces and keep their ids under their hashes."""
        found = [self.merge(x) for x in pieces.strings(samples).to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.add(hashes, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())), lengths)

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")
        self.starts = np.concatenate([self.starts, np.cumsum(lengths) - lengths + len(self.ids)])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.known:
            return self._whole(texts, np.arange(len(texts)), np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64))
        pieces = split(texts, self.words_only, self.added)
        coded = pa.array(pieces.hashes).dictionary_encode()
        which, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        if len(self.keys) + len(hashes) > self.most:
            self._forget()
        order = np.argsort(hashes)  # nearby keys are found faster one after another
        at, there = self.find(hashes[order])
        if not there.all():
            samples = np.zeros(len(hashes), np.int64)
            samples[which] = np.arange(len(which))
            new = order[~there]
            self.learn(pieces, hashes[new], samples[new])
            at, _ = self.find(hashes[order])
        entry = np.zeros(len(hashes), np.int64)
        entry[order] = at
        at = entry[which]
        lengths = self.lengths[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[pieces.firsts]
        return self._whole(texts, pieces.whole, gather(self.ids, self.starts[at], lengths), offsets)

    def _whole(self, texts: pa.Array, which: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put in the ids of the texts that the library encodes whole."""
        if not len(which):
            return ids, offsets
        parts, lengths, at = [], np.diff(offsets), 0
        for i in which.tolist():
            own = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            parts += [ids[at : offsets[i]], own]
            at, lengths[i] = offsets[i + 1], len(own)
        return np.concatenate([*parts, ids[at:]]), np.concatenate([[0], np.cumsum(lengths)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """UTF-8 text of ``decode(ids, skip_special_tokens=False)`` for each document.

        Returns all bytes and two bounds a document: text ``i`` lies from
        ``bounds[i, 0]`` to ``bounds[i, 1]``.
        """
        if self.tokenizer.decoder is not None:
            texts = [self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False).encode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            ends = np.cumsum([0, *map(len, texts)])
            return memoryview(b"".join(texts)), np.stack([ends[:-1], ends[1:]], axis=1)
        if self.tokens is None:
            # Without a decoder, tokens are joined by single spaces.
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            self.tokens = pa.array([f"{self.tokenizer.id_to_token(i) or ''} " for i in range(size)], pa.large_string())
        taken = self.tokens.take(pa.array(ids))
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(ids) + 1)[offsets]
        data = memoryview(taken.buffers()[2] or b"")
        return data, np.stack([ends[:-1], np.maximum(ends[1:] - 1, ends[:-1])], axis=1)

    def encode(self, texts: pa.Array):
        """Yield (first row, ids of all texts of a slice, their offsets).

        A null text counts as empty.
        """
        texts = utf8(texts)
        for at, to in slices(texts):
            yield at, *self._slice(texts.slice(at, to - at))


def encoder(path: str) -> SubwordEncoder:
    """The worker's encoder for a tokenizer file; it keeps what it has merged."""
    if path not in _made:
        _made[path] = SubwordEncoder(path)
    return _made[path]
