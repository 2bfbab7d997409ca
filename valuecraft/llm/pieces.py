"""Byte-level BPE for whole batches of texts.

Byte-level BPE cuts a text into pieces by a fixed pattern and encodes every
piece on its own, so a piece has the same ids wherever it stands. A batch is
cut with numpy, and the tokenizer library only sees pieces that the worker has
not met before. The pattern is the usual one of these vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

from valuecraft.llm.hashindex import HashIndex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Characters worked on at once; bounds the memory of one step whatever the texts' lengths.
CHARS_AT_ONCE = 1 << 20

# Pieces remembered by one worker, and their characters; beyond either the memory starts anew.
MAX_PIECES = 1 << 21
MAX_LETTERS = 1 << 22


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter (L*), number (N*), white space or other."""
    import regex

    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    classes = np.zeros(len(every), np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            classes[m.start() : m.end()] = kind
    return classes


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd base and of its inverse modulo 2**64, for hashes of any slice from running sums."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.ones(size, np.uint64)
        p[1:] = b
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which the pattern starts a piece, for texts laid end to end.

    ``text_starts`` are the offsets of the non-empty texts in ``codes``.
    """
    n = codes.size
    kind = character_classes()[codes]
    first = np.zeros(n + 1, bool)  # a text starts here
    first[text_starts] = True
    first[n] = True
    space = kind == SPACE
    blank = codes == 32
    start = first[:n].copy()
    # A run of one class starts a piece, unless a blank before it has done so.
    start[1:] |= (kind[1:] != kind[:-1]) & ~blank[:-1]
    # The last white space before a word is cut off from the ones before it.
    start[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    marks = np.flatnonzero((codes == 39) & start)
    if marks.size:
        at = lambda k: np.where(marks + k < n, codes[np.minimum(marks + k, n - 1)], 0)
        inside = lambda k: ~first[np.minimum(marks + k, n)] if k else True
        one, two = at(1), at(2)
        short = np.isin(one, [ord(c) for c in "stmd"]) & inside(1)
        pairs = [("r", "e"), ("v", "e"), ("l", "l")]
        long = np.zeros(marks.size, bool)
        for a, b in pairs:
            long |= (one == ord(a)) & (two == ord(b))
        long &= inside(1) & inside(2)
        for found, length in ((short, 2), (long & ~short, 3)):
            m = marks[found]
            start[m + 1] = False
            after = m + length
            start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes batches of texts; ``encode_pieces`` gives all ids of a list of pieces, and how many each piece has.

    It remembers pieces with up to ``max_letters`` characters together.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_letters: int = MAX_LETTERS) -> None:
        self._encode = encode_pieces
        self._max_letters = max_letters
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex()
        self._ids = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1, np.int64)
        self._letters = np.zeros(1 << 16, np.uint32)
        self._letter_ends = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str], keys: np.ndarray) -> None:
        ids, lengths = self._encode(pieces)
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        known = int(self._letter_ends[-1])
        if known + letters.size > self._letters.size:
            self._letters = np.append(self._letters, np.zeros(known + letters.size, np.uint32))
        self._letters[known : known + letters.size] = letters
        self._letter_ends = np.concatenate([self._letter_ends, known + np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        ends = np.cumsum(lengths) + self._ends[-1]
        if ends[-1] > self._ids.size:
            self._ids = np.append(self._ids, np.zeros(int(ends[-1]), np.int32))
        self._ids[self._ends[-1] : ends[-1]] = ids
        self._ends = np.concatenate([self._ends, ends])
        self._index.add(keys)

    def _same(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether each piece of ``codes`` is the one remembered in its row; different pieces can share a key."""
        known = self._letter_ends[rows]
        same = self._letter_ends[rows + 1] - known == lengths
        at = np.arange(codes.size) + np.repeat(np.where(same, known - starts, 0), lengths)
        return same & np.logical_and.reduceat(self._letters[np.minimum(at, self._letters.size - 1)] == codes, starts)

    def _other_row(self, piece: str, key: int) -> int:
        """Row of a piece whose key belongs to another one: it is kept under the next free key of a sequence."""
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        start, length = np.zeros(1, np.int64), np.array([codes.size])
        while True:
            key = (key * 0x9E3779B97F4A7C15 + 1) % (1 << 64)
            place = np.array([key], np.uint64)
            if self._index.find(place)[0] < 0:
                self._learn([piece], place)
            row = self._index.find(place)
            if self._same(codes, start, length, row)[0]:
                return int(row[0])

    def _part(self, text: str, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``text``; per piece its first character and its number of ids."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = piece_starts(codes, text_starts)
        up, down = _powers(max(codes.size, CHARS_AT_ONCE))  # an endless piece is longer
        sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: codes.size], out=sums[1:])
        ends = np.append(starts[1:], codes.size)
        keys = (sums[ends] - sums[starts]) * down[starts]
        keys ^= keys >> np.uint64(31)
        rows = self._index.find(keys)
        missing = np.flatnonzero(rows < 0)
        if missing.size:
            new, where = np.unique(keys[missing], return_index=True)
            if self._index.size + new.size > MAX_PIECES or self._letter_ends[-1] > self._max_letters:
                self._forget()
                new, where = np.unique(keys, return_index=True)
                missing = np.arange(keys.size)
            at = missing[where]
            self._learn([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], new)
            rows = self._index.find(keys)
        for i in np.flatnonzero(~self._same(codes, starts, ends - starts, rows)).tolist():
            rows[i] = self._other_row(text[starts[i] : ends[i]], int(keys[i]))
        lengths = self._ends[rows + 1] - self._ends[rows]
        out_ends = np.cumsum(lengths)
        take = np.arange(int(out_ends[-1])) + np.repeat(self._ends[rows] - out_ends + lengths, lengths)
        return self._ids[take], starts, lengths

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if group and size + len(text) > CHARS_AT_ONCE:
                yield from self._group(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(texts) == 1 and len(texts[0]) > CHARS_AT_ONCE:
            yield np.concatenate([self._part(p, np.zeros(1, np.int64))[0] for p in cut_long(texts[0])])
            return
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        if not ends[-1]:
            yield from (np.zeros(0, np.int32) for _ in texts)
            return
        ids, starts, lengths = self._part("".join(texts), (ends - sizes)[sizes > 0])
        done = np.concatenate([[0], np.cumsum(lengths)])
        cuts = done[np.searchsorted(starts, ends)]
        yield from np.split(ids, cuts[:-1])


def cut_long(text: str, most: int = CHARS_AT_ONCE) -> Iterator[str]:
    """Cut a very long text where the pattern starts a piece in any context: at a blank between two non-blanks.

    A text without such a place within ``most`` characters is cut at a piece found from its start.
    """
    at = 0
    while len(text) - at > most:
        end = at + most
        blank = text.rfind(" ", at + 1, end)
        while blank > at and (text[blank - 1].isspace() or text[blank + 1].isspace()):
            blank = text.rfind(" ", at + 1, blank)
        if blank <= at:
            codes = np.frombuffer(text[at:end].encode("utf-32-le"), np.uint32)
            starts = piece_starts(codes, np.zeros(1, np.int64))
            if starts.size < 4:  # one endless piece: it has to stay whole
                break
            blank = at + int(starts[-3])
        yield text[at:blank]
        at = blank
    yield text[at:]
