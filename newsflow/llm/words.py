"""Split texts into byte-pair-encoding words, many texts at a time.

A word is one match of the usual byte-level pattern: a contraction (``'s 't 're 've 'm
'll 'd``), a run of letters, of digits or of other symbols, each with one leading blank,
or a run of white space.  Texts repeat their words a lot, so callers encode each
distinct word once and gather the results with :func:`gather`.

The boundaries follow from the classes of neighbouring characters alone, which lets
numpy find them for a whole batch of texts at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import regex

OTHER, LETTER, NUMBER, SPACE, END = range(5)
#: Texts are handled in groups of about this many characters, which bounds the arrays.
GROUP_CHARS = 1_000_000
CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
#: A single blank between two words; a text may be cut before it without changing any word.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and 64-bit hash value of every code point."""
    points = np.arange(0x110001, dtype=np.uint64)
    text = "".join("\0" if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    kinds = np.zeros(0x110001, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, text):
            kinds[m.start():m.end()] = kind
    kinds[0x110000] = END
    x = (points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return kinds, x ^ (x >> np.uint64(31))


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)


@functools.cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for i < size."""
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_starts(points: np.ndarray) -> np.ndarray:
    """Positions where words start in code points; 0x110000 ends each text and is a word of its own."""
    kind = _tables()[0][points]
    before = np.empty_like(kind)
    before[0], before[1:] = END, kind[:-1]
    after = np.empty_like(kind)
    after[-1], after[:-1] = END, kind[1:]
    blank_before = np.zeros(len(points), bool)
    blank_before[1:] = points[:-1] == 32
    space = kind == SPACE
    start = (kind != before) & ~(blank_before & ~space & (kind != END))
    start |= space & (after != SPACE) & (after != END)  # the last white space before a word stands alone or leads it
    for i in np.flatnonzero((points == 39) & start):
        tail = "".join(chr(c) if c < 0x110000 else "\0" for c in points[i:i + 3])
        for c in CONTRACTIONS:
            if tail.startswith(c):
                start[i + 1:i + len(c)] = False
                start[i + len(c)] = True
                break
    return np.flatnonzero(start)


def _cut(text: str) -> Iterator[str]:
    """The text in parts of about GROUP_CHARS characters, cut only between words."""
    at = 0
    while len(text) - at > GROUP_CHARS:
        m = SAFE_CUT.search(text, at + GROUP_CHARS)
        if not m:
            break
        yield text[at:m.start()]
        at = m.start()
    yield text[at:]


def word_groups(texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray, list[tuple[int, int, int]]]]:
    """Groups of whole texts, or parts of long ones.

    Yields the group's distinct words, the word number at each place, and for each text
    or part ``(text number, first place, end place)``.  A null text is an empty one.
    """
    group: list[tuple[int, str]] = []
    size = 0
    for i, text in enumerate(texts):
        for part in _cut(text or ""):
            if group and size + len(part) > GROUP_CHARS:
                yield _words(group)
                group, size = [], 0
            group.append((i, part))
            size += len(part) + 1
    if group:
        yield _words(group)


def _words(group: list[tuple[int, str]]) -> tuple[list[str], np.ndarray, list[tuple[int, int, int]]]:
    lengths = np.array([len(t) for _, t in group])
    ends = np.cumsum(lengths + 1) - 1
    joined = "\0".join(t for _, t in group) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[ends] = 0x110000
    starts = word_starts(points)
    size = max(1 << GROUP_CHARS.bit_length(), 1 << int(len(points)).bit_length())  # nearly always the same, so held once
    up, down = powers(size)
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(_tables()[1][points] * up[:len(points)], out=total[1:])
    stops = np.append(starts[1:], len(points))
    hashes = (total[stops] - total[starts]) * down[starts]
    real = points[starts] != 0x110000
    places = np.concatenate([[0], np.cumsum(real)])
    # The end mark of each text is a word start; the words before it belong to the text.
    marks = np.searchsorted(starts, ends)
    last = places[marks]
    first = np.concatenate([[0], last[:-1]])
    starts, stops = starts[real], stops[real]
    numbers, distinct = pd.factorize(hashes[real])
    seen = np.full(len(distinct), -1, np.int64)
    seen[numbers[::-1]] = np.arange(len(numbers))[::-1]
    words = [joined[a:b] for a, b in zip(starts[seen].tolist(), stops[seen].tolist(), strict=True)]
    return words, numbers, list(zip((i for i, _ in group), first.tolist(), last.tolist(), strict=True))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i] : starts[i] + lengths[i]]`` for all i, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class WordTable:
    """Ids of words already encoded, in flat arrays; beyond ``limit`` words, only those often looked up stay."""

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.times = np.zeros(1 << 14, np.int64)

    def _forget(self) -> None:
        """Keep the words looked up most often, at most half of ``limit`` and none seen only once."""
        times = self.times[:len(self.rows)]
        often = np.argsort(-times, kind="stable")[:self.limit // 2]
        stay = np.zeros(len(times), bool)
        stay[often[times[often] > 1]] = True
        self.rows = {w: i for i, w in enumerate(compress(self.rows, stay.tolist()))}
        n, lengths = len(self.rows), self.lengths[:len(stay)][stay]
        ids = gather(self.ids, self.starts[:len(stay)][stay], lengths)
        self.used = len(ids)
        self.ids[:self.used] = ids
        self.starts[:n], self.lengths[:n], self.times[:n] = np.cumsum(lengths) - lengths, lengths, times[stay] // 2

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each distinct word's ids in ``ids``; new words are encoded together."""
        if len(self.rows) > self.limit:
            self._forget()
        rows = self.rows
        new = [w for w in words if w not in rows]
        if new:
            ids, lengths = self.encode(new)
            n = len(rows)
            rows.update(zip(new, range(n, n + len(new)), strict=True))
            self.ids = _room(self.ids, self.used, len(ids))
            self.starts, self.lengths, self.times = (_room(a, n, len(new)) for a in (self.starts, self.lengths, self.times))
            self.times[n:n + len(new)] = 0
            self.ids[self.used:self.used + len(ids)] = ids
            self.lengths[n:n + len(new)] = lengths
            self.starts[n:n + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.used += len(ids)
        at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
        self.times[at] += 1
        return self.starts[at], self.lengths[at]


def _room(a: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(a):
        return a
    out = np.zeros(max(2 * len(a), used + more), a.dtype)
    out[:used] = a[:used]
    return out


def encode_texts(texts: list[str | None], table: WordTable) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    out: list[list[bytes]] = [[] for _ in texts]
    for words, numbers, parts in word_groups(texts):
        starts, lengths = table.look_up(words)
        ids = gather(table.ids, starts[numbers], lengths[numbers]).astype("<u4")
        ends = np.concatenate([[0], np.cumsum(lengths[numbers])])
        for i, first, last in parts:
            out[i].append(ids[ends[first]:ends[last]].tobytes())
    return [b"".join(x) for x in out]
