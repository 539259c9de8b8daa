"""Align the tokens of two tokenizers and score each link by how many documents hold it.

Both tokenizers read the same bytes.  Where a token of each ends at the same byte, a group
ends; every token of one is linked to every token of the other in its group.

An inverted index holds, for each pair of linked ids, a compressed bitmap of the documents
that have it: a list of slots, or a bit string where that is shorter.  Documents are
numbered within blocks, so merging the bitmaps of all blocks puts them side by side, and
their popcounts add up to the pair's document count.  How often a document has a pair is
kept in binary digits, one bitmap per digit.  The postings then carry the pair's count back
to the documents, block by block.

Both tokenizers start a new token at a blank between two words, so each distinct word is
aligned once per task.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.words import gather
from newsflow.session import store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Texts that a plain split at blanks would cut in the wrong places.
UNEVEN = re.compile(r"\s | \s|\A | \Z")
#: A block of documents ends with so many links or documents.
BLOCK_LINKS, BLOCK_DOCS = 6_000_000, 1 << 16
GROUP_CHARS = 1_000_000
#: Words aligned in one go, and words remembered by a task.
JOINED, REMEMBERED = 4096, 400_000
#: Groups with more links than this are reduced to distinct ids first.
SMALL = 256

COLUMNS = (
    "block bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pair bigint, digit int, n_docs bigint, dense boolean, docs binary"
)
_KINDS = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
_NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def byte_values() -> dict[str, int]:
    """Bytes by the characters that stand for them in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level tokenizer of a JSON definition, without its special tokens, and its tokens' bytes."""
    parts = json.loads(definition)
    special = {t["content"] for t in parts.get("added_tokens", ())}
    value = byte_values()
    ranks = {bytes(value[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    order = [parts["model"]["vocab"][a + b] for a, b in merges]
    if order != sorted(order):
        raise ValueError("merges must be in the order of their tokens' ids")
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sorted(ranks, key=ranks.get)


class Bytes:
    """The bytes of each token of a vocabulary, in one flat array."""

    def __init__(self, tokens: list[bytes]):
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[ids], self.lengths[ids])


class Aligner:
    """Aligns texts word by word; ``pairs`` and ``groups`` hold what is known of each distinct word."""

    def __init__(self, definition: str, model: bytes):
        self.first, tokens = _byte_level(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.IdToPiece(i) for i in range(self.second.GetPieceSize())]
        if len(tokens) > 1 << 16 or len(pieces) > 1 << 15 or any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("vocabularies must have at most 65,536 and 32,768 entries, none with a blank inside")
        spelled = [bytes([int(p[1:-1], 16)]) if self.second.IsByte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a, self.b = Bytes(tokens), Bytes(spelled)
        #: Id and the sign after it: more ids of the group, the other side, the next group, the end of the word.
        self.text = [f"{i}{sign}" for sign in ",|;\n" for i in range(1 << 16)]
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures = np.zeros((0, 5), np.int64)  # valid, tokens of a, tokens of b, groups, links
        self.pairs = np.zeros(0, np.int64)  # a id, b id and how often, from the highest bits down
        self.starts = self.lengths = np.zeros(0, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The row of each word; new words are aligned."""
        if len(self.rows) > REMEMBERED:
            self._clear()
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            # Words with white space at an edge could run into their neighbours.
            alone = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
            rest = [w for w in new if w not in alone] if alone else new
            found = [x for w in alone for x in self._align([w])]
            for i in range(0, len(rest), JOINED):
                found += self._align(rest[i:i + JOINED])
            for names, groups, _, _, _ in found:
                self.rows.update(zip(names, range(len(self.rows), len(self.rows) + len(names)), strict=True))
                self.groups += groups
            self.figures = np.vstack([self.figures, *(x[2] for x in found)])
            self.lengths = np.concatenate([self.lengths, *(x[3] for x in found)])
            self.pairs = np.concatenate([self.pairs, *(x[4] for x in found)])
            self.starts = np.cumsum(self.lengths) - self.lengths
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[str]) -> list[tuple]:
        """``(words, groups as text, figures, number of pairs, pairs)``; halves what one of the tokenizers does not give back."""
        text = " " + " ".join(words)
        raw = np.frombuffer(text.encode(), np.uint8)
        a = self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b = np.array(self.second.encode(text[1:]), np.int64)
        if not (np.array_equal(self.a.spell(a), raw) and np.array_equal(self.b.spell(b), raw)):
            if len(words) == 1:
                return [(words, [""], np.zeros((1, 5), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64))]
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:])
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        n_a, n_b = np.bincount(in_a), np.bincount(in_b)
        last = np.cumsum([len(w.encode()) + 1 for w in words])
        word = np.searchsorted(last, ends)
        sums = [np.bincount(word, x, len(words)).astype(np.int64) for x in (n_a, n_b, np.ones(len(ends)), n_a * n_b)]
        pairs, owner = self._pairs(a, b, in_a, n_a, n_b)
        order = np.argsort(word[owner], kind="stable")
        figures = np.column_stack([np.ones(len(words), np.int64), *sums])
        return [(words, self._spelled(a, b, in_a, in_b, word), figures, np.bincount(word[owner], minlength=len(words)), pairs[order])]

    def _pairs(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed pairs and the group of each."""
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        small = n_a * n_b <= SMALL
        times = np.where(small, n_b, 0)[in_a]
        left = np.repeat(a, times)
        right = gather(b, first_b[in_a], times)
        out, owner = [(left << 31) | (right << 16) | 1], [np.repeat(in_a, times)]
        for g in np.flatnonzero(~small):
            ids_a, many_a = np.unique(a[first_a[g]:first_a[g] + n_a[g]], return_counts=True)
            ids_b, many_b = np.unique(b[first_b[g]:first_b[g] + n_b[g]], return_counts=True)
            pair, many = ((ids_a[:, None] << 31) | (ids_b << 16)).ravel(), np.outer(many_a, many_b).ravel()
            full = many // 0xFFFF  # a count above 16 bits takes several entries
            rest = many % 0xFFFF
            out += [np.repeat(pair, full) | 0xFFFF, (pair | rest)[rest > 0]]
            owner.append(np.full(int(full.sum() + (rest > 0).sum()), g))
        return np.concatenate(out), np.concatenate(owner)

    def _spelled(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, word: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each word."""
        size = 1 << 16
        stop_a = np.append(in_a[1:] != in_a[:-1], True)
        stop_b = np.append(in_b[1:] != in_b[:-1], True)
        closes = np.append(word[1:] != word[:-1], True)[in_b]
        signed = np.concatenate([a + size * stop_a, b + size * np.where(stop_b, 2 + closes, 0)])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        return "".join(map(self.text.__getitem__, signed[order].tolist())).split("\n")[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _rows(n: int, **columns) -> pa.RecordBatch:
    """A batch of ``n`` rows in which all columns that are not given are null."""
    arrays = [pa.array(columns[c], k) if c in columns else pa.nulls(n, k) for c, k in zip(_NAMES, _KINDS, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, _NAMES)


class Block:
    """Documents numbered from 0, and the links they have."""

    def __init__(self, number: int):
        self.number, self.docs, self.keys, self.links = number, 0, [], 0
        self.rows: list[tuple] = []

    def add(self, ids: list, texts: list[str], aligner: Aligner) -> None:
        parts = [(CUT.split(t) if UNEVEN.search(t) else t.split(" ")) if t else [] for t in texts]
        rows = aligner.look_up([w for p in parts for w in p])
        edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        total = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(aligner.figures[rows], axis=0)])
        figures = total[edges[1:]] - total[edges[:-1]]
        whole = (figures[:, 0] == np.diff(edges)) & (figures[:, 0] > 0)
        figures[~whole] = 0
        for i, doc in enumerate(ids):
            spelled = ";".join([aligner.groups[r] for r in rows[edges[i]:edges[i + 1]].tolist()]) if whole[i] else None
            digest = hashlib.sha256(spelled.encode()).hexdigest() if spelled is not None else ""
            self.rows.append((self.docs + i, doc, *figures[i, 1:].tolist(), digest))
        lengths = np.where(np.repeat(whole, np.diff(edges)), aligner.lengths[rows], 0)
        slots = np.repeat(np.repeat(np.arange(len(ids)) + self.docs, np.diff(edges)), lengths)
        pairs = gather(aligner.pairs, aligner.starts[rows], lengths)
        self.keys.append((pairs >> 16 << 32) | (slots << 16) | (pairs & 0xFFFF))
        self.docs += len(ids)
        self.links += len(pairs)

    def postings(self) -> Iterator[pa.RecordBatch]:
        """The documents, then a bitmap for each pair and binary digit of its counts."""
        if self.rows:
            columns = dict(zip(_NAMES[1:8], zip(*self.rows, strict=True), strict=True))
            yield _rows(len(self.rows), block=np.full(len(self.rows), self.number), **columns)
        keys = np.concatenate(self.keys) if self.keys else np.zeros(0, np.int64)
        self.keys = []
        if not len(keys):
            return
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] >> 16 != keys[:-1] >> 16))
        many = np.add.reduceat(keys & 0xFFFF, first)
        keys = keys[first] >> 16
        for digit in range(int(many.max()).bit_length()):
            has = (many >> digit) & 1 == 1
            if not has.any():
                continue
            pair, slot = keys[has] >> 16, (keys[has] & 0xFFFF).astype("<u2")
            fresh = many[has] & ((1 << digit) - 1) == 0  # counted in no lower digit
            at = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            sizes = np.diff(np.append(at, len(pair)))
            news = np.add.reduceat(fresh.astype(np.int64), at)
            dense = sizes * 16 > self.docs
            lists = slot[np.repeat(~dense, sizes)].tobytes()
            offsets = np.append(0, np.cumsum(2 * sizes[~dense])).astype(np.int32)
            listed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(lists)])
            maps = []
            for i, n in zip(at[dense].tolist(), sizes[dense].tolist(), strict=True):
                bits = np.zeros(self.docs, np.uint8)
                bits[slot[i:i + n]] = 1
                maps.append(np.packbits(bits).tobytes())
            for kind, docs in ((dense, maps), (~dense, listed)):
                n = int(kind.sum())
                yield _rows(n, block=np.full(n, self.number), pair=pair[at[kind]], digit=np.full(n, digit), n_docs=news[kind], dense=np.full(n, kind is dense), docs=docs)


def _index(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """A row for each document, and the postings of each block of documents."""
    tokenizers = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        number = TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size < GROUP_CHARS and block.docs + len(ids) < BLOCK_DOCS:
                    continue
                block.add(ids, texts, aligner)
                ids, texts, size = [], [], 0
                if block.links > BLOCK_LINKS or block.docs == BLOCK_DOCS:
                    yield from block.postings()
                    block = Block(number := number + 1)
            if ids:
                block.add(ids, texts, aligner)
        yield from block.postings()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, COLUMNS)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their links' counts; a block's postings come before its documents."""
    now, sums = None, np.zeros((0, 2), np.int64)
    for batch in batches:
        columns = {c: batch.column(c) for c in batch.schema.names}
        blocks = columns["block"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]])) if len(blocks) else []
        posting = columns["pair"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in zip(edges, edges[1:], strict=False):
            if blocks[start] != now:
                now, sums = blocks[start], np.zeros((BLOCK_DOCS, 2), np.int64)
            middle = start + int(posting[start:end].sum())
            if middle > start:
                part = slice(start, middle)
                weight = columns["count"].to_numpy(zero_copy_only=False)[part].astype(np.int64)
                best = columns["best"].to_numpy(zero_copy_only=False)[part].astype(np.int64)
                values = np.column_stack([best, weight]) << columns["digit"].to_numpy(zero_copy_only=False)[part].astype(np.int64)[:, None]
                dense = columns["dense"].to_numpy(zero_copy_only=False)[part].astype(bool)
                held = columns["docs"].slice(start, middle - start).to_pylist()
                lists = [x for x, d in zip(held, dense, strict=True) if not d]
                slots = np.frombuffer(b"".join(lists), "<u2")
                sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 2
                for k in range(2):
                    np.add.at(sums[:, k], slots, np.repeat(values[~dense, k], sizes))
                for i in np.flatnonzero(dense):
                    bits = np.unpackbits(np.frombuffer(held[i], np.uint8))
                    sums[:len(bits)] += bits[:, None] * values[i]
            if end > middle:
                rows = batch.slice(middle, end - middle)
                own = sums[rows.column("slot").to_numpy(zero_copy_only=False).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in _NAMES[2:7]), pa.array(own[:, 0]), pa.array(own[:, 1]), rows.column("groups_sha256")],
                    [*_NAMES[2:7], "n_best", "count_sum", "groups_sha256"],
                )


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs``.

    ``definition`` is the JSON definition of a byte-level tokenizer (a), which reads the text
    after a blank; ``model`` a sentencepiece model (b), which adds that blank itself.  A
    link's count is the number of documents that have its pair of ids linked; ``n_best`` are
    the links whose count is the highest of their first id, ties included, and
    ``count_sum`` adds up the counts of all links.  Repeated rows count as documents of
    their own.  A text that is null or empty, or that one of the tokenizers does not give
    back byte by byte, has no tokens: its figures are 0 and its digest is empty.
    """
    index = store(_index(docs, definition, model), "postings")
    postings = index.where("pair is not null")
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("count")).withColumn("a", F.shiftright("pair", 15))
    counts = store(counts, "counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    texts = index.where("pair is null").withColumns({"count": F.lit(None).cast("bigint"), "best": F.lit(None).cast("boolean")})
    rows = postings.join(counts, "pair").unionByName(texts).drop("n_docs")
    dealt = rows.repartition("block").sortWithinPartitions("block", F.col("pair").isNull())
    kinds = ", ".join(f"{c} bigint" for c in [*_NAMES[2:7], "n_best", "count_sum"])
    return dealt.mapInArrow(_scored, f"{kinds}, groups_sha256 string")
