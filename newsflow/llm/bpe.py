"""Byte-level byte-pair encoding and decoding by replaying the merges over a word corpus.

The distinct words of a batch form one corpus.  An inverted index from merge rank to the
places of its token pair lets every merge be applied in rank order to all words at once;
a merge touches only its two tokens and their neighbours, whose new pairs enter the
index.  Texts are then put together from the ids of their words.

Ids are stored as binary: little-endian unsigned 32-bit integers, so that
``octet_length(ids) / 4`` is the number of tokens.  A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.words import WordTable, encode_texts, gather


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by rank from a file of ``base64 rank`` lines; a vocabulary is small by nature."""
    rows = spark.read.text(path).where("value != ''").select(F.split("value", " ").alias("v")).collect()
    tokens = {int(r.v[1]): base64.b64decode(r.v[0]) for r in rows}
    return [tokens[i] for i in range(len(tokens))]


class MergeReplay:
    """Encodes distinct words with the merges that a ranked vocabulary implies."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        self.size = len(tokens)
        #: Merged rank by ``left * size + right``, for every way to split a token in two tokens.
        self.pairs = {
            left * self.size + right: rank
            for rank, t in enumerate(tokens)
            for cut in range(1, len(t))
            if (left := self.ranks.get(t[:cut])) is not None and (right := self.ranks.get(t[cut:])) is not None
        }
        self.keys = np.array(sorted(self.pairs))
        self.merged = np.array([self.pairs[k] for k in self.keys.tolist()])

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        single, ranks = self.single, self.ranks
        symbols: list[int] = [-1]
        marks = []
        for w in words:
            raw = w.encode("utf-8", "surrogatepass")
            whole = ranks.get(raw)  # a word that is a token is never split
            marks.append(len(symbols))
            symbols.extend([whole] if whole is not None else [single[b] for b in raw])
            symbols.append(-1)
        self._merge(symbols)
        ids = np.array(symbols, np.int64)
        alive = np.concatenate([[0], np.cumsum(ids >= 0)])
        edges = np.array([*marks, len(symbols)])
        return ids[ids >= 0].astype(np.uint32), np.diff(alive[edges])

    def _merge(self, symbols: list[int]) -> None:
        """Apply all merges in place; the second token of a merged pair becomes -2, words end in -1."""
        find, size = self.pairs.get, self.size
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        index = self._index(np.array(symbols, np.int64))
        heap = sorted(index)
        while heap:
            rank = heapq.heappop(heap)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort()
            for k, i in enumerate(places):
                j = after[i]
                a, b = symbols[i], symbols[j]
                if a < 0 or b < 0 or find(a * size + b) != rank:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = rank, -2
                after[i] = n = after[j]
                before[n] = i
                lowest = size
                p = before[i]
                if symbols[p] >= 0 and (new := find(symbols[p] * size + rank)) is not None:
                    lowest = new
                    if new in index:
                        index[new].append(p)
                    else:
                        index[new] = [p]
                        heapq.heappush(heap, new)
                if symbols[n] >= 0 and (new := find(rank * size + symbols[n])) is not None:
                    lowest = min(lowest, new)
                    if new in index:
                        index[new].append(i)
                    else:
                        index[new] = [i]
                        heapq.heappush(heap, new)
                if lowest <= rank and k + 1 < len(places):  # the new pair goes before the places left
                    index.setdefault(rank, []).extend(places[k + 1:])
                    heapq.heappush(heap, rank)
                    break

    def _index(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """Places of the first tokens of all mergeable pairs, by the rank of their merge."""
        left, right = symbols[:-1], symbols[1:]
        pairs = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        places = np.flatnonzero(self.keys[at] == pairs)
        ranks = self.merged[at[places]]
        order = np.argsort(ranks, kind="stable")
        found, first = np.unique(ranks[order], return_index=True)
        return dict(zip(found.tolist(), (x.tolist() for x in np.split(places[order], first[1:])), strict=True)) if len(found) else {}


#: Words remembered by a task.
REMEMBERED = 200_000


@functools.lru_cache(maxsize=2)
def _table(tokens: tuple[bytes, ...]) -> WordTable:
    return WordTable(MergeReplay(list(tokens)), REMEMBERED)


def _encoded(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...], key: str) -> Iterator[pa.RecordBatch]:
    table = _table(tokens)
    for batch in batches:
        ids = encode_texts(batch.column(1).to_pylist(), table)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [key, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...], key: str) -> Iterator[pa.RecordBatch]:
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    lengths = np.array([len(t) for t in tokens])
    starts = np.cumsum(lengths) - lengths
    for batch in batches:
        out = []
        for raw in batch.column(1):
            ids = np.frombuffer(raw.as_buffer() or b"", "<u4")
            out.append(gather(flat, starts[ids], lengths[ids]).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [key, "ids", "bytes"])


def encode(df: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids binary)`` for every row of ``df``; other columns are not read."""
    vocabulary = df.sparkSession.sparkContext.broadcast(tuple(tokens))
    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(lambda b: _encoded(b, vocabulary.value, key), f"`{key}` {kind}, ids binary")


def decode(df: DataFrame, tokens: list[bytes], key: str = "doc_id") -> DataFrame:
    """``(key, ids, bytes binary)``: the bytes that the ids of each row stand for."""
    vocabulary = df.sparkSession.sparkContext.broadcast(tuple(tokens))
    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "ids").mapInArrow(lambda b: _decoded(b, vocabulary.value, key), f"`{key}` {kind}, ids binary, bytes binary")


def round_trip(df: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, bytes)``: every text encoded and decoded again, in one Python worker per task."""
    vocabulary = df.sparkSession.sparkContext.broadcast(tuple(tokens))
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, vocabulary.value, key), vocabulary.value, key)

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary, bytes binary")
