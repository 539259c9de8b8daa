"""Remove passages that occur more than once, byte for byte, anywhere in the corpus.

A string of ``length`` bytes is repeated if two suffixes of the texts share a prefix that
long.  A Burrows-Wheeler transform tells which do: starting from the intervals of short
strings, every interval is extended backwards by each byte before it, breadth first.  The
extensions of strings of n bytes end where neighbouring suffixes share exactly n bytes, so
common prefixes appear by increasing value.  At ``length`` the expansion stops; neighbours
not told apart by then are repeated.

One transform of a whole corpus would be no work for many machines.  So each string goes to
the smallest hash among its parts of GRAM bytes, its anchor; equal strings have equal
anchors.  Strings in a row with one anchor form a stretch.  Anchors seen once are done,
equal stretches are counted, and the different stretches of the other anchors are
transformed together, many anchors at a time.  Where an anchor has too many different
stretches for one task, as at the edges of a passage that millions of documents quote, their
strings are counted by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.similarity import mix
from newsflow.llm.words import gather, powers
from newsflow.session import store

U = np.uint64
GRAM = 50
#: A stretch has at most so many strings; only texts that repeat themselves have longer ones.
STRETCH = 256
#: An anchor with more different stretches is not transformed.
LARGE = 8192
#: Stretches are transformed together in pools of about so many bytes.
POOL_BYTES = 250_000
#: Symbols packed in one integer for the first sort.
PACKED = 7

_FIRST = mix((np.arange(256, dtype=U) + U(1)) * U(0x9E3779B97F4A7C15))
_SECOND = mix((np.arange(256, dtype=U) + U(1000)) * U(0xBF58476D1CE4E5B9))
KEY = ["doc", "digest"]


def _sums(raw: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(raw) + 1, U)
    np.cumsum(values[raw] * powers(1 << max(10, len(raw).bit_length()))[0][:len(raw)], out=total[1:])
    return total


def _hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``start`` to ``end``, from running sums."""
    down = powers(1 << max(10, (len(total) - 1).bit_length()))[1]
    return mix((total[end] - total[start]) * down[start])


def stretches(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start and number of strings of each stretch of a text, and whether its anchor recurs in it."""
    n = len(raw) - length + 1
    if n < 1:
        return np.zeros(0, U), np.zeros(0, U), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    at = np.arange(len(raw) - GRAM + 1)
    grams = _hashes(_sums(raw, _FIRST), at, at + GRAM)
    wide = length - GRAM + 1
    blocks = np.full(-(-len(grams) // wide) * wide, ~U(0))
    blocks[:len(grams)] = grams
    blocks = blocks.reshape(-1, wide)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(since[:n], upto[wide - 1:wide - 1 + n])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    many = np.diff(np.append(first, n))
    if many.max() > STRETCH:
        parts = -(-many // STRETCH)
        inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + inside * STRETCH
        many = np.diff(np.append(first, n))
    # A stretch that holds one string twice has its anchor at the start of one string and, elsewhere, at the end of another.
    window = np.arange(n)
    leading = np.minimum.reduceat(np.where(grams[:n] == least, window, len(grams)), first)
    ending = np.maximum.reduceat(np.where(grams[wide - 1:] == least, window + wide - 1, -1), first)
    recurs = (leading < len(grams)) & (ending >= 0) & (leading != ending)
    return least[first], _hashes(_sums(raw, _SECOND), first, first + many + length - 1), first, many, recurs


def repeated(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that occur again in any of the texts."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(len(raw) + len(texts), np.int64)  # 0 ends each text
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = raw.astype(np.int64) + 1
    n = len(symbols)

    # Sort the suffixes by as many symbols as the expansion can ask for.
    padded = np.append(symbols, np.zeros(PACKED, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(PACKED):
        key = (key << 9) | padded[i:i + n]
    known = None
    depth = PACKED
    while True:
        order = np.argsort(key)
        ordered = key[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        if known is None:
            known = np.append(new, True)  # neighbours that differ in their first symbols
        if depth >= length or new.all():
            break
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key = rank * (n + 1)
        key[:n - depth] += rank[depth:]
        depth *= 2

    before = symbols[order - 1].astype(np.uint16)
    back = np.empty(n, np.int64)  # where each suffix, extended by the symbol before it, stands
    by_symbol = np.argsort(before, kind="stable")
    back[by_symbol] = np.arange(n)
    leads = before[by_symbol]
    start = np.flatnonzero(known[:-1])
    end = np.append(start[1:], n)
    for _ in range(PACKED, length):
        if not len(start):
            break
        owner = np.repeat(np.arange(len(start)), end - start)
        at = gather(back, start, end - start)
        sort = np.argsort(at)
        at, owner = at[sort], owner[sort]
        new = np.append(True, (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1]) | (leads[at[1:]] != leads[at[:-1]]))
        start = at[new]
        end = at[np.append(new[1:], True)] + 1
        fresh = ~known[end]
        start, end = start[fresh], end[fresh]
        known[end] = True
    again = np.zeros(n, bool)
    again[order] = ~(known[:-1] & known[1:])
    return [np.flatnonzero(again[e - s:max(e - s, e - length + 1)]) for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)]


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the bytes that strings at the given sorted starts cover, touching ones joined."""
    if not len(starts):
        return starts, starts
    apart = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + length


def _all_stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(np.frombuffer(t.as_buffer() or b"", np.uint8), length) for t in batch.column(2)]
            times = np.array([len(f[0]) for f in found], np.int64)
            rows = np.repeat(np.arange(len(found)), times)
            anchor, body, at, many, recurs = (np.concatenate([f[i] for f in found] or [np.zeros(0)]) for i in range(5))
            columns = [*(pa.array(x.astype(U).view(np.int64)) for x in (anchor, body)), *(pa.array(x.astype(np.int32)) for x in (at, many)), pa.array(recurs.astype(bool))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), *columns], [*KEY, "anchor", "body", "at", "many", "recurs"])

    return docs.mapInArrow(run, "doc bigint, digest bigint, anchor bigint, body bigint, at int, many int, recurs boolean")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` stretches with their bytes."""
    parts = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "times", "large", "at", "many")).alias("parts"))
    whole = docs.join(parts, KEY).dropDuplicates(KEY).select(*KEY, "raw", F.explode("parts").alias("p")).select(*KEY, "p.*", "raw")
    return whole.withColumn("raw", F.substring("raw", F.col("at") + 1, F.col("many") + length - 1))


def _transformed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans repeated in stretches that occur once, from stretches sorted by anchor."""
    pool: list[tuple] = []
    size = 0

    def spans() -> pa.RecordBatch:
        out = []
        for (doc, digest, _, times, at, _), found in zip(pool, repeated([r[-1] for r in pool], length), strict=True):
            if times == 1:
                out += [(doc, digest, at + a, at + b) for a, b in zip(*(x.tolist() for x in _runs(found, length)), strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*KEY, "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > POOL_BYTES and row[2] != pool[-1][2]:
                yield spans()
                pool, size = [], 0
            pool.append(row)
            size += len(row[-1])
    if pool:
        yield spans()


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """128-bit digests of all strings of each stretch."""
    for batch in batches:
        for doc, digest, _, times, at, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            flat = np.frombuffer(raw, np.uint8)
            i = np.arange(len(flat) - length + 1)
            pair = [pa.array(_hashes(_sums(flat, v), i, i + length).view(np.int64)) for v in (_FIRST, _SECOND)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.full(len(i), x, np.int64)) for x in (doc, digest, times)), *pair, pa.array(i + at)], [*KEY, "times", "first", "second", "start"]
            )


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, digest, start, end)``: bytes of ``docs (doc, digest, raw)`` covered by repeated strings; spans may overlap."""
    found = store(_all_stretches(docs, length), "stretches")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("recurs")).where("n > 1 or recurs").select("anchor")
    found = store(found.join(shared, "anchor", "left_semi"), "shared")
    one = F.min(F.struct(*KEY, "at", "many")).alias("one")
    bodies = store(found.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("times"), F.max("recurs").alias("recurs"), one), "bodies")
    copies = found.join(bodies.where("times > 1").select("anchor", "body"), ["anchor", "body"], "left_semi")
    copied = copies.select(*KEY, F.col("at").cast("bigint").alias("start"), (F.col("at") + F.col("many") + length - 1).cast("bigint").alias("end"))

    # Stretches seen once can still share strings with others of their anchor, or repeat their own.
    mixed = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("bodies"), F.min("times").alias("least"), F.max("recurs").alias("again"))
    mixed = mixed.where("(bodies > 1 or again) and least = 1")
    wanted = bodies.join(mixed, "anchor").select("anchor", "times", (F.col("bodies") > LARGE).alias("large"), "one.*")
    texts = store(_cut(docs, wanted, length), "texts").select(*KEY, "anchor", "times", "at", "raw", "large")
    small = texts.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    kinds = "doc bigint, digest bigint, start bigint, end bigint"
    alike = small.mapInArrow(lambda b: _transformed(b, length), kinds)
    strings = texts.where("large").drop("large").mapInArrow(
        lambda b: _strings(b, length), "doc bigint, digest bigint, times bigint, first bigint, second bigint, start bigint"
    )
    often = strings.groupBy("first", "second").agg(F.sum("times").alias("n")).where("n > 1").select("first", "second")
    counted = strings.where("times = 1").join(often, ["first", "second"], "left_semi").select(*KEY, "start", (F.col("start") + length).alias("end"))
    return copied.unionByName(alike).unionByName(counted)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for raw, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            joined: list[list[int]] = []
            for a, b in sorted(zip(starts or [], ends or [], strict=True)):
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(b, joined[-1][1])
                else:
                    joined.append([a, b])
            edges = [0, *(x for s in joined for x in s), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if joined else raw)
            spans.append([{"start": a, "end": b} for a, b in joined])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs (doc_id, text)``.

    Each byte covered by a string of ``length`` bytes that also starts anywhere else, in the
    same text or another one, is removed; all copies are, the first included.  Strings are
    judged on the input, so what becomes adjacent is not looked at again.  ``spans`` are the
    longest removed runs, ``kept`` the other bytes, which can end within a character.  A
    null text is an empty one; shorter texts stay whole.  Repeated rows are copies of one
    another.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select(F.col("doc_id").cast("bigint"), raw.alias("raw")).select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.xxhash64("doc_id", "raw").alias("digest"), "raw")
    spans = repeated_spans(docs.drop("doc_id"), length)
    of_doc = spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("s")).select(*KEY, F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))
    rows = docs.join(of_doc, KEY, "left").select("doc_id", "raw", "starts", "ends")
    return rows.mapInArrow(_removed, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
