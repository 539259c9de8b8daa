"""Pack tokenized documents into fixed-length training sequences, leaving few gaps.

Documents are encoded, closed with an end token and cut into pieces of at most
``capacity`` tokens.  How pieces fit together depends on their lengths alone, so the
plan is made on the histogram of lengths, which has at most ``capacity`` entries however
large the corpus is.  Going down from the longest length, the gap it leaves is looked up
among the single, pair and triple sums of the lengths still available; a combination
that fills it exactly is used as often as its counts allow.  What has no exact
complement is placed best-fit.  Each piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm.words import WordTable, encode_texts, gather
from newsflow.session import work_dir

#: Ranks within one length are counted in this many parts, so that a frequent length is no single task's work.
RANK_PARTS = 256
#: Words encoded in one call, and words remembered by a task.
TOGETHER, REMEMBERED = 4096, 200_000
#: Documents whose tokens a task holds at the same time.
SLICE = 500


@functools.lru_cache(maxsize=2)
def _table(definition: str) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only wait for each other
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    [line_break] = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words are encoded as the lines of one text, white space word by word."""
        blank = np.fromiter(map(str.isspace, words), bool, len(words))
        lines = [w for w in words if not w.isspace()]
        ids, lengths = [], []
        for i in range(0, len(lines), TOGETHER):
            text = "\n".join(lines[i:i + TOGETHER]) + "\n"
            found = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(found == line_break)
            ids.append(found[found != line_break])
            lengths.append(np.diff(ends, prepend=-1) - 1)
        for w in words if blank.any() else ():
            if w.isspace():
                ids.append(np.array(tokenizer.encode(w, add_special_tokens=False).ids, np.uint32))
                lengths.append(np.array([len(ids[-1])]))
        place = np.argsort(np.argsort(blank, kind="stable"))  # of each word in what was encoded
        size = np.concatenate(lengths)
        return gather(np.concatenate(ids), (np.cumsum(size) - size)[place], size[place]), size[place]

    return WordTable(encode, REMEMBERED)


def cut(batches: Iterator[pa.RecordBatch], table: WordTable, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of batches of ``(doc_id, text)``, for at most SLICE documents at a time."""
    end = np.array([end_id], "<u4").tobytes()
    for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
        rows: list[tuple] = []
        for doc, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1).to_pylist(), table), strict=True):
            ids += end
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids binary)``: the documents' tokens in pieces of at most ``capacity``.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer.  Longer documents are
    cut from their end, so only the first piece may be shorter.  A null text is an empty
    one; it still has its end token.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(batches, _table(definition.value), end_id, capacity)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths that share a sequence, number of such sequences)``; uses every piece exactly once."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    out: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = min(left[n] // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        out.append((lengths, times))

    def fits(*lengths: int) -> bool:
        return all(left[n] >= k for n, k in Counter(lengths).items())

    def complement(first: int) -> tuple[int, ...] | None:
        """Available lengths, longest first, that fill the gap beside ``first`` exactly."""
        gap = capacity - first
        if not gap:
            return ()
        if fits(first, gap):
            return (gap,)
        there = sorted((n for n in left if n < gap), reverse=True)
        for a in there:
            if 2 * a >= gap and fits(first, a, gap - a):
                return a, gap - a
        for a in there:
            if 3 * a < gap:
                break
            for b in there:
                c = gap - a - b
                if b <= a and 0 < c <= b and fits(first, a, b, c):
                    return a, b, c
        return None

    while left:
        first = max(left)
        found = complement(first)
        if found is None:  # best fit: the longest piece that the gap takes, again and again
            lengths, gap = [first], capacity - first
            while fitting := [n for n in left if n <= gap and fits(*lengths, n)]:
                lengths.append(max(fitting))
                gap -= lengths[-1]
            found = tuple(lengths[1:])
        use((first, *found))
    return out


def place(items: DataFrame, capacity: int = 1024) -> DataFrame:
    """``items`` with ``(sequence_id, offset)``; needs the columns doc_id, piece and length.

    ``items`` is read twice, so it should be a stored table.
    """
    spark = items.sparkSession
    items = items.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    sizes = items.groupBy("length", "part").count().collect()  # at most capacity x RANK_PARTS rows
    counts: Counter[int] = Counter()
    before = []
    for r in sorted(sizes):
        before.append((r.length, r.part, counts[r.length]))
        counts[r.length] += r["count"]
    slots, sequence, used = [], 0, Counter()
    for lengths, times in plan(counts, capacity):
        offset = 0
        for n in lengths:
            slots.append((n, used[n], used[n] + times, sequence - used[n], offset))
            used[n] += times
            offset += n
        sequence += times
    before_df = spark.createDataFrame(before, "length bigint, part int, before bigint")
    slots_df = spark.createDataFrame(slots, "length bigint, low bigint, high bigint, shift bigint, offset bigint")
    ranked = items.withColumn("n", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    ranked = ranked.join(F.broadcast(before_df), ["length", "part"]).withColumn("rank", F.col("before") + F.col("n") - 1)
    fits = (ranked["length"] == slots_df["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(slots_df), fits).select(
        *(ranked[c] for c in items.columns if c != "part"), (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of ``docs``.

    The token ids themselves are not carried through the placement; ``pieces`` gives them
    again for any part of the corpus, and ``ids_crc32`` tells that they are the same.
    """
    path = f"{work_dir(docs.sparkSession, 'pieces')}/pieces"
    pieces(docs, tokenizer, end_id, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    ).write.parquet(path)
    return place(docs.sparkSession.read.parquet(path), capacity)


def read_tokenizer(spark, path: str) -> str:
    """The JSON definition of a tokenizer, read through Spark as any other input."""
    return "\n".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
