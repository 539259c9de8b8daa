"""Ranked lexical search with the Best Position Algorithm.

The documents are cut into shards.  In each, every query term has a list of the documents
that hold it, highest impact first.  A query reads its lists from the top; each new document
is looked up in all other lists at once, which gives its full score and marks its positions
there.  The best position of a list is the end of the run of marked positions from its top:
no document beyond all best positions can score more than the entries after them add up to.
Once that sum is strictly below the k-th score found, ties included, the shard is done.

Impacts need the number of documents, their total length and each term's document count,
which one pass over the texts gives together with the postings of the query terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.words import gather
from newsflow.session import store

#: Letters, digits and all bytes of other scripts belong to terms; A-Z count as a-z.
_TERM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries are searched in blocks of about this many characters, which bounds what is broadcast.
QUERY_CHARS = 4_000_000
SHARD_POSTINGS = 4_000_000
FIRST_DEPTH = 64
#: The best documents of all shards are first ranked in this many parts per query.
PARTS = 64


def terms(raw: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (raw or b"").translate(_TERM).split()


class ImpactLists:
    """One shard: postings by document, and by term with the highest impact first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int):
        order = np.lexsort((-impact, term))
        self.ids, self.lengths, self.term = ids, lengths, term
        self.starts = np.cumsum(lengths) - lengths
        self.by_doc = impact
        self.doc = np.repeat(np.arange(len(ids)), lengths)[order]
        self.impact = impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.edges = np.searchsorted(term[order], np.arange(size + 1))
        self.size = size

    def search(self, query: np.ndarray, k: int, scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best of this shard and of ``(scores, docs)`` found before; equal scores by document id."""
        asked = np.zeros(self.size, bool)
        asked[query] = True
        at, end = self.edges[query], self.edges[query + 1]
        at, end = at[at < end], end[at < end]
        known = np.zeros(len(self.ids), bool)
        marked = np.zeros(len(self.doc), bool)
        depth = FIRST_DEPTH
        while len(at) and not (len(scores) == k and self.impact[at].sum() < scores[-1]):
            stop = np.minimum(at + depth, end)
            read = gather(self.doc, at, stop - at)
            new = np.unique(read[~known[read]])
            known[new] = True
            lengths = self.lengths[new]
            held = gather(np.arange(len(self.term)), self.starts[new], lengths)
            owner = np.repeat(np.arange(len(new)), lengths)
            hit = asked[self.term[held]]
            held, owner = held[hit], owner[hit]
            marked[self.place[held]] = True
            found = np.zeros(len(new), np.int64)
            np.add.at(found, owner, self.by_doc[held])
            scores, docs = best(np.append(scores, found[found > 0]), np.append(docs, self.ids[new[found > 0]]), k)
            for i in range(len(at)):  # move to the first position that is not marked
                ahead = marked[stop[i]:end[i]]
                gap = int(ahead.argmin()) if len(ahead) else 0
                at[i] = end[i] if not len(ahead) or ahead[gap] else stop[i] + gap
            at, end = at[at < end], end[at < end]
            depth *= 2
        return scores, docs


def best(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return scores[order], docs[order]


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: how often each document with terms has the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, held = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                count = Counter(map(number, words))
                count.pop(None, None)
                lengths.append(len(words))
                held.append(count)
            kinds = pa.list_(pa.int32())
            arrays = [batch.column(0), pa.array(lengths, pa.int64()), pa.array([list(c) for c in held], kinds), pa.array([list(c.values()) for c in held], kinds)]
            rows = pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "terms", "counts"])
            yield rows.filter(pa.array(np.array(lengths, np.int64) > 0))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score per unit of weight, by its count and the document's length."""
    longer = 50 + 50 * lengths * n_docs // n_terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * longer)


def _search_block(docs: DataFrame, block: list[tuple[object, set[bytes]]], kind: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(t for _, t in block))))}
    postings = store(_postings(docs, numbers), "postings")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the query terms
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    ids = [i for i, _ in block]
    queries = [np.array(sorted(numbers[t] for t in found), np.int64) for _, found in block]
    shared = spark.sparkContext.broadcast((ids, queries, weights))

    def shard(batches: list[pa.RecordBatch], weights: np.ndarray) -> ImpactLists:
        docs = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in batches])
        n = np.concatenate([b.column(1).to_numpy(zero_copy_only=False) for b in batches])
        lengths = np.concatenate([b.column(2).value_lengths().to_numpy(zero_copy_only=False) for b in batches]).astype(np.int64)
        term = np.concatenate([b.column(2).flatten().to_numpy(zero_copy_only=False) for b in batches]).astype(np.int64)
        counts = np.concatenate([b.column(3).flatten().to_numpy(zero_copy_only=False) for b in batches]).astype(np.int64)
        return ImpactLists(docs, lengths, term, weights[term] * impacts(counts, np.repeat(n, lengths), n_docs, n_terms), len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, weights = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        held, size = [], 0

        def searched() -> list[tuple[np.ndarray, np.ndarray]]:
            lists = shard(held, weights)
            return [lists.search(q, k, *f) for q, f in zip(queries, found, strict=True)]

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size > SHARD_POSTINGS:
                found = searched()
                held, size = [], 0
        if held:
            found = searched()
        rows = [i for i, (scores, _) in zip(ids, found, strict=True) for _ in scores]
        docs, scores = (np.concatenate([f[j] for f in found] or [np.zeros(0, np.int64)]) for j in (1, 0))
        yield pa.RecordBatch.from_arrays([pa.array(rows, item_type), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    item_type = pa.string() if kind == "string" else pa.int64()
    return postings.mapInArrow(run, f"item_id {kind}, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k best of ``docs (doc_id, text)`` for each of ``items (item_id, text)``.

    A score sums, over the item's distinct terms, a weight that falls with the term's
    document count times an impact that grows with its count in the document and falls with
    the document's length.  Only scores above 0 are returned, equal ones by ascending
    doc_id.  Rows that share an item_id are one item with the terms of all.  A null or empty
    text has no terms: such a document is not counted, and such an item finds nothing.
    Repeated documents are ranked each by itself.
    """
    kind = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "bigint"
    asked = items.where("text is not null").select(F.col("item_id").cast(kind), F.col("text").cast("binary")).distinct().orderBy("item_id")
    blocks: list[dict] = []
    size = QUERY_CHARS
    for item, text in asked.toLocalIterator():
        if size >= QUERY_CHARS and not (blocks and item in blocks[-1]):
            blocks.append({})
            size = 0
        blocks[-1].setdefault(item, set()).update(terms(bytes(text)))
        size += len(text)
    if not blocks:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    found = reduce(DataFrame.unionByName, (_search_block(docs, list(b.items()), kind, k) for b in blocks))
    order = [F.desc("score"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
