"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from newsflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(d, Counter(words(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    out = set()
    for item, terms in asked.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]
            )
            scored += [(-score, doc)] if score > 0 else []
        out |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("shard", [50, 4_000_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(search, "SHARD_POSTINGS", shard)
    rng = random.Random(5)
    vocabulary = ["the", "THE", "of", "Éa", "éa", "中文", "x1", "a_b", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(vocabulary[int(rng.random() ** 2 * len(vocabulary))] for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(400)] + [(400, None), (401, "the"), (402, "the"), (403, "of " * 5000)]
    items = [(i, text(rng.randrange(12))) for i in range(12)] + [(12, None), (13, "unknown"), (0, "x1"), (1, "")]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(docs, items, 7)


def test_lists_are_left_before_their_end():
    """One document has all rare terms; the long list of a common one need not be read to its end."""
    n = 10_000
    lengths = np.ones(n, np.int64)
    lengths[7] = 3
    term = np.zeros(n + 2, np.int64)
    term[8:10] = 1, 2
    impact = np.where(term > 0, 1000, 1)
    lists = search.ImpactLists(np.arange(n), lengths, term, impact, 3)
    read = []
    lists.doc = type("Read", (np.ndarray,), {"__getitem__": lambda self, i: (read.append(np.size(i)), np.asarray(self)[i])[1]})((n + 2,), np.int64, lists.doc.copy())
    scores, docs = lists.search(np.arange(3), 1, np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert docs.tolist() == [7] and scores.tolist() == [2001]
    assert sum(read) < n / 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert search.search(docs.selectExpr("*", "1 as score", "2 as n"), items).count() == 1
