"""Removal of repeated passages against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from newsflow.llm import passages


def expected(docs: list[tuple], length: int) -> list[tuple]:
    raws = [(d, (t or "").encode()) for d, t in docs]
    count = Counter(r[i:i + length] for _, r in raws for i in range(len(r) - length + 1))
    out = []
    for doc, raw in raws:
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if count[raw[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(raw), runs, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return sorted(out)


def texts() -> list[str | None]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé中", k=rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(5)]
    out = [None, "", "short", "=" * 900, "ab" * 200, "abc" * 300, "z" * 101, "uvw" * 35, prose(9) + "q" * 130 + prose(9), prose(60) + "\0" + prose(60)]
    for _ in range(60):
        out.append(" ".join(rng.choice([prose(rng.randrange(20)), rng.choice(shared), rng.choice(shared)[rng.randrange(60):]]) for _ in range(4)))
    whole = prose(80)
    near = [whole[:k] + "X" + whole[k + 1:] for k in range(10, 400, 7)]
    return out + near + [whole, whole, near[0]]


@pytest.mark.parametrize(("large", "pool"), [(8192, 2_000_000), (8192, 3000), (3, 3000)])
def test_removal_equals_a_plain_count(spark, monkeypatch, large, pool):
    monkeypatch.setattr(passages, "LARGE", large)
    monkeypatch.setattr(passages, "POOL_BYTES", pool)
    docs = list(enumerate(texts()))
    docs.append(docs[-1])  # a repeated row
    rows = passages.remove_repeated(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 100).collect()
    found = sorted((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in rows)
    assert found == expected(docs, 100)


def test_expansion_finds_all_repeated_strings():
    rng = random.Random(2)
    for length in (8, 9, 14, 30, 200):
        parts = [bytes(rng.choices(b"ab\0", k=rng.randrange(3 * length))) for _ in range(6)]
        pool = [b"".join(rng.choices(parts, k=3)) for _ in range(8)] + [b"", b"a"]
        count = Counter(t[i:i + length] for t in pool for i in range(len(t) - length + 1))
        want = [[i for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1] for t in pool]
        assert [x.tolist() for x in passages.repeated(pool, length)] == want


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x" * 400, 5, "y")], "doc_id long, text string, doc int, raw string")
    assert passages.remove_repeated(docs.limit(0)).count() == 0
    assert [bytes(r.kept) for r in passages.remove_repeated(docs).collect()] == [b""]
