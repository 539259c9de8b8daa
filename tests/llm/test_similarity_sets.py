"""Which documents the near-duplicate search compares in full.  All texts are made up for the test."""

from __future__ import annotations

import random

from newsflow.llm import similarity


def test_full_sets_are_made_only_for_texts_that_can_be_alike(spark, monkeypatch):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = prose(120)  # shared by all, so many signatures are too
    texts = [f"{notice} {prose(60)}" for _ in range(30)]
    texts.append(texts[0] + " end")
    nodes, shared, real = set(), set(), similarity.store

    def store(df, name):
        stored = real(df, name)
        if name in ("sets", "repeated"):
            (nodes if name == "sets" else shared).update(r.node for r in stored.select("node").collect())
        return stored

    monkeypatch.setattr(similarity, "store", store)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similarity.similar_groups(docs).collect()}
    assert groups == {i: i % 30 for i in range(31)}
    assert len(shared) > 10 and len(nodes) == 2
