"""Each stage of the corpus pipeline on a small table.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def rows() -> list[tuple]:
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "table", "light") for b in ("s", "ed", "ing", "er", "y", "ly")]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    long = prose(200)
    out = [(i, prose(80)) for i in range(20)] + [(20, long), (21, long), (22, long.replace("stones", "stoner", 1)), (23, None), (24, ""), (25, "too short")]
    return [(i, t, "en", "web", len(t or ""), "kept", "kept") for i, t in out]


def test_stages_keep_good_texts_once(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, _text string, row_0 string"
    docs = spark.createDataFrame(rows(), schema)
    good = corpus_pipeline.good_documents(spark, docs, "")
    assert good.columns == docs.columns and good.where("_text != 'kept' or row_0 != 'kept'").count() == 0
    assert sorted(r.doc_id for r in good.collect()) == list(range(23))
    different = corpus_pipeline.different_documents(spark, good, "")
    assert different.columns == docs.columns and sorted(r.doc_id for r in different.collect()) == list(range(21))
    packed = corpus_pipeline.sequences(spark, corpus_pipeline.anonymous_documents(spark, different, ""), "").collect()
    assert {r.doc_id for r in packed} == set(range(21))
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.different_documents, corpus_pipeline.anonymous_documents, corpus_pipeline.sequences):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    kept = packed.select("doc_id").distinct().count()
    assert documents / 2 < kept < documents
