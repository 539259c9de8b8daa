"""Split, hashing buckets, IDF weights and label indexing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from newsflow.plans import features as feat


def test_hash_buckets_of_known_tokens(spark):
    words = ["", "a", "news", "spark", "football", "été"]
    want = [372, 2467, 1433, 2286, 104, 2461]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "line_no int, filtered array<string>")
    hashed = feat.feature_stages()[2].transform(df)
    got = {r.line_no: r.bucket for r in feat.bucket_rows(hashed, "rawFeatures", "count", ["line_no"]).collect()}
    assert [got[i] for i in range(len(words))] == want


def test_three_document_tf_idf(spark):
    df = spark.createDataFrame(
        [(1, 5, "The news news", "train"), (2, 5, "news football", "train"), (3, 6, "Spark news", "train")],
        "line_no long, code int, text string, split string",
    )
    bundle = feat.fit_features(df)
    rows = feat.bucket_rows(bundle.transform(df), "features", "weight", ["line_no"]).collect()
    got = {(r.line_no, r.bucket): round(r.weight, 4) for r in rows}
    assert got == {(1, 1433): 0.0, (2, 104): round(math.log(2), 4), (2, 1433): 0.0,
                   (3, 1433): 0.0, (3, 2286): round(math.log(2), 4)}


def test_labels_rank_by_frequency_then_code_text(spark):
    df = spark.createDataFrame([(i, c, f"t{i}") for i, c in enumerate([2, 10, 7, 7])],
                               "line_no long, code int, text string")
    bundle = feat.fit_features(df)
    assert bundle.labels == ["7", "10", "2"]
    scored = bundle.transform(spark.createDataFrame([(9, 99, "x"), (8, 10, "y")], "line_no long, code int, text string"))
    got = {r.line_no: r.label for r in scored.collect()}
    assert got == {9: None, 8: 1.0}


def test_split_is_a_function_of_text(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/news_corpus.parquet")
    a = feat.train_test_split(corpus).select("line_no", "split")
    b = feat.train_test_split(corpus.repartition(7, "line_no")).select("line_no", F.col("split").alias("s2"))
    assert a.join(b, "line_no").where("split != s2").count() == 0
    per_text = feat.train_test_split(corpus).groupBy("text").agg(F.count_distinct("split").alias("n"))
    assert per_text.where("n > 1").count() == 0
    assert a.count() == corpus.where("text is not null").count()


def test_split_bucket_matches_md5_prefix(spark):
    import hashlib

    texts = ["abc", "Café", "", "line\nbreak"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(feat.split_bucket("text")).collect()]
    want = [int(hashlib.md5(f"100:{t}".encode()).hexdigest()[:8], 16) % 100 for t in texts]
    assert got == want


def test_bundle_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 1, "a b c", "train"), (2, 2, "b c d", "train")],
                               "line_no long, code int, text string, split string")
    bundle = feat.fit_features(df)
    path = f"{scratch}/bundle-test"
    bundle.save(path)
    loaded = feat.FeatureBundle.load(spark, path)
    a = feat.bucket_rows(bundle.transform(df), "features", "weight", ["line_no"])
    b = feat.bucket_rows(loaded.transform(df), "features", "weight", ["line_no"])
    assert sorted(a.collect()) == sorted(b.collect())
    assert loaded.settings == bundle.settings


def test_per_row_split_covers_every_row_once(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/news_corpus.parquet")
    rows = feat.train_test_split(corpus, text_col=None)
    assert rows.count() == corpus.where("text is not null").count()
    assert rows.select("line_no").distinct().count() == rows.count()
    assert rows.where("split not in ('train', 'test')").count() == 0


def test_ascii_only_bundle_strips_before_tokenizing(spark, scratch):
    settings = feat.FeatureSettings(ascii_only=True)
    df = spark.createDataFrame([(1, 1, "Café news", "train"), (2, 2, "caf news", "train")],
                               "line_no long, code int, text string, split string")
    bundle = feat.fit_features(df, settings)
    rows = feat.bucket_rows(bundle.transform(df), "rawFeatures", "count", ["line_no"]).collect()
    per_line = {}
    for r in rows:
        per_line.setdefault(r.line_no, set()).add(r.bucket)
    assert per_line[1] == per_line[2]
    path = f"{scratch}/ascii-bundle"
    bundle.save(path)
    loaded = feat.FeatureBundle.load(spark, path)
    assert loaded.settings.ascii_only
    again = feat.bucket_rows(loaded.transform(df), "rawFeatures", "count", ["line_no"]).collect()
    assert sorted(again) == sorted(rows)


def test_vector_entries_of_dense_and_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.dense([0.2, 0.0, 0.8])), (2, Vectors.sparse(5, [1, 4], [3.0, 0.0]))],
                               ["line_no", "v"])
    got = sorted(tuple(r) for r in feat.bucket_rows(df, "v", "value", ["line_no"]).collect())
    assert got == [(1, 0, 0.2), (1, 1, 0.0), (1, 2, 0.8), (2, 1, 3.0), (2, 4, 0.0)]
