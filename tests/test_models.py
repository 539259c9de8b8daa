"""Classifiers: naive Bayes against the closed-form fixture and a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from newsflow.plans import models as mdl
from newsflow.plans.training import fit_models, scored_rows


def test_nb_fixture(spark):
    train = spark.createDataFrame(
        [(0.0, Vectors.dense([2.0, 0.0])), (0.0, Vectors.dense([1.0, 1.0])), (1.0, Vectors.dense([0.0, 3.0]))],
        ["label", "features"],
    )
    nb = mdl.nb_train(train)
    assert np.exp(nb.pi.toArray()) == pytest.approx([0.6, 0.4])
    assert np.exp(nb.theta.toArray()) == pytest.approx(np.array([[2 / 3, 1 / 3], [0.2, 0.8]]))
    probs = [r.p.toArray() for r in mdl.predict({"nb": nb}, train).select(F.col("nb_probability").alias("p")).collect()]
    assert probs[0] == pytest.approx([0.9434, 0.0566], abs=1e-4)
    assert probs[1] == pytest.approx([0.6757, 0.3243], abs=1e-4)
    assert probs[2] == pytest.approx([0.0979, 0.9021], abs=1e-4)


def test_nb_matches_numpy_brute_force(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/news_corpus.parquet")
    t = fit_models(corpus, models=("nb",))
    try:
        train = t.train.select("label", "features").collect()
        k = int(max(r.label for r in train)) + 1
        d = 3000
        n = np.zeros(k)
        s = np.zeros((k, d))
        for r in train:
            c = int(r.label)
            n[c] += 1
            s[c] += r.features.toArray()
        log_prior = np.log((n + 1) / (n.sum() + k))
        log_like = np.log((s + 1) / (s.sum(axis=1, keepdims=True) + d))
        scored = scored_rows(t).orderBy("line_no").collect()
        feats = {r.line_no: r.features.toArray() for r in t.test.select("line_no", "features").collect()}
        for r in scored:
            score = log_prior + log_like @ feats[r.line_no]
            assert r.prediction == float(np.argmax(score))
            assert r.score == pytest.approx(score.max(), rel=1e-9)
            p = np.exp(score - score.max())
            assert r.probability == pytest.approx((p / p.sum()).max(), abs=1e-9)
    finally:
        t.release()


def test_lr_probabilities_sum_to_one_and_reload(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/news_corpus.parquet")
    t = fit_models(corpus, models=("lr",))
    try:
        path = f"{scratch}/lr-model"
        mdl.save_model(t.models["lr"], path)
        from pyspark.ml.classification import LogisticRegressionModel

        loaded = LogisticRegressionModel.load(path)
        both = mdl.predict({"a": t.models["lr"], "b": loaded}, t.test).collect()
        for r in both:
            assert r.a_probability.toArray().sum() == pytest.approx(1.0, abs=1e-9)
            assert r.a_prediction == r.b_prediction
            assert np.abs(r.a_probability.toArray() - r.b_probability.toArray()).max() == 0.0
    finally:
        t.release()


def test_model_disagreement_matches_scores(spark, sf001):
    from newsflow.jobs import models as jobs

    scored = jobs._scored(spark, sf001, ("lr", "nb")).select("line_no", "model", "true_code", "predicted_code").collect()
    by_row = {}
    for r in scored:
        by_row.setdefault(r.line_no, {})[r.model] = (r.true_code, r.predicted_code)
    want = {k for k, v in by_row.items() if v["lr"][1] != v["nb"][1]}
    got = {r.line_no: r for r in jobs.model_disagreement(spark, sf001).collect()}
    assert set(got) == want
    for k, r in got.items():
        assert r.lr_correct == (by_row[k]["lr"][1] == by_row[k]["lr"][0])


def test_language_classifiers_on_documents(spark, sf001):
    from newsflow.jobs import models as jobs

    got = {r.model: (r.test_rows, r.correct) for r in jobs.language_classifiers(spark, sf001).collect()}
    assert got == {"nb": (198, 191), "lr": (198, 183)}
