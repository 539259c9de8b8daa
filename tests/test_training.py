"""Training job: saved artifacts, overwrite on request only, metrics log replacement."""

from __future__ import annotations

import pytest

from newsflow.plans import training


def test_train_save_load_and_log(spark, sf001, scratch):
    corpus = f"{sf001}/news_corpus.parquet"
    models, log = f"{scratch}/train-models", f"{scratch}/train-log"
    first = {r.model: r for r in training.train_classifiers(spark, corpus, models, "run-1", log_path=log).collect()}
    assert set(first) == {"lr", "nb"}
    with pytest.raises(Exception):
        training.train_classifiers(spark, corpus, models, "run-2", log_path=log)
    training.train_classifiers(spark, corpus, models, "run-2", log_path=log, overwrite=True)
    training.train_classifiers(spark, corpus, models, "run-2", log_path=log, overwrite=True)
    rows = training.read_metrics_log(spark, log).collect()
    assert len(rows) == 20
    by = {(r.run_id, r.model, r.metric): r.value for r in rows}
    assert by[("run-1", "nb", "accuracy")] == by[("run-2", "nb", "accuracy")] == first["nb"].accuracy
    assert all(isinstance(v, float) for v in by.values())
    bundle, loaded = training.load_all(spark, models)
    assert set(loaded) == {"lr", "nb"} and len(bundle.labels) > 0
