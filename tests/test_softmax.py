"""Logistic regression of many classes equals MLlib's, and several strengths share their passes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from newsflow.plans.models import lr_train_each


def test_strengths_share_passes_and_equal_mllib(spark):
    rng = random.Random(5)
    rows = [(float(rng.choice([0, 0, 1, 2, 4])), {j: rng.random() * 3 for j in rng.sample(range(20), 6)}) for _ in range(300)]
    # Label 3 has no row, bucket 20 is the same in every row, bucket 21 is never held, and one row is empty.
    rows = [(c, Vectors.sparse(22, {**{j: v + (j % 5 == c) for j, v in x.items()}, 20: 1.0})) for c, x in rows] + [(1.0, Vectors.sparse(22, {}))]
    train = spark.createDataFrame(rows, ["label", "features"])
    strengths, tracker, jobs = (0.03, 0.3, 3.0), spark.sparkContext.statusTracker(), []
    for group in ((0.03,), strengths):
        spark.sparkContext.setJobGroup(f"softmax-{len(group)}", "fit")
        models = lr_train_each(train, group)
        jobs.append(len(tracker.getJobIdsForGroup(f"softmax-{len(group)}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 5
    for strength, model in zip(strengths, models, strict=True):
        want = LogisticRegression(maxIter=25, regParam=strength).fit(train)
        assert model.getRegParam() == strength and model.numClasses == 5
        assert np.allclose(model.coefficientMatrix.toArray(), want.coefficientMatrix.toArray(), atol=1e-6)
        assert model.interceptVector.toArray() == pytest.approx(want.interceptVector.toArray(), abs=1e-5)
