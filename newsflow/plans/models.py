"""Section classifiers: L2 logistic regression and multinomial naive Bayes.

Both train on the bundle's TF-IDF ``features`` and ``label``.  Predictions of several
models on the same rows use distinct output columns, so one pass over the features
scores every model.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.vectors import vector_at, vector_max
from newsflow.plans.softmax import fit_softmax

MODEL_NAMES = ("lr", "nb")


@dataclass(frozen=True)
class LRSettings:
    max_iter: int = 25
    reg_param: float = 0.3
    elastic_net: float = 0.0
    tol: float = 1e-6
    standardization: bool = True
    fit_intercept: bool = True
    aggregation_depth: int = 2


def few_partitions(train: DataFrame) -> DataFrame:
    """``train`` in at most one partition per core, without a shuffle.

    Every pass of the fit sends a gradient of classes x buckets from each partition, so what
    it shuffles would otherwise grow with the number of partitions.
    """
    return train.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def lr_train(train: DataFrame, s: LRSettings = LRSettings()) -> LogisticRegressionModel:
    """Fit L2 logistic regression: binomial for two classes, softmax for more."""
    return lr_train_each(train, [s.reg_param], s)[0]


def lr_train_each(train: DataFrame, strengths: Sequence[float], s: LRSettings = LRSettings()) -> list[LogisticRegressionModel]:
    """A model for each regularisation strength; those of more than two classes are fitted in the same passes."""
    train = few_partitions(train.select("features", "label"))
    kinds = [
        LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=s.max_iter, regParam=strength,
            elasticNetParam=s.elastic_net, tol=s.tol, standardization=s.standardization,
            fitIntercept=s.fit_intercept, family="auto", aggregationDepth=s.aggregation_depth,
        )
        for strength in strengths
    ]
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    plain = s.elastic_net == 0 and s.standardization and s.fit_intercept
    if not plain or None in counts or max(counts, default=0) < 2 or any(c < 0 or c % 1 for c in counts):
        return [lr.fit(train) for lr in kinds]
    rows = np.array([counts.get(float(c), 0) for c in range(int(max(counts)) + 1)], float)
    return [lr._copyValues(_softmax_model(*fitted)) for lr, fitted in zip(kinds, fit_softmax(train, rows, strengths, s.max_iter, s.tol), strict=True)]


def _softmax_model(coefficients: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    sc = SparkContext.getOrCreate()
    matrix = DenseMatrix(*coefficients.shape, coefficients.ravel(order="F"))
    made = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"LogisticRegression_{uuid.uuid4().hex[:12]}", _py2java(sc, matrix), _py2java(sc, Vectors.dense(intercepts)), len(intercepts), True
    )
    return LogisticRegressionModel(made)


def nb_train(train: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit multinomial naive Bayes; the class prior is smoothed too."""
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                      modelType="multinomial").fit(train)


def _set_outputs(model, name: str):
    model.setPredictionCol(f"{name}_prediction")
    model.setProbabilityCol(f"{name}_probability")
    model.setRawPredictionCol(f"{name}_raw")
    return model


def predict(models: dict, features: DataFrame) -> DataFrame:
    """Apply every model in ``{name: model}``; adds ``<name>_prediction/_probability/_raw``."""
    out = features
    for name, model in models.items():
        out = _set_outputs(model.copy(), name).transform(out)
    return out


def prediction_columns(name: str) -> list:
    """Flat prediction columns of one model: prediction, top probability, top score."""
    return [
        F.col(f"{name}_prediction").alias("prediction"),
        vector_max(f"{name}_probability").alias("probability"),
        vector_max(f"{name}_raw").alias("score"),
    ]


def probability_of(name: str, cls: int):
    return vector_at(f"{name}_probability", cls)


def save_model(model, path: str, overwrite: bool = False) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_models(folder: str, models: tuple = MODEL_NAMES) -> dict:
    """``{'lr': ..., 'nb': ...}`` loaded from ``<folder>/lr`` and ``<folder>/nb``, or those named."""
    kinds = {"lr": LogisticRegressionModel, "nb": NaiveBayesModel}
    return {m: kinds[m].load(f"{folder.rstrip('/')}/{m}") for m in models}


def nb_parameters(model: NaiveBayesModel, spark) -> DataFrame:
    """Log priors (bucket -1) and log likelihoods per label as ``(label, bucket, value)`` rows."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [(float(c), -1, float(pi[c])) for c in range(len(pi))]
    rows += [(float(c), j, float(theta[c][j])) for c in range(theta.shape[0]) for j in range(theta.shape[1])]
    return spark.createDataFrame(rows, "label double, bucket int, value double")
