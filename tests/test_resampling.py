"""Models from sums per part equal models fitted on the rows; tuning, backtest and promotion.  All texts are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from newsflow.plans import backtest
from newsflow.plans.features import FeatureBundle, FeatureSettings, fit_features, labelled_rows
from newsflow.plans.models import few_partitions, lr_train, nb_train, predict
from newsflow.plans.training import fit_models, read_metrics_log


def news(n: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    own = {c: [f"{c}w{i}" for i in range(12)] for c in range(4)}
    rows = []
    for i in range(n):
        c = rng.choice([0, 0, 0, 1, 1, 2, 3])
        words = rng.choices(own[c], k=4) + rng.choices([w for x in own.values() for w in x], k=7)
        rows.append((i, c, " ".join(words)))
    return rows + [(n, 33, "one of its kind"), (n + 1, None, "no code"), (n + 2, 1, None), (n + 3, 1, "")]


def test_what_a_fit_shuffles_does_not_grow_with_the_partitions(spark):
    rows = spark.range(100).repartition(50)
    assert few_partitions(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert few_partitions(rows).count() == 100
