"""How well classifiers trained on past news predict the sections of the month that follows.

The training window grows month by month.  Each month's sums are computed once, and running
sums over the months are what naive Bayes and the IDF weights need; texts are read once.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import compose_text
from newsflow.operators.feed import utc_date
from newsflow.plans.features import FeatureSettings
from newsflow.plans.resampling import hashed_rows, lr_correct, nb_correct, sums_by_part

RESULT = "month date, model string, train_articles bigint, test_articles bigint, unseen bigint, correct bigint, accuracy double"
L2, SMOOTHING = 0.3, 1.0


def monthly_backtest(articles: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """One row per UTC month, except the earliest, and model.

    ``articles`` is the article table (section, published_at, headline, body); rows without
    section or time are left out.  A section that no earlier article has counts as ``unseen``
    and as wrong.
    """
    known = articles.where(F.col("section").isNotNull() & F.col("published_at").isNotNull())
    rows = known.select(F.trunc(utc_date("published_at"), "month").alias("part"), F.col("section").alias("class"), compose_text("headline", "body").alias("text"))
    hashed = hashed_rows(rows, settings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = sums_by_part(hashed)
        months = sorted(sums)
        before = dict(zip(months[1:], accumulate((sums[m] for m in months), lambda a, b: a + b), strict=False))
        right = {
            "lr": lr_correct(hashed, {m: (months[:i + 1], before[m]) for i, m in enumerate(months[1:])}, (L2,)),
            "nb": nb_correct(hashed, before, (SMOOTHING,)),
        }
    finally:
        hashed.unpersist()
    out = []
    for month, past in before.items():
        unseen = sum(n for c, n in sums[month].rows.items() if c not in past.rows)
        for model, found in right.items():
            correct = sum(n for (m, _), n in found.items() if m == month)
            out.append((month, model, past.total, sums[month].total, unseen, correct, correct / sums[month].total))
    return articles.sparkSession.createDataFrame(out, RESULT)
