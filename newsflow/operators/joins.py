"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to the planner,
    which then shuffles both sides instead of copying an unbounded table to every
    executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
