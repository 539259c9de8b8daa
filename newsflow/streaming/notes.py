"""Note at every trigger how far a stream has read and how far its topic goes.

The notes have the columns that the lag report reads: one row per trigger and topic partition
read so far.  A trigger that brings nothing new for a partition repeats its last offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.tables import raise_unless_missing
from newsflow.sources.topics import next_offsets
from newsflow.streaming.runner import batch_folder

NOTE = "trigger_id bigint, stream_name string, triggered_at timestamp, topic string, topic_partition int, done_offset bigint, newest_offset bigint"
KEYS = ["topic", "topic_partition"]


def read_notes(spark: SparkSession, folder: str) -> DataFrame:
    """All notes of a stream; no rows before its first trigger."""
    try:
        return spark.read.schema(NOTE).parquet(f"{folder.rstrip('/')}/batch-*")
    except AnalysisException as error:  # no trigger yet
        raise_unless_missing(error)
        return spark.createDataFrame([], NOTE)


def note_offsets(batch: DataFrame, batch_id: int, source: str | None, folder: str, stream_name: str) -> None:
    """Write the note of one trigger; ``source`` is a topic folder, None where the newest offsets are unknown."""
    spark = batch.sparkSession
    done = batch.groupBy(*KEYS).agg(F.max("record_offset").alias("done_offset"))
    earlier = read_notes(spark, folder).where(F.col("trigger_id") < batch_id).groupBy(*KEYS).agg(F.max_by("done_offset", "trigger_id").alias("earlier"))
    rows = done.join(earlier, KEYS, "full").withColumn("done_offset", F.coalesce("done_offset", "earlier"))
    newest = F.lit(None).cast("bigint")
    if source is not None:
        rows = rows.join(next_offsets(spark, source), KEYS, "left")
        newest = F.col("next_offset") - 1
    rows.select(
        F.lit(batch_id).cast("bigint").alias("trigger_id"), F.lit(stream_name).alias("stream_name"), F.current_timestamp().alias("triggered_at"),
        *KEYS, "done_offset", newest.alias("newest_offset"),
    ).coalesce(1).write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def noted(process: Callable[[DataFrame, int], None], source: str | None, folder: str | None, stream_name: str) -> Callable[[DataFrame, int], None]:
    """``process`` for each batch, followed by a note in ``folder``; without a folder, ``process`` alone."""
    if folder is None:
        return process

    def run(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)
        note_offsets(batch, batch_id, source, folder, stream_name)

    return run
