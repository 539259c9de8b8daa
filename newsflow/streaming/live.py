"""Score a live topic once and feed every report from that one pass.

Each micro-batch is scored by both models a single time.  From the scored rows come the
predictions, the batch's metrics and the running totals per model and section; records that
cannot be read go to quarantine with a reason.  All of it is written below the batch's id,
and a commit row follows last.  Readers take committed batches only, and the totals continue
from the last commit, so predictions, metrics and totals always agree: a batch that was cut
short and is run again replaces what it had left behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators.codes import category_lookup
from newsflow.plans.training import load_all
from newsflow.sources.tables import raise_unless_missing
from newsflow.sources.topics import topic_read
from newsflow.streaming.metrics import batch_metrics
from newsflow.streaming.notes import noted
from newsflow.streaming.runner import batch_folder, start
from newsflow.streaming.score import SCORE_COLUMNS, decoded_records, named, score

SCORES, QUARANTINE, METRICS, TOTALS, COMMITS = "scores", "quarantine", "metrics", "totals", "commits"


def last_commit(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    """The latest committed batch, or the latest one before batch ``before``."""
    try:
        commits = spark.read.schema("batch_id bigint").parquet(f"{output.rstrip('/')}/{COMMITS}")
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        return commits.agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:  # nothing committed yet
        raise_unless_missing(error)
        return None


def section_counts(scored: DataFrame) -> DataFrame:
    """Labelled and correctly predicted records per model and true code."""
    return scored.where(F.col("correct").isNotNull()).groupBy("model", "true_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("correct")).alias("correct")
    )


def live_batch(batch: DataFrame, batch_id: int, bundle, models: dict, categories: DataFrame, output: str) -> None:
    """Score one micro-batch, write everything that follows from it, and commit it."""
    spark = batch.sparkSession
    folder = lambda part: batch_folder(f"{output.rstrip('/')}/{part}", batch_id)
    decoded = decoded_records(batch).persist()
    scored = named(score(decoded.where(F.col("problem").isNull()), bundle, models), categories).select(*SCORE_COLUMNS, "record_time").persist()
    try:
        scored.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(folder(SCORES))
        bad = decoded.where(F.col("problem").isNotNull())
        bad.select("topic_partition", "record_offset", F.col("problem").alias("reason"), F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").parquet(folder(QUARANTINE))
        batch_metrics(scored, batch_id).write.mode("overwrite").parquet(folder(METRICS))
        totals = section_counts(scored)
        previous = last_commit(spark, output, before=batch_id)
        if previous is not None:
            totals = totals.unionByName(spark.read.parquet(batch_folder(f"{output.rstrip('/')}/{TOTALS}", previous)))
            totals = totals.groupBy("model", "true_code").agg(F.sum("records").alias("records"), F.sum("correct").alias("correct"))
        totals.coalesce(1).write.mode("overwrite").parquet(folder(TOTALS))  # at most models x sections rows
        spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("append").parquet(f"{output.rstrip('/')}/{COMMITS}")
    finally:
        scored.unpersist()
        decoded.unpersist()


def live_scoring(spark: SparkSession, source: str, model_folder: str, output: str, checkpoint: str,
                 categories: DataFrame, *, topic: str = "news-score", max_per_trigger: int = 1000,
                 trigger: str | None = None, kafka: dict | None = None, notes: str | None = None) -> StreamingQuery:
    """Entry point: score ``topic`` with the saved models; everything goes below ``output``.

    ``notes`` names a folder for the offsets read at each trigger.
    """
    bundle, models = load_all(spark, model_folder)
    categories = categories.persist()
    stream = topic_read(spark, source, max_per_trigger, topic=topic, kafka=kafka)
    process = noted(lambda b, i: live_batch(b, i, bundle, models, categories, output), None if kafka else source, notes, "score")
    return start(stream, checkpoint, process, trigger=trigger)


def read_live(spark: SparkSession, output: str, part: str) -> DataFrame:
    """Committed rows of ``scores``, ``quarantine`` or ``metrics``."""
    last = last_commit(spark, output)
    if last is None:
        raise FileNotFoundError(f"no committed batch in {output}")
    return spark.read.parquet(f"{output.rstrip('/')}/{part}/batch-*").where(F.col("batch_id") <= last)


def section_accuracy(spark: SparkSession, output: str, categories: DataFrame) -> DataFrame:
    """Accuracy so far per model and true section, from the running totals."""
    last = last_commit(spark, output)
    if last is None:
        return spark.createDataFrame([], "model string, true_code int, category string, records bigint, correct bigint, accuracy double")
    totals = spark.read.parquet(batch_folder(f"{output.rstrip('/')}/{TOTALS}", last))
    return category_lookup(totals.withColumnRenamed("true_code", "code"), categories).select(
        "model", F.col("code").alias("true_code"), "category", "records", "correct", (F.col("correct") / F.col("records")).alias("accuracy")
    )
