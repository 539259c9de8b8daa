"""Trace topic records to the feed article and page they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import messages as fm

RECORD = ["topic", "topic_partition", "record_offset"]


def message_lineage(records: DataFrame, results: DataFrame) -> DataFrame:
    """``(topic, topic_partition, record_offset, article_id, matched_by, page_id, pos)`` per record.

    ``results`` are flattened feed results with their request times.  A record belongs to the
    article whose id its key spells; failing that, to the article whose headline and body,
    with a space or nothing between, are its text, the smallest id among several.  Texts meet
    by their SHA-256 digests, so only digests are shuffled.  The page is the latest that
    has the article.
    """
    known = results.where(F.col("article_id").isNotNull())
    digests = F.array(*[F.sha2(F.concat("headline", F.lit(sep), "body"), 256) for sep in (" ", "")])
    both = F.col("headline").isNotNull() & F.col("body").isNotNull()
    slim = known.select("article_id", "requested_at", "page_id", "pos", F.when(both, digests).alias("digests"))
    latest = F.max_by(F.struct("page_id", "pos"), F.struct("requested_at", "page_id", -F.col("pos"))).alias("at")
    places = slim.groupBy("article_id").agg(latest).select("article_id", "at.page_id", "at.pos")
    texts = slim.select("article_id", F.explode("digests").alias("digest")).groupBy("digest").agg(F.min("article_id").alias("by_text"))

    key = F.col("key").cast("string")
    text = fm.text_part(fm.value_text("value"))
    number = key.try_cast("bigint")
    rows = records.select(
        *RECORD, F.when(number.cast("string") == key, number).alias("spelled"), F.when(text != "", F.sha2(text, 256)).alias("digest")
    )
    rows = rows.join(places.select(F.col("article_id").alias("spelled"), F.lit(True).alias("by_key")), "spelled", "left").join(texts, "digest", "left")
    found = F.when(F.col("by_key"), F.col("spelled")).otherwise(F.col("by_text"))
    rule = F.when(F.col("by_key"), "key").when(F.col("by_text").isNotNull(), "text")
    return rows.select(*RECORD, found.alias("article_id"), rule.alias("matched_by")).join(places, "article_id", "left").select(*RECORD, "article_id", "matched_by", "page_id", "pos")
