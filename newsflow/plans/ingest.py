"""Feed ingest: landed pages -> coded topic records, and the scoring feed.

One section dictionary (section -> code, by first appearance over the whole feed) is
built at ingest, saved, and reused for the scoring feed and for naming predictions,
so a code means the same section everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions import messages as fm
from newsflow.functions.text import compose_text
from newsflow.operators.codes import first_seen_codes
from newsflow.operators.feed import utc_date
from newsflow.operators.joins import bounded_broadcast
from newsflow.sources import feed as feedsrc
from newsflow.sources.topics import topic_write

MISSING_SECTION = "missing_section"
MISSING_FIELDS = "missing_fields"
MAX_SECTIONS = 1_000_000


def ingest_candidates(pages: DataFrame) -> DataFrame:
    """Results of usable pages that have a section name and a fields object."""
    flat = feedsrc.feed_flatten(pages, keep_page_columns=True)
    return flat.where(F.col("section").isNotNull() & F.col("has_fields"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Unusable pages (``page_id, pos null, reason``) and unusable results (``page_id, pos, reason``)."""
    bad_pages = feedsrc.feed_scan(pages).where(F.col("problem").isNotNull()).select(
        "page_id", F.lit(None).cast("int").alias("pos"), F.col("problem").alias("reason")
    )
    flat = feedsrc.feed_flatten(pages, keep_page_columns=True)
    bad_results = flat.where(F.col("section").isNull() | ~F.col("has_fields")).select(
        "page_id", "pos",
        F.when(F.col("section").isNull(), F.lit(MISSING_SECTION)).otherwise(F.lit(MISSING_FIELDS)).alias("reason"),
    )
    return bad_pages.unionByName(bad_results)


def section_dictionary(candidates: DataFrame) -> DataFrame:
    """``(section, code)`` numbered by first appearance over (requested_at, page_id, pos)."""
    return first_seen_codes(candidates).select("section", "code")


def encode_articles(candidates: DataFrame, dictionary: DataFrame, sep: str = " ") -> DataFrame:
    """Coded rows with their key (article id) and value (code || headline sep body)."""
    d = bounded_broadcast(dictionary.select("section", "code"), MAX_SECTIONS)
    rows = candidates.join(d, "section")
    text = compose_text("headline", "body", sep)
    return rows.select(
        "page_id", "pos", "article_id", "section", "code", "published_at", "requested_at",
        fm.encode_key("article_id").alias("key"), fm.encode_value("code", text).alias("value"),
    )


def feed_ingest_rows(pages: DataFrame) -> DataFrame:
    cand = ingest_candidates(pages)
    return encode_articles(cand, section_dictionary(cand)).select(
        "page_id", "pos", "article_id", "section", "code", "key", "value"
    )


def save_dictionary(dictionary: DataFrame, path: str) -> None:
    dictionary.select("section", "code").coalesce(1).write.mode("overwrite").parquet(path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("section", "code")


def feed_ingest(spark: SparkSession, landing: str, target: str, dictionary_path: str,
                quarantine_path: str, topic: str = "news-train", kafka: dict | None = None,
                batch_id: str | None = None) -> DataFrame:
    """Entry point: read landed pages, save the dictionary, quarantine bad input, publish records.

    Returns the published rows.  Records are keyed by article id, so a topic spreads
    them over partitions by article rather than piling them onto one.
    """
    pages = spark.read.parquet(landing)
    cand = ingest_candidates(pages)
    dictionary = section_dictionary(cand)
    save_dictionary(dictionary, dictionary_path)
    dictionary = load_dictionary(spark, dictionary_path)
    quarantine(pages).write.mode("overwrite").parquet(quarantine_path)
    rows = encode_articles(cand, dictionary)
    topic_write(rows.select("key", "value", "article_id", "requested_at", "page_id", "pos"), target,
                topic, order_by=["requested_at", "page_id", "pos"], kafka=kafka, batch_id=batch_id,
                partitions=6)
    return rows.select("page_id", "pos", "article_id", "section", "code", "key", "value")


def newest_coded_articles(candidates: DataFrame, dictionary: DataFrame, start: str, end: str,
                          n: int = 200) -> DataFrame:
    """The ``n`` newest distinct articles published in ``[start, end]``, coded with ``dictionary``.

    An article's publication time is its latest; its text and section come from its
    most recently requested row (then largest page, then first position).
    """
    latest = F.struct("requested_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    per_article = candidates.groupBy("article_id").agg(
        F.max("published_at").alias("published_at"),
        F.max_by(F.struct("section", "headline", "body"), latest).alias("v"),
    )
    d = bounded_broadcast(dictionary.select("section", "code"), MAX_SECTIONS)
    kept = (
        per_article.where(utc_date("published_at").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .orderBy(F.desc("published_at"), F.asc("article_id"))
        .limit(n)
    )
    coded = kept.join(d, kept["v.section"] == d["section"], "left")
    text = compose_text("v.headline", "v.body")
    return coded.select(
        "article_id", "published_at", "code",
        fm.encode_key("article_id").alias("key"), fm.encode_value("code", text).alias("value"),
    )


def scoring_feed_publish(spark: SparkSession, landing: str, dictionary_path: str, start: str, end: str,
                         target: str, topic: str = "news-score", n: int = 200,
                         kafka: dict | None = None, batch_id: str | None = None) -> DataFrame:
    """Entry point: publish the newest articles of a date range to the scoring topic."""
    pages = spark.read.parquet(landing)
    rows = newest_coded_articles(ingest_candidates(pages), load_dictionary(spark, dictionary_path), start, end, n)
    topic_write(rows.select("key", "value", "published_at", "article_id"), target, topic,
                order_by=["published_at", "article_id"], kafka=kafka, batch_id=batch_id)
    return rows
