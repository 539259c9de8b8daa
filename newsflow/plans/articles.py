"""A current-article table maintained by merging re-fetched feed pages on article_id.

The table lives in a folder of numbered versions; a small commit log names the
latest complete one.  Each run reads the latest version and the ids of the pages
already applied, merges only pages not yet applied, writes the next version and then
commits it.  Applying the same pages again, or a page that landed twice, therefore
changes nothing, and a run that dies before its commit leaves the table as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.feed import article_table, article_versions, merge_articles
from newsflow.sources import feed as feedsrc
from newsflow.sources.tables import raise_unless_missing


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    try:
        row = spark.read.parquet(f"{folder}/_commits").agg(F.max("version")).first()
    except AnalysisException as error:  # no commit yet
        raise_unless_missing(error)
        return None
    return row[0]


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    v = _latest_version(spark, folder.rstrip("/"))
    if v is None:
        raise FileNotFoundError(f"no committed article table in {folder}")
    return article_table(spark.read.parquet(f"{folder.rstrip('/')}/v{v}/articles"))


def article_upsert(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Merge the results of ``pages`` into the article table in ``folder``; returns the new table."""
    folder = folder.rstrip("/")
    v = _latest_version(spark, folder)
    current = None
    if v is not None:
        applied = spark.read.parquet(f"{folder}/v{v}/pages")
        current = spark.read.parquet(f"{folder}/v{v}/articles")
        pages = pages.join(applied, "page_id", "left_anti")
    flat = feedsrc.feed_flatten(pages, keep_page_columns=True)
    merged = merge_articles(current, article_versions(flat))
    nxt = 0 if v is None else v + 1
    merged.write.mode("overwrite").parquet(f"{folder}/v{nxt}/articles")
    new_pages = pages.select("page_id").distinct()
    if v is not None:
        new_pages = new_pages.unionByName(spark.read.parquet(f"{folder}/v{v}/pages"))
    new_pages.write.mode("overwrite").parquet(f"{folder}/v{nxt}/pages")
    spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(f"{folder}/_commits")
    return read_articles(spark, folder)
