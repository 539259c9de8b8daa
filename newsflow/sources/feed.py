"""Landed search-API pages: parse payloads once, classify pages, flatten results.

A page row is ``(page_id, window_id, page_no, requested_at, http_status, payload)``.
The payload is parsed once into a VARIANT with ``try_parse_json`` (invalid JSON gives
null instead of an error), and every field is then read with a declared type through
``try_variant_get``: no schema inference, and a field of an unexpected type becomes
null instead of failing the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.operators.joins import bounded_broadcast

#: Ids of pages that landed more than once are broadcast up to this number.
MAX_REPEATED_PAGES = 1_000_000

# Page problems, in the order they are tested.
HTTP_ERROR = "http_error"
NULL_PAYLOAD = "null_payload"
INVALID_JSON = "invalid_json"
NO_RESULTS = "no_results"

# Declared types of the fields read from each result.
RESULT_FIELDS = {
    "id": "string",
    "article_id": "bigint",
    "type": "string",
    "sectionId": "string",
    "sectionName": "string",
    "webPublicationDate": "string",
}
FIELDS_TYPE = "struct<headline:string,bodyText:string>"


def _results(v: Column) -> Column:
    return F.try_variant_get(v, "$.response.results", "array<variant>")


def _problem(http_status: Column, payload: Column, v: Column) -> Column:
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit(HTTP_ERROR))
        .when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(v.isNull(), F.lit(INVALID_JSON))
        .when(_results(v).isNull(), F.lit(NO_RESULTS))
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id: a page that landed twice holds identical rows.

    Few pages land twice, and page ids alone tell which.  Only those are compared and
    shuffled; the payloads of all others stay in the task that reads them.  The row number
    keeps the optimizer from copying what is computed from the pages into both parts.
    """
    again = pages.groupBy("page_id").count().where("count > 1").select("page_id")
    again = bounded_broadcast(again, MAX_REPEATED_PAGES)
    once = pages.join(again, "page_id", "left_anti")
    both = once.unionByName(pages.join(again, "page_id", "left_semi").distinct())
    return both.withColumn("_row", F.monotonically_increasing_id()).where("_row >= 0").select(pages.columns)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with the parsed payload ``v``, its results array and the page problem."""
    v = F.try_parse_json("payload")
    return (
        distinct_pages(pages)
        .withColumn("v", v)
        .withColumn("problem", _problem(F.col("http_status"), F.col("payload"), F.col("v")))
        .withColumn("results", F.when(F.col("problem").isNull(), _results(F.col("v"))))
    )


def feed_scan(pages: DataFrame) -> DataFrame:
    """One row per distinct page: response status, number of results and the page problem."""
    p = parsed_pages(pages)
    return p.select(
        "page_id",
        "window_id",
        "page_no",
        "requested_at",
        "http_status",
        F.try_variant_get("v", "$.response.status", "string").alias("status"),
        F.size(_results(F.col("v"))).cast("int").alias("n_results_raw"),
        "problem",
    ).select(
        "page_id", "window_id", "page_no", "requested_at", "http_status", "status",
        F.when(F.col("n_results_raw") >= 0, F.col("n_results_raw")).alias("n_results"),
        "problem",
    )


def result_rows(pages: DataFrame) -> DataFrame:
    """One row per result element of a usable page, with page columns and the element ``r``.

    ``results`` is null for unusable pages.  Filters that depend on the parsed payload
    would be pushed below the parse and re-run it once per condition, so the pages are
    exploded with ``posexplode_outer`` (for which Spark infers no such filter) and only
    the generator's output is filtered.
    """
    p = parsed_pages(pages)
    return p.select(
        "page_id", "window_id", "page_no", "requested_at",
        F.posexplode_outer("results").alias("pos", "r"),
    ).where(F.col("pos").isNotNull())


def publication_time(text: Column) -> Column:
    """An ISO-8601 publication time read as a UTC timestamp; null when unreadable."""
    return text.try_cast("timestamp")


def flatten_results(results: DataFrame) -> DataFrame:
    """Typed article columns out of result elements ``r``."""
    r = F.col("r")
    fields = F.try_variant_get(r, "$.fields", FIELDS_TYPE)
    return results.select(
        "page_id",
        "window_id",
        "requested_at",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(r, "$.article_id", "bigint").alias("article_id"),
        F.try_variant_get(r, "$.sectionName", "string").alias("section"),
        publication_time(F.try_variant_get(r, "$.webPublicationDate", "string")).alias("published_at"),
        fields["headline"].alias("headline"),
        fields["bodyText"].alias("body"),
        fields.isNotNull().alias("has_fields"),
    )


def feed_flatten(pages: DataFrame, keep_page_columns: bool = False) -> DataFrame:
    """One row per article result of the usable pages.

    Columns: page_id, pos, article_id, section, published_at, headline, body; with
    ``keep_page_columns`` also window_id, requested_at and has_fields.
    """
    flat = flatten_results(result_rows(pages))
    if keep_page_columns:
        return flat
    return flat.select("page_id", "pos", "article_id", "section", "published_at", "headline", "body")
