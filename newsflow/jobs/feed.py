"""Queries over landed feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.jobs.messages import DECODED_RECORDS_SQL
from newsflow.operators import codes, lineage
from newsflow.operators import feed as feedops
from newsflow.plans import articles, ingest
from newsflow.session import work_dir
from newsflow.sources import feed as feedsrc
from newsflow.sources.tables import read_table

# Publication range of the date-range report: the last fetch window.
RANGE_FROM = "2018-08-03"
RANGE_TO = "2019-03-29"
# Publication range of the scoring feed: the two days the legacy scoring producer requested.
SCORING_FROM = "2019-01-26"
SCORING_TO = "2019-01-27"


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_pages")


def _flat(spark: SparkSession, tables: str, keep: bool = False) -> DataFrame:
    return feedsrc.feed_flatten(_pages(spark, tables), keep_page_columns=keep)


def feed_scan(spark: SparkSession, tables: str) -> DataFrame:
    return feedsrc.feed_scan(_pages(spark, tables))


def feed_flatten(spark: SparkSession, tables: str) -> DataFrame:
    return _flat(spark, tables)


def compose_text(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.compose_text(_flat(spark, tables), sep=" ")


def date_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.date_range_filter(_flat(spark, tables), RANGE_FROM, RANGE_TO)


def first_seen_codes(spark: SparkSession, tables: str) -> DataFrame:
    return codes.first_seen_codes(_flat(spark, tables, keep=True))


def page_section_codes(spark: SparkSession, tables: str) -> DataFrame:
    return codes.page_section_codes(_flat(spark, tables))


def newest_per_window(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.newest_per_window(_flat(spark, tables), read_table(spark, tables, "fetch_windows"))


def articles_per_day_section(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.articles_per_day_section(_flat(spark, tables))


def distinct_articles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.distinct_articles_approx(_flat(spark, tables))


def feed_page_audit(spark: SparkSession, tables: str) -> DataFrame:
    return feedops.feed_page_audit(_pages(spark, tables), read_table(spark, tables, "fetch_windows"))


def feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingest job into a fresh topic folder and return the published rows."""
    work = work_dir(spark, "feed-ingest")
    return ingest.feed_ingest(
        spark, f"{tables.rstrip('/')}/feed_pages.parquet", f"{work}/topic", f"{work}/sections",
        f"{work}/quarantine", batch_id="ingest",
    )


def scoring_feed_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest (which saves the section dictionary), then publish the scoring range with it."""
    work = work_dir(spark, "scoring-feed")
    landing = f"{tables.rstrip('/')}/feed_pages.parquet"
    ingest.save_dictionary(
        ingest.section_dictionary(ingest.ingest_candidates(spark.read.parquet(landing))), f"{work}/sections"
    )
    return ingest.scoring_feed_publish(
        spark, landing, f"{work}/sections", SCORING_FROM, SCORING_TO, f"{work}/topic", batch_id="score",
    )


def section_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Articles whose section changed between fetches, with the order of their sections."""
    return feedops.section_changes(_flat(spark, tables, keep=True))


def refetch_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Result pages to request again: expected, but never landed in usable form."""
    return feedops.refetch_plan(_pages(spark, tables), read_table(spark, tables, "fetch_windows"))


def message_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """The feed article and page behind every topic record."""
    return lineage.message_lineage(read_table(spark, tables, "messages"), _flat(spark, tables, keep=True))


def article_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all landed pages into a fresh article table, then merge them again (a no-op)."""
    folder = work_dir(spark, "articles")
    pages = _pages(spark, tables)
    articles.article_upsert(spark, pages, folder)
    return articles.article_upsert(spark, pages, folder)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each statement reads the tables as views named after them and states what the query
# of the same name returns; tests compare the two.

_PAGES = """
SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
FROM (SELECT DISTINCT * FROM feed_pages)
"""

_FLAT = f"""
WITH v AS ({_PAGES}),
u AS (SELECT *, json_extract(j, '$.response.results') AS res FROM v
      WHERE http_status = 200 AND json_type(j, '$.response.results') = 'ARRAY'),
i AS (SELECT page_id, window_id, requested_at, res, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS i FROM u),
e AS (SELECT page_id, window_id, requested_at, CAST(i AS INTEGER) AS pos,
             json_extract(res, '$[' || i || ']') AS r FROM i)
SELECT page_id, window_id, requested_at, pos,
       CAST(json_extract(r, '$.article_id') AS BIGINT) AS article_id,
       json_extract_string(r, '$.sectionName') AS section,
       try_cast(json_extract_string(r, '$.webPublicationDate') AS TIMESTAMPTZ) AS published_at,
       json_extract_string(r, '$.fields.headline') AS headline,
       json_extract_string(r, '$.fields.bodyText') AS body,
       json_type(r, '$.fields') = 'OBJECT' AS has_fields
FROM e
"""

FEED_SCAN_SQL = f"""
WITH v AS ({_PAGES})
SELECT page_id, window_id, page_no, requested_at, http_status,
       json_extract_string(j, '$.response.status') AS status,
       CASE WHEN json_type(j, '$.response.results') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.response.results') AS INTEGER) END AS n_results,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN payload IS NULL THEN 'null_payload'
            WHEN j IS NULL THEN 'invalid_json'
            WHEN json_type(j, '$.response.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results' END AS problem
FROM v
"""

FEED_FLATTEN_SQL = f"""
WITH f AS ({_FLAT})
SELECT page_id, pos, article_id, section, published_at, headline, body FROM f
"""

COMPOSE_TEXT_SQL = f"""
WITH f AS ({_FLAT})
SELECT page_id, pos, concat_ws(' ', headline, body) AS text FROM f
"""

FIRST_SEEN_CODES_SQL = f"""
WITH f AS ({_FLAT}),
r AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY requested_at, page_id, pos) AS k
      FROM f WHERE section IS NOT NULL)
SELECT section, CAST(row_number() OVER (ORDER BY requested_at, page_id, pos) - 1 AS INTEGER) AS code,
       page_id AS first_page_id, pos AS first_pos
FROM r WHERE k = 1
"""

PAGE_SECTION_CODES_SQL = f"""
WITH f AS ({_FLAT}),
m AS (SELECT page_id, section, min(pos) AS first_pos FROM f WHERE section IS NOT NULL GROUP BY page_id, section)
SELECT page_id, section, CAST(dense_rank() OVER (PARTITION BY page_id ORDER BY first_pos) - 1 AS INTEGER) AS code
FROM m
"""

DATE_RANGE_FILTER_SQL = f"""
WITH f AS ({_FLAT})
SELECT article_id, max(published_at) AS published_at, count(*) AS copies
FROM f WHERE published_at IS NOT NULL GROUP BY article_id
HAVING CAST(timezone('UTC', max(published_at)) AS DATE) BETWEEN DATE '{RANGE_FROM}' AND DATE '{RANGE_TO}'
"""

NEWEST_PER_WINDOW_SQL = f"""
WITH f AS ({_FLAT}),
a AS (SELECT article_id, max(published_at) AS published_at FROM f WHERE published_at IS NOT NULL GROUP BY article_id),
c AS (SELECT w.window_id, w.page_size, a.article_id, a.published_at FROM a JOIN fetch_windows w
      ON CAST(timezone('UTC', a.published_at) AS DATE) BETWEEN w.from_date AND w.to_date),
r AS (SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY published_at DESC, article_id) AS rank FROM c)
SELECT window_id, CAST(rank AS INTEGER) AS rank, article_id, published_at FROM r WHERE rank <= page_size
"""

ARTICLES_PER_DAY_SECTION_SQL = f"""
WITH f AS ({_FLAT})
SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, section, count(DISTINCT article_id) AS articles,
       count(*) AS rows
FROM f WHERE published_at IS NOT NULL AND section IS NOT NULL GROUP BY ALL
"""

FEED_PAGE_AUDIT_SQL = f"""
WITH s AS ({FEED_SCAN_SQL}),
f AS ({_FLAT}),
pg AS (SELECT window_id, count(*) AS pages, count(*) FILTER (WHERE problem IS NULL) AS usable,
              count(*) FILTER (WHERE problem = 'http_error') AS http_errors,
              count(*) FILTER (WHERE problem IN ('null_payload', 'invalid_json')) AS invalid_payloads,
              count(*) FILTER (WHERE problem IS NULL AND n_results = 0) AS empty_pages
       FROM s GROUP BY window_id),
rs AS (SELECT f.window_id, count(*) AS results, count(DISTINCT f.article_id) AS articles,
              count(*) FILTER (WHERE CAST(timezone('UTC', f.published_at) AS DATE) < w.from_date
                                  OR CAST(timezone('UTC', f.published_at) AS DATE) > w.to_date) AS outside_window
       FROM f JOIN fetch_windows w ON f.window_id = w.window_id GROUP BY f.window_id),
ld AS (SELECT window_id, count(*) AS landed FROM feed_pages GROUP BY window_id)
SELECT w.window_id, coalesce(landed, 0) AS landed, coalesce(pages, 0) AS pages, coalesce(usable, 0) AS usable,
       coalesce(http_errors, 0) AS http_errors, coalesce(invalid_payloads, 0) AS invalid_payloads,
       coalesce(empty_pages, 0) AS empty_pages, coalesce(results, 0) AS results,
       coalesce(articles, 0) AS articles, coalesce(outside_window, 0) AS outside_window
FROM fetch_windows w LEFT JOIN ld ON ld.window_id = w.window_id LEFT JOIN pg ON pg.window_id = w.window_id
LEFT JOIN rs ON rs.window_id = w.window_id
"""

_CANDIDATES = f"""
f AS ({_FLAT}),
c AS (SELECT * FROM f WHERE section IS NOT NULL AND has_fields),
fr AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY requested_at, page_id, pos) AS k FROM c),
d AS (SELECT section, CAST(row_number() OVER (ORDER BY requested_at, page_id, pos) - 1 AS INTEGER) AS code
      FROM fr WHERE k = 1)
"""

FEED_INGEST_SQL = f"""
WITH {_CANDIDATES}
SELECT c.page_id, c.pos, c.article_id, c.section, d.code, encode(CAST(c.article_id AS VARCHAR)) AS key,
       encode(CAST(d.code AS VARCHAR) || '||' || concat_ws(' ', c.headline, c.body)) AS value
FROM c JOIN d ON c.section = d.section
"""

SCORING_FEED_PUBLISH_SQL = f"""
WITH {_CANDIDATES},
l AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, page_id DESC, pos) AS k,
             max(published_at) OVER (PARTITION BY article_id) AS pub FROM c),
kept AS (SELECT * FROM l WHERE k = 1
           AND CAST(timezone('UTC', pub) AS DATE) BETWEEN DATE '{SCORING_FROM}' AND DATE '{SCORING_TO}'
         ORDER BY pub DESC, article_id LIMIT 200)
SELECT kept.article_id, kept.pub AS published_at, d.code, encode(CAST(kept.article_id AS VARCHAR)) AS key,
       encode(coalesce(CAST(d.code AS VARCHAR), '') || '||' || concat_ws(' ', kept.headline, kept.body)) AS value
FROM kept LEFT JOIN d ON kept.section = d.section
"""

ARTICLE_UPSERT_SQL = f"""
WITH f AS ({_FLAT}),
l AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, page_id DESC, pos DESC) AS k,
             min(requested_at) OVER (PARTITION BY article_id) AS first_seen,
             max(requested_at) OVER (PARTITION BY article_id) AS last_seen,
             count(*) OVER (PARTITION BY article_id) AS fetches FROM f WHERE article_id IS NOT NULL)
SELECT article_id, section, published_at, headline, body, first_seen, last_seen, fetches FROM l WHERE k = 1
"""

SECTION_CHANGE_REPORT_SQL = f"""
WITH f AS ({_FLAT}),
s AS (SELECT article_id, section, min({{'r': requested_at, 'p': page_id, 'o': pos}}) AS first,
             max(requested_at) AS last
      FROM f WHERE section IS NOT NULL GROUP BY article_id, section)
SELECT article_id, count(*) AS sections, list(section ORDER BY first) AS section_order,
       min(first.r) AS first_fetch, max(last) AS last_fetch
FROM s GROUP BY article_id HAVING count(*) > 1
"""

REFETCH_PLAN_SQL = f"""
WITH s AS ({FEED_SCAN_SQL}), v AS ({_PAGES}),
n AS (SELECT s.*, CASE WHEN json_type(v.j, '$.response.pages') IN ('UBIGINT', 'BIGINT')
                       THEN CAST(json_extract(v.j, '$.response.pages') AS BIGINT) END AS of FROM s JOIN v USING (page_id)),
w AS (SELECT window_id, arg_max(of, (requested_at, page_id)) AS of FROM n WHERE problem IS NULL AND of > 0 GROUP BY window_id),
e AS (SELECT f.*, CAST(unnest(range(1, coalesce(w.of, 1) + 1)) AS INTEGER) AS page_no FROM fetch_windows f LEFT JOIN w USING (window_id))
SELECT e.window_id, e.page_no, e.from_date, e.to_date, e.page_size,
       (SELECT count(*) FROM n WHERE n.window_id = e.window_id AND n.page_no = e.page_no) AS attempts,
       (SELECT arg_max(problem, (requested_at, page_id)) FROM n WHERE n.window_id = e.window_id AND n.page_no = e.page_no) AS last_problem
FROM e WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.window_id = e.window_id AND n.page_no = e.page_no AND n.problem IS NULL)
"""

MESSAGE_LINEAGE_SQL = f"""
WITH f AS (SELECT * FROM ({_FLAT}) WHERE article_id IS NOT NULL),
x AS ({DECODED_RECORDS_SQL}),
place AS (SELECT article_id, page_id, pos FROM f
          QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY requested_at DESC, page_id DESC, pos) = 1),
t AS (SELECT text, min(article_id) AS article_id
      FROM (SELECT headline || ' ' || body AS text, article_id FROM f UNION ALL SELECT headline || body, article_id FROM f)
      WHERE text IS NOT NULL GROUP BY text),
m AS (SELECT x.topic, x.topic_partition, x.record_offset, coalesce(k.article_id, t.article_id) AS article_id,
             CASE WHEN k.article_id IS NOT NULL THEN 'key' WHEN t.article_id IS NOT NULL THEN 'text' END AS matched_by
      FROM x LEFT JOIN place k ON encode(CAST(k.article_id AS VARCHAR)) = x.key LEFT JOIN t ON t.text = x.text AND x.text <> '')
SELECT m.*, place.page_id, place.pos FROM m LEFT JOIN place USING (article_id)
"""
