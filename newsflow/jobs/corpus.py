"""Queries over the archived corpus: text functions, profiles, splits and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import text as ft
from newsflow.operators import codes, profile, similarity
from newsflow.plans import repair
from newsflow.plans.features import train_test_split as split_rows
from newsflow.sources.csv import csv_scan as scan_csv
from newsflow.sources.csv import csv_write
from newsflow.sources.tables import read_table
from newsflow.session import work_dir


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "news_corpus")


def strip_non_ascii(spark: SparkSession, tables: str) -> DataFrame:
    return _corpus(spark, tables).select("line_no", ft.strip_non_ascii("text").alias("text_ascii"))


def extract_heading(spark: SparkSession, tables: str) -> DataFrame:
    return _corpus(spark, tables).select("line_no", ft.heading("text").alias("heading"))


def category_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return codes.category_lookup(
        _corpus(spark, tables).select("line_no", "code"), read_table(spark, tables, "section_names")
    )


def describe_corpus(spark: SparkSession, tables: str) -> DataFrame:
    return profile.describe_corpus(_corpus(spark, tables))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.class_counts(_corpus(spark, tables)).select("code", F.col("rows").cast("bigint"))


def corpus_preview(spark: SparkSession, tables: str) -> DataFrame:
    return profile.corpus_preview(_corpus(spark, tables), n=20, width=20)


def token_count(spark: SparkSession, tables: str) -> DataFrame:
    return profile.token_count(_corpus(spark, tables))


def article_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return profile.article_length_quantiles(_corpus(spark, tables))


def top_terms_per_section(spark: SparkSession, tables: str) -> DataFrame:
    return profile.top_terms_per_section(_corpus(spark, tables), k=10)


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    return split_rows(_corpus(spark, tables)).select("line_no", "bucket", "split")


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.split_counts(_corpus(spark, tables))


def split_overlap_report(spark: SparkSession, tables: str) -> DataFrame:
    return profile.split_overlap_report(_corpus(spark, tables))


def corpus_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return profile.corpus_duplicates(_corpus(spark, tables))


def near_duplicate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    work_dir(spark, "pairs")  # makes sure a checkpoint folder exists
    return similarity.near_duplicate_pairs(_corpus(spark, tables), threshold=0.8)


def duplicate_clusters(spark: SparkSession, tables: str) -> DataFrame:
    work_dir(spark, "clusters")  # makes sure a checkpoint folder exists for the rounds
    return similarity.duplicate_clusters(_corpus(spark, tables), threshold=0.8)


def corpus_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as headerless CSV files, then read them back in the same dialect."""
    folder = work_dir(spark, "corpus-csv")
    csv_write(_corpus(spark, tables), folder, mode="overwrite")
    return scan_csv(spark, folder)


def corpus_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Texts stored as printed bytes restored; the repaired corpus as CSV, broken rows set aside."""
    work = work_dir(spark, "repair")
    return repair.corpus_repair(read_table(spark, tables, "news_corpus"), f"{work}/corpus", f"{work}/broken")


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each statement reads the tables as views named after them and states what the query
# of the same name returns; tests compare the two.

# Whitespace characters that separate tokens, as a DuckDB character-class body.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

STRIP_NON_ASCII_SQL = """
SELECT line_no, regexp_replace(text, '[^\\x00-\\x7F]', '', 'g') AS text_ascii FROM news_corpus
"""

EXTRACT_HEADING_SQL = """
SELECT line_no,
       coalesce(nullif(rtrim(regexp_extract(text, '[\\p{L}\\p{N}_][\\p{L}\\p{N}_ ''$+?]*'), ' '), ''), 'NA')
         AS heading
FROM news_corpus
"""

CATEGORY_LOOKUP_SQL = """
SELECT c.line_no, c.code, s.category FROM news_corpus c LEFT JOIN section_names s ON c.code = s.code
"""

DESCRIBE_CORPUS_SQL = """
SELECT 'code' AS column_name, count(code) AS count, avg(code) AS mean, stddev_samp(code) AS stddev,
       CAST(min(code) AS VARCHAR) AS min, CAST(max(code) AS VARCHAR) AS max FROM news_corpus
UNION ALL
SELECT 'heading', count(heading), NULL, NULL, min(heading), max(heading) FROM news_corpus
UNION ALL
SELECT 'text', count(text), NULL, NULL, min(text), max(text) FROM news_corpus
"""

CLASS_COUNTS_SQL = """
SELECT code, count(*) AS rows FROM news_corpus GROUP BY code
"""

CORPUS_PREVIEW_SQL = """
SELECT line_no, code, substring(heading, 1, 20) AS heading, substring(text, 1, 20) AS text
FROM news_corpus ORDER BY line_no LIMIT 20
"""

TOKEN_COUNT_SQL = f"""
WITH t AS (
  SELECT line_no, lower(text) AS s, rtrim(lower(text), {_WS}) AS r FROM news_corpus WHERE text IS NOT NULL
)
SELECT line_no,
       CAST(CASE WHEN s <> '' AND r = '' THEN 0
                 ELSE length(r) - length(regexp_replace(r, '[ \\t\\n\\x0B\\f\\r]', '', 'g')) + 1 END AS INTEGER)
         AS tokens
FROM t
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT line_no, CAST(CAST(('0x' || substr(md5('100:' || text), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('100:' || text), 1, 8)) AS BIGINT) % 100 >= 80
            THEN 'test' ELSE 'train' END AS split
FROM news_corpus WHERE text IS NOT NULL
"""

SPLIT_COUNTS_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}), r AS (SELECT s.split, c.code, c.text FROM s JOIN news_corpus c USING (line_no))
SELECT k.split, count(r.split) AS rows, count(r.code) AS labelled, count(DISTINCT r.text) AS distinct_texts
FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN r ON r.split = k.split GROUP BY k.split
"""

CORPUS_DUPLICATES_SQL = """
SELECT min(line_no) AS first_line_no, count(*) AS copies, count(DISTINCT code) AS codes,
       count(DISTINCT code) > 1 AS conflict
FROM news_corpus WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
"""

SPLIT_OVERLAP_REPORT_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
r AS (
  SELECT s.split, trim(regexp_replace(lower(c.text), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS norm
  FROM s JOIN news_corpus c USING (line_no)
),
g AS (SELECT norm, count(*) FILTER (WHERE split = 'train') AS tr, count(*) FILTER (WHERE split = 'test') AS te
      FROM r GROUP BY norm)
SELECT 'train' AS split, sum(tr) AS rows, count(*) FILTER (WHERE tr > 0) AS distinct_norm,
       sum(CASE WHEN te > 0 THEN tr ELSE 0 END) AS shared_rows,
       CASE WHEN sum(tr) > 0 THEN sum(CASE WHEN te > 0 THEN tr ELSE 0 END) / sum(tr) ELSE 0 END AS shared_share
FROM g
UNION ALL
SELECT 'test', sum(te), count(*) FILTER (WHERE te > 0), sum(CASE WHEN tr > 0 THEN te ELSE 0 END),
       CASE WHEN sum(te) > 0 THEN sum(CASE WHEN tr > 0 THEN te ELSE 0 END) / sum(te) ELSE 0 END
FROM g
"""

CORPUS_CSV_EXPORT_SQL = """
SELECT code, heading, text FROM news_corpus
"""

CORPUS_REPAIR_SQL = r"""
WITH p AS (SELECT *, text LIKE 'b''%' OR text LIKE 'b"%' AS printed, substr(text, 3, greatest(length(text) - 3, 0)) AS inside FROM news_corpus),
q AS (SELECT *, printed AND length(text) >= 3 AND right(text, 1) = substr(text, 2, 1)
             AND NOT contains(regexp_replace(inside, '\\(?:[\\''"nrt]|x[0-9a-fA-F]{2})', '', 'g'), '\') AS sound FROM p),
h AS (SELECT *, CASE WHEN sound THEN list_transform(
               regexp_extract_all(inside, '\\(?:[\\''"nrt]|x[0-9a-fA-F]{2})|[^\\]+'),
               lambda e: CASE WHEN starts_with(e, '\x') THEN substr(e, 3, 2)
                              WHEN starts_with(e, '\') THEN CASE substr(e, 2, 1) WHEN 'n' THEN '0A' WHEN 'r' THEN '0D' WHEN 't' THEN '09' ELSE hex(substr(e, 2, 1)) END
                              ELSE hex(encode(e)) END) END AS pieces FROM q),
d AS (SELECT *, try(decode(unhex(coalesce(array_to_string(pieces, ''), '')))) AS plain FROM h)
SELECT line_no, code,
       CASE WHEN sound AND plain IS NOT NULL
            THEN coalesce(nullif(rtrim(regexp_extract(plain, '[\p{L}\p{N}_][\p{L}\p{N}_ ''$+?]*'), ' '), ''), 'NA') ELSE heading END AS heading,
       CASE WHEN sound AND plain IS NOT NULL THEN plain ELSE text END AS text,
       CASE WHEN sound AND plain IS NOT NULL THEN 'restored' WHEN printed THEN 'broken' ELSE 'kept' END AS status
FROM d
"""
