"""Queries over topic records and the corpus encoded as records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import messages as msgops
from newsflow.session import work_dir
from newsflow.sources import topics
from newsflow.sources.tables import read_table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "messages")


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.decode_messages(_records(spark, tables))


def clean_codes(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.clean_codes(_records(spark, tables))


def encode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.encode_messages(read_table(spark, tables, "news_corpus"))


def message_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.message_quality_report(_records(spark, tables))


def late_messages(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.late_messages(_records(spark, tables))


def section_drift(spark: SparkSession, tables: str) -> DataFrame:
    return msgops.section_drift(read_table(spark, tables, "news_corpus"), _records(spark, tables))


def topic_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many records each running stream was behind, per trigger and topic partition."""
    return msgops.topic_lag_report(read_table(spark, tables, "trigger_offsets"), _records(spark, tables))


def topic_write(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the corpus, encoded as records, to a topic folder and read the topic back."""
    target = work_dir(spark, "topic")
    records = msgops.encode_messages(read_table(spark, tables, "news_corpus"))
    topics.topic_write(records, target, "corpus", partitions=4, order_by=["line_no"], batch_id="corpus")
    return topics.read_topic(spark, target).select("key", "value", "topic")


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each statement reads the tables as views named after them and states what the query
# of the same name returns; tests compare the two.

DECODED_RECORDS_SQL = """
WITH v AS (SELECT topic, topic_partition, record_offset, key, value, record_time,
                  try(decode(value)) AS s FROM messages),
p AS (SELECT *, instr(s, '||') AS pos FROM v),
d AS (
  SELECT *, CASE WHEN pos > 0 THEN substr(s, 1, pos - 1) END AS raw_code,
            CASE WHEN pos > 0 THEN substr(s, pos + 2) END AS text
  FROM p
),
c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(raw_code), '[+-]?[0-9]+')
                 THEN try_cast(trim(raw_code) AS INTEGER) END AS code
  FROM d
)
SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN s IS NULL THEN 'invalid_utf8'
               WHEN pos = 0 THEN 'no_separator' WHEN code IS NULL THEN 'bad_code' END AS problem
FROM c
"""

DECODE_MESSAGES_SQL = f"""
WITH x AS ({DECODED_RECORDS_SQL})
SELECT topic, topic_partition, record_offset, code, text, problem FROM x
"""

CLEAN_CODES_SQL = f"""
WITH x AS ({DECODED_RECORDS_SQL})
SELECT topic, topic_partition, record_offset, raw_code,
       CASE WHEN regexp_replace(raw_code, '[^0-9]', '', 'g') <> ''
            THEN try_cast(regexp_replace(raw_code, '[^0-9]', '', 'g') AS INTEGER) END AS code
FROM x WHERE raw_code IS NOT NULL
"""

ENCODE_MESSAGES_SQL = """
SELECT line_no, encode(CAST(line_no AS VARCHAR)) AS key,
       encode(coalesce(CAST(code AS VARCHAR), '') || '||' || text) AS value
FROM news_corpus WHERE text IS NOT NULL
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
WITH x AS ({DECODED_RECORDS_SQL})
SELECT topic, coalesce(problem, 'ok') AS problem, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(DISTINCT value) AS distinct_values, min(record_time) AS first_time, max(record_time) AS last_time
FROM x GROUP BY topic, coalesce(problem, 'ok')
"""

LATE_MESSAGES_SQL = """
WITH h AS (
  SELECT topic, topic_partition, record_offset, record_time,
         max(record_time) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM messages
)
SELECT topic, topic_partition, record_offset, record_time, high_time,
       CAST(floor((epoch_us(high_time) - epoch_us(record_time)) / 1000000) AS BIGINT) AS lateness_s
FROM h WHERE high_time > record_time
"""

SECTION_DRIFT_SQL = f"""
WITH x AS ({DECODED_RECORDS_SQL}),
c AS (SELECT code, count(*) AS n FROM news_corpus WHERE code IS NOT NULL GROUP BY code),
s AS (SELECT code, count(*) AS n FROM x WHERE topic = 'news-score' AND problem IS NULL GROUP BY code),
j AS (SELECT coalesce(c.code, s.code) AS code, coalesce(c.n, 0) AS cn, coalesce(s.n, 0) AS sn
      FROM c FULL OUTER JOIN s ON c.code = s.code)
SELECT code, cn / sum(cn) OVER () AS corpus_share, sn / sum(sn) OVER () AS stream_share,
       sn / sum(sn) OVER () - cn / sum(cn) OVER () AS delta
FROM j
"""

TOPIC_WRITE_SQL = """
SELECT encode(CAST(line_no AS VARCHAR)) AS key, encode(coalesce(CAST(code AS VARCHAR), '') || '||' || text) AS value,
       'corpus' AS topic
FROM news_corpus WHERE text IS NOT NULL
"""

TOPIC_LAG_REPORT_SQL = """
SELECT t.*, CASE WHEN newest_offset IS NOT NULL THEN (
         SELECT count(*) FROM messages m WHERE m.topic = t.topic AND m.topic_partition = t.topic_partition
         AND m.record_offset > t.done_offset AND m.record_offset <= t.newest_offset) END AS records_behind
FROM trigger_offsets t
"""
