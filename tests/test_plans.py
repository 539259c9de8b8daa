"""Physical plans: the data path stays in the JVM and scans read only what they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsflow.jobs import corpus, feed, messages, models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, with every expression written out in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_on_the_data_path(spark, sf001):
    for query in (models.nb_predict, models.compare_models, models.tf_idf, feed.feed_flatten,
                  messages.decode_messages, corpus.top_terms_per_section, corpus.near_duplicate_pairs):
        plan = _plan(query(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(messages.decode_messages(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,topic_partition:int,record_offset:bigint>" in plan
    plan = _plan(models.hashing_tf(spark, sf001))
    assert "IsNotNull(text)" in plan and "key" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_feed_payload_is_parsed_once(spark, sf001):
    for query in (feed.feed_flatten, feed.feed_scan, feed.newest_per_window, feed.feed_page_audit):
        plan = _plan(query(spark, sf001))
        assert plan.count("parseJson") == 1, query.__name__


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    for query in (feed.newest_per_window, corpus.top_terms_per_section):
        plan = _plan(query(spark, sf001))
        assert "WindowGroupLimit" in plan, query.__name__
