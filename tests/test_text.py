"""Text expressions: tokens, stop words, headings, ASCII stripping, composing."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from newsflow.functions import text as ft


def test_stop_words_are_the_181_english_words(spark):
    assert len(ft.STOP_WORDS) == 181
    assert ft.STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_fixture_cases(spark):
    rows = [(1, "A  b, "), (2, " a"), (3, ""), (4, "  "), (5, "x\ty\r\nz"), (6, "Été\u000bNews")]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: r.t for r in df.select("id", ft.tokens("text").alias("t")).collect()}
    assert got[1] == ["a", "", "b,"]
    assert got[2] == ["", "a"]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["x", "y", "", "z"]
    assert got[6] == ["été", "news"]


def test_tokens_match_mllib_tokenizer(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/news_corpus.parquet").where("text is not null")
    mine = corpus.select("line_no", ft.tokens("text").alias("mine"))
    mllib = Tokenizer(inputCol="text", outputCol="words").transform(corpus).select("line_no", "words")
    diff = mine.join(mllib, "line_no").where(F.col("mine") != F.col("words"))
    assert diff.count() == 0


def test_stop_word_removal_is_case_insensitive_whole_tokens(spark):
    df = spark.createDataFrame([(["The", "the.", "b'the", "", "News", "AND"],)], "w array<string>")
    assert df.select(ft.drop_stop_words("w")).first()[0] == ["the.", "b'the", "", "News"]


def test_heading_cases(spark):
    cases = [
        ("Tide tables: spring edition", "Tide tables"),
        ("Café prices rise, again", "Café prices rise"),
        ("left||right", "left"),
        ("“Quoted” start", "Quoted"),
        ("", "NA"),
        (None, "NA"),
        ("!!! ???", "NA"),
        ("It's $5 + tax? yes. done", "It's $5 + tax? yes"),
        ("under_score  two  ", "under_score  two"),
    ]
    df = spark.createDataFrame(cases, "text string, want string")
    got = df.select(ft.heading("text").alias("h"), "want").collect()
    assert [r.h for r in got] == [r.want for r in got]


def test_strip_non_ascii_is_idempotent(spark):
    df = spark.createDataFrame([("Café “x”\r\nété",), (None,)], "t string")
    once = df.select(ft.strip_non_ascii("t").alias("t"))
    twice = once.select(ft.strip_non_ascii("t").alias("t"))
    assert [r.t for r in once.collect()] == ["Caf x\r\nt", None]
    assert once.collect() == twice.collect()


def test_compose_text_leaves_out_null_parts(spark):
    df = spark.createDataFrame([("H", "B"), ("H", None), (None, "B"), (None, None), ("", "B")], "h string, b string")
    got = [r[0] for r in df.select(ft.compose_text("h", "b")).collect()]
    assert got == ["H B", "H", "B", "", " B"]
    fused = [r[0] for r in df.select(ft.compose_text("h", "b", "")).collect()]
    assert fused[0] == "HB"


def test_tokens_keep_unicode_line_separators_as_text(spark):
    df = spark.createDataFrame([("a \u2028",)], "t string")
    assert df.select(ft.tokens("t")).first()[0] == ["a", "\u2028"]


def test_custom_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(["Reuters", "news", "REUTERS"],)], "w array<string>")
    assert df.select(ft.drop_stop_words("w", ["Reuters"])).first()[0] == ["news"]
    assert df.select(ft.drop_stop_words("w", [])).first()[0] == ["Reuters", "news", "REUTERS"]
