"""Repair the archived corpus: printed bytes back to text, and missing section codes filled in.

An old archiver stored texts the way a byte string is printed: ``b'...'`` with escapes.  Here
each escape or run of plain characters becomes hexadecimal, which joined and read as bytes
gives the text back; all of it are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import heading
from newsflow.functions.vectors import vector_max
from newsflow.operators.codes import category_lookup
from newsflow.plans.features import FeatureBundle
from newsflow.plans.models import predict
from newsflow.sources.csv import csv_write

RESTORED, BROKEN, KEPT = "restored", "broken", "kept"
#: The escapes of a printed byte string, and the byte that each short one stands for.
ESCAPE = r"""\\(?:[\\'"nrt]|x[0-9a-fA-F]{2})"""
SHORT = {"\\\\": "5C", "\\'": "27", '\\"': "22", "\\n": "0A", "\\r": "0D", "\\t": "09"}


def is_printed(text: Column) -> Column:
    return text.startswith("b'") | text.startswith('b"')


def printed_text(text: Column) -> Column:
    """The text that a printed byte string stands for; null if it is cut off, malformed or not UTF-8."""
    closed = (F.length(text) >= 3) & (F.right(text, F.lit(1)) == F.substring(text, 2, 1))
    inner = F.substring(text, F.lit(3), F.length(text) - 3)
    sound = F.instr(F.regexp_replace(inner, ESCAPE, ""), "\\") == 0

    def as_hex(piece: Column) -> Column:
        out = F.when(piece.startswith("\\x"), F.substring(piece, 3, 2))
        for escape, byte in SHORT.items():
            out = out.when(piece == escape, F.lit(byte))
        return out.otherwise(F.hex(F.encode(piece, "UTF-8")))

    pieces = F.regexp_extract_all(inner, F.lit(ESCAPE + r"|[^\\]+"), F.lit(0))
    decoded = F.unhex(F.array_join(F.transform(pieces, as_hex), "")).cast("string")
    return F.when(closed & sound & F.is_valid_utf8(decoded), decoded)


def repaired_rows(corpus: DataFrame) -> DataFrame:
    """``(line_no, code, heading, text, status)``: printed texts restored once, with a new heading."""
    printed = F.coalesce(is_printed(F.col("text")), F.lit(False))
    rows = corpus.select("line_no", "code", "heading", "text", F.when(printed, printed_text(F.col("text"))).alias("plain"), printed.alias("printed"))
    restored = F.col("plain").isNotNull()
    return rows.select(
        "line_no", "code", F.when(restored, heading("plain")).otherwise(F.col("heading")).alias("heading"), F.coalesce("plain", "text").alias("text"),
        F.when(restored, RESTORED).when(F.col("printed"), BROKEN).otherwise(KEPT).alias("status"),
    )


def corpus_repair(corpus: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Entry point: write the repaired corpus as headerless CSV and set broken rows aside."""
    rows = repaired_rows(corpus)
    csv_write(rows.where(F.col("status") != BROKEN), target)
    rows.where(F.col("status") == BROKEN).write.parquet(quarantine)
    return rows


def filled_codes(corpus: DataFrame, bundle: FeatureBundle, model, categories: DataFrame) -> DataFrame:
    """``(line_no, code, category, source, probability)`` for every row with a text but no code.

    The most frequent code of the rows with exactly the same text counts, ties by the smaller
    one; without any, the model's prediction.  Texts meet by their SHA-256 digests.
    """
    texts = corpus.where(F.col("text").isNotNull()).withColumn("digest", F.sha2("text", 256))
    votes = texts.where(F.col("code").isNotNull()).groupBy("digest", "code").agg(F.count(F.lit(1)).alias("n"))
    votes = votes.groupBy("digest").agg(F.max_by("code", F.struct("n", -F.col("code"))).alias("copied"))
    gaps = texts.where(F.col("code").isNull())
    known = gaps.select("line_no", "digest").join(votes, "digest").select("line_no", F.col("copied").alias("code"), F.lit("copy").alias("source"), F.lit(None).cast("double").alias("probability"))
    rest = gaps.join(votes, "digest", "left_anti").select("line_no", "text", "code")
    guessed = predict({"nb": model}, bundle.transform(rest)).select(
        "line_no", bundle.code_of("nb_prediction").alias("code"), F.lit("model").alias("source"), vector_max("nb_probability").alias("probability")
    )
    return category_lookup(known.unionByName(guessed), categories).select("line_no", "code", "category", "source", "probability")


def code_backfill(corpus: DataFrame, bundle: FeatureBundle, model, categories: DataFrame, target: str) -> DataFrame:
    """Entry point: write the whole corpus with missing codes filled in; returns what was filled.

    ``filled_by`` is null for rows that are as they were.
    """
    filled = filled_codes(corpus, bundle, model, categories)
    more = filled.select("line_no", F.col("code").alias("found"), F.col("source").alias("filled_by"))
    whole = corpus.join(more, "line_no", "left").withColumn("code", F.coalesce("code", "found")).drop("found")
    whole.write.parquet(target)
    return filled
