"""From raw documents to packed training sequences, one operator after another.

Each stage gets what the stage before kept, written as Parquet and read again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import packing, privacy, quality, queries, similarity, toxicity
from newsflow.operators.joins import bounded_broadcast
from newsflow.session import store
from newsflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the current quality policy.

    The optimizer would move a filter on computed columns below them and so evaluate the
    measurements once more for each of their uses.  It moves none past a row number that
    the filter reads too.  Null and empty texts have no words and are judged as such.
    """
    measured, row = (next(n for i in count() if (n := f"{name}_{i}") not in docs.columns) for name in ("measured", "row"))
    ledger = quality.ledger(docs.withColumn(measured, docs["text"]), measured).withColumn(row, F.monotonically_increasing_id())
    return ledger.where(quality.passes("v1") & (F.col(row) >= 0)).select(docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = read_table(spark, tables, "labels").where(~queries.held_out())
    model = toxicity.train(read_table(spark, tables, "documents"), labels)
    return toxicity.filtered(docs, model, queries.THRESHOLD)


def different_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = store(similarity.similar_groups(docs), "groups")
    first = bounded_broadcast(groups.where("doc_id = component_id").select("doc_id"), similarity.BROADCAST_ROWS)
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def anonymous_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return privacy.replace(docs, key="documents")


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of the remaining documents stands in the training sequences."""
    tokenizer = packing.read_tokenizer(spark, queries.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(docs, tokenizer, end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", different_documents),
    ("personal data", anonymous_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
