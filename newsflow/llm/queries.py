"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import alignment, bpe, embeddings, html, packing, passages, privacy, quality, search, similarity, toxicity, warc
from newsflow.sources.tables import read_table

#: Rows with this remainder of crc32(doc_id) by FOLDS are held out of training.
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return html.extract(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def byte_pair_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    tokens = bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = bpe.round_trip(read_table(spark, tables, "documents"), tokens)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen the held-out labels."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def private_data_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return privacy.replace(read_table(spark, tables, "documents").select("doc_id", "text"), key="documents")


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embeddings.near_duplicates(read_table(spark, tables, "embeddings"))


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    rows = quality.ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    rows = rows.withColumn("base_failed", ~quality.passes("base")).withColumn("kept", quality.passes("v1"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "failed")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    tokenizer = packing.read_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(read_table(spark, tables, "documents"), tokenizer, end_id=2)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets have a Jaccard index of 0.85 or more."""
    return similarity.similar_groups(read_table(spark, tables, "documents"), width=4, percent=85)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What archives of all pages hold when read back; equal payloads are stored once."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    response = F.col("record_type") == "response"
    return warc.round_trip(read_table(spark, tables, "pages")).select(
        page("record_id").alias("page_id"), F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("bigint").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are."""
    model = spark.read.format("binaryFile").load(tokenizer_file("piece_bpe_32k.model")).select("content").first()[0]
    definition = packing.read_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    return alignment.align(read_table(spark, tables, "documents"), definition, bytes(model))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=50)


def unrepeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    rows = passages.remove_repeated(read_table(spark, tables, "documents"), length=200)
    return rows.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
