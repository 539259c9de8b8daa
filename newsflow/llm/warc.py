"""Write web pages as WARC archives and read archives back, whatever their payloads hold.

Spark's text source splits archives of any size at the record magic, which a payload may
hold too.  So every piece after a magic is only a candidate: its header says where the
record after it starts.  Within a block, runs of candidates that lead to one another are
contracted.  From the start of each file, pointer jumping over the runs then keeps what
can be reached; magic inside a payload is stepped over, and that payload is put together
again from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.operators.joins import bounded_broadcast
from newsflow.session import store, work_dir

MAGIC = "WARC/1.0\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Smaller payloads are always stored in full.
LEAST_SHARED = 1000
#: Digests of repeated payloads, and pieces of records that hold the magic, are broadcast up to this number.
BROADCAST_ROWS = 1_000_000


def write(pages: DataFrame, path: str) -> None:
    """One record per row of ``pages (page_id, url, html)`` in text files below ``path``.

    Of the pages with equal payloads of at least LEAST_SHARED bytes the one with the largest page_id
    is a response and the others revisit it.  A null html is an empty payload; a null url
    leaves the target out.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("n", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.where(F.col("n") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    same = bounded_broadcast(same.where("copies > 1").select("digest", "first"), BROADCAST_ROWS)
    rows = rows.join(same, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    named = lambda id_: F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), named(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), named(F.col("first")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("Payload-Length: "), F.col("n").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    rows.select(F.concat(header, F.lit("\r\n\r\n"), block, F.lit("\r\n\r")).alias("value")).write.text(path)  # the writer adds \n


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block, i, at, run, raw)``: what follows each magic, numbered and placed within its block."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("raw"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, i, at, first, after = None, 0, 0, 0, -1
        for batch in batches:
            out = []
            for file, block, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if where != (file, block):
                    where, i, at, after = (file, block), 0, 0, -1
                need = record_length(raw)
                if at != after:
                    first = i
                after = at + need + len(MAGIC) if need is not None else -1
                out.append((i, at, first, need, len(raw)))
                i, at = i + 1, at + len(raw) + len(MAGIC)
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), batch.column(2)],
                ["file", "block", "i", "at", "run", "need", "size", "raw"],
            )

    return rows.mapInArrow(run, "file string, block bigint, i bigint, at bigint, run bigint, need bigint, size bigint, raw binary")


def record_length(raw: bytes) -> int | None:
    """Bytes from after the magic to the next record, by the header; None if there is no valid one."""
    head, mark, _ = raw.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n") if mark else ():
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length" and value.strip().isdigit():
            return len(head) + 4 + int(value) + 4
    return None


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, refers_to, digest, payload_length, payload)`` of every record below ``path``."""
    pieces = store(_pieces(spark, path), "pieces")
    spans = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("span"))
    base = F.coalesce(F.sum("span").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    based = spans.withColumn("base", base - len(MAGIC)).drop("span")
    placed = pieces.drop("raw").join(based, ["file", "block"]).withColumn("start", F.col("base") + F.col("at"))
    placed = store(placed.withColumn("next", F.col("start") + len(MAGIC) + F.col("need")), "candidates")
    run = F.struct("block", "run").alias("node")
    last = placed.groupBy("file", run).agg(F.max_by("next", "i").alias("next"))
    jumps = store(last.join(placed.select("file", F.col("start").alias("next"), F.struct("block", "run").alias("to"), F.col("start").alias("entry")), ["file", "next"]).select("file", "node", "to", "entry"), "jumps")
    reached = placed.where("start = 0").select("file", run, F.col("start").alias("entry"))
    known = -1
    while True:  # each round doubles how far a jump leads
        reached = store(reached.unionByName(
            reached.select("file", "node").join(jumps, ["file", "node"]).select("file", F.col("to").alias("node"), "entry")
        ).groupBy("file", "node").agg(F.min("entry").alias("entry")), "reached")
        if (now := reached.count()) == known:
            break
        known = now
        onward = jumps.select("file", F.col("node").alias("from"), F.col("to").alias("node"))
        jumps = store(onward.join(jumps, ["file", "node"]).select("file", F.col("from").alias("node"), "to", "entry"), "jumps")
    records = placed.withColumn("node", F.struct("block", "run")).join(reached, ["file", "node"]).where("start >= entry and need is not null")
    # Pieces inside a record belong to it: the last record start at or before each piece.
    starts = records.select("file", "block", "i", F.lit(True).alias("record"))
    owner = F.last(F.when(F.col("record"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    owned = placed.join(starts, ["file", "block", "i"], "left").withColumn("owner", owner).select("file", "block", "i", "owner", "start")
    # A record without magic inside is one piece and stays where it is; only the others are moved.
    pieces_of = F.count(F.lit(1)).over(Window.partitionBy("file", "owner"))
    rest = store(owned.withColumn("n", pieces_of).where("owner is null or n > 1").drop("n"), "several")
    rest = bounded_broadcast(rest, BROADCAST_ROWS)
    place = ["file", "block", "i"]
    cut = lambda raw, need: F.substring(raw, F.lit(1), need.cast("int") - 4).cast("string").alias("record")
    single = pieces.select(*place, "need", "raw").join(rest, place, "left_anti").select(cut(F.col("raw"), F.col("need")))
    several = pieces.select(*place, "need", "raw").join(rest.where("owner is not null"), place).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "raw", "need"))).alias("parts")
    )
    raw = F.aggregate("parts", F.lit(None).cast("binary"), lambda a, p: F.when(a.isNull(), p["raw"]).otherwise(F.concat(a, F.lit(MAGIC.encode()), p["raw"])))
    record = single.unionByName(several.select(cut(raw, F.col("parts")[0]["need"])))
    head = F.substring_index("record", "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract(F.col("head"), rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    return record.withColumn("head", head).select(
        field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("record_type"), field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"), field("Payload-Length").cast("bigint").alias("payload_length"),
        F.substring(F.col("record"), F.length("head") + 5 + len(HTTP), F.length("record")).alias("payload"),
    )


def round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to fresh archives in the shared work folder and read them back."""
    path = f"{work_dir(pages.sparkSession, 'archives')}/warc"
    write(pages, path)
    return read(pages.sparkSession, path)
