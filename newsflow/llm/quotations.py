"""Rebuild conversations from messages that quote one another.

A reply names its original only by quoting it.  Each message is cut into passages, runs
of lines of one quote level between blank lines; a quoted passage is then joined by its
hash to a message that says the same in its own words.  Hashes of single passages still
match when a reply quotes only part of a message, nests quotes or wraps lines anew.  Where
several messages say the same, the rest of the quote tells them apart.

One row per distinct passage is joined to the quotes, and the messages that share one are
searched in ranges of ids for the last before the reply, so a phrase that everybody uses
makes neither all pairs nor one large group.  The way to the first message of a conversation is found by doubling steps, so
a long thread is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import store

#: Leading quote signs of a line; their number is the line's quote level.
QUOTE = r"^[ >]*>"
#: A line that introduces the quote below it, as mail programs write it.
ATTRIBUTION = r"(?:wrote|writes|schrieb|a écrit|escribió)\s*:$"
#: Holders of one passage are searched in ranges of two to this power of messages.
RANGE_BITS = 8


def _lines(text: str) -> Column:
    """Lines as ``(level, words, raw)``; words have no quote signs and single blanks."""
    def line(raw: Column) -> Column:
        level = F.length(F.replace(F.regexp_extract(raw, QUOTE, 0), F.lit(" "), F.lit("")))
        words = F.trim(F.regexp_replace(F.regexp_replace(raw, QUOTE, ""), r"\s+", " "))
        return F.struct(level.alias("level"), words.alias("words"), raw.alias("raw"))

    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"\r\n|[\n\r]"), line)


def _introduces(line: Column, i: Column) -> Column:
    """Whether line ``i`` of ``_lines`` only introduces the deeper quote that follows it."""
    return line.words.rlike(ATTRIBUTION) & F.coalesce(F.get("_lines", i + 1).level > line.level, F.lit(False))


def passages(messages: DataFrame, id: str = "message_id", text: str = "text") -> DataFrame:
    """``(id, level, key, size)`` for every passage; level 0 is the writer's own words."""
    lines = messages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("_text")).select("id", _lines("_text").alias("_lines"))
    plain = lines.select("id", F.transform("_lines", lambda x, i: F.struct(x.level.alias("level"), F.when(_introduces(x, i), "").otherwise(x.words).alias("words"))).alias("_lines"))

    def start(line: Column, i: Column) -> Column:
        before = F.get("_lines", i - 1)
        goes_on = F.coalesce((before.words != "") & (before.level == line.level), F.lit(False))
        return F.when((line.words != "") & ~goes_on, i)

    def passage(at: Column, k: Column) -> Column:
        end = F.coalesce(F.get("_starts", k + 1), F.size("_lines"))
        words = F.transform(F.slice("_lines", at + 1, end - at), lambda x: x.words)
        return F.struct(F.get("_lines", at).level.alias("level"), F.trim(F.array_join(words, " ")).alias("words"))

    starts = plain.withColumn("_starts", F.array_compact(F.transform("_lines", start)))
    found = starts.select("id", F.explode(F.transform("_starts", passage)).alias("p"))
    return found.select("id", "p.level", F.unhex(F.md5("p.words")).alias("key"), F.length("p.words").alias("size"))


def _contexts(items: DataFrame) -> DataFrame:
    """``(id, anchor, mark)``: marks of each passage around an anchor and of all down to each level.

    Two messages share the mark of a level when all their passages down to it agree.
    """
    single = items.distinct().withColumn("mark", F.xxhash64("level", "key"))
    down = Window.partitionBy("id", "anchor").orderBy("level")
    levels = single.groupBy("id", "anchor", "level").agg(F.bit_xor("mark").alias("_all"))
    whole = levels.select("id", "anchor", F.xxhash64(F.lit("all"), "level", F.bit_xor("_all").over(down)).alias("mark"))
    return single.select("id", "anchor", "mark").unionByName(whole)


def _latest_before(asks: DataFrame, holds: DataFrame) -> DataFrame:
    """``(id, anchor, held)``: for each mark asked for, the last message before ``id`` that has it.

    The messages of one mark are searched in ranges of ids; the last one of each range is
    handed on to the ranges after it.
    """
    mark = ["anchor", "mark"]
    both = asks.withColumn("held", F.lit(None).cast(holds.schema["id"].dataType)).unionByName(holds.withColumn("held", F.col("id")))
    # Nulls sort first, so a message never finds itself.
    near = Window.partitionBy(*mark, "range").orderBy("id", "held").rowsBetween(Window.unboundedPreceding, 0)
    here = both.withColumn("near", F.last("held", ignorenulls=True).over(near)).where("held is null").drop("held")
    before = Window.partitionBy(*mark).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*mark, "range").agg(F.max("held").alias("end"))
    far = ends.select(*mark, "range", F.last("end", ignorenulls=True).over(before).alias("far")).where("far is not null")
    found = here.join(far, [*mark, "range"], "left").select("id", "anchor", F.coalesce("near", "far").alias("held"))
    return found.where("held is not null").distinct()


def _best_holders(asked: DataFrame, said: DataFrame) -> DataFrame:
    """``(id, parent)`` for replies ``(id, anchor, base)`` whose anchor several messages hold.

    The holder that shares most with the rest of the quote decides, then the latest one.
    """
    ranges = store(said.select("id").distinct().orderBy("id").withColumn("range", F.shiftright(F.monotonically_increasing_id(), RANGE_BITS)), "ranges")
    quoted = asked.join(said, "id").where("level >= base").select("id", "anchor", (F.col("level") - F.col("base")).alias("level"), "key")
    holders = said.where("level = 0").select("id", F.col("key").alias("anchor")).distinct().join(asked.select("anchor").distinct(), "anchor", "left_semi")
    asks = store(_contexts(quoted).join(ranges, "id"), "asks")
    holds = store(_contexts(holders.join(said.select("id", "level", "key"), "id")).join(ranges, "id"), "holds")
    shared = (
        _latest_before(asks, holds).join(asks.drop("range"), ["id", "anchor"])
        .join(holds.select(F.col("id").alias("held"), "anchor", "mark"), ["held", "anchor", "mark"])
        .groupBy("id", "held").agg(F.count(F.lit(1)).alias("n"))
    )
    return shared.groupBy("id").agg(F.max_by("held", F.struct("n", "held")).alias("parent"))


def parents(said: DataFrame) -> DataFrame:
    """``(id, parent)`` for messages whose quotes are found, from their :func:`passages`.

    The least nested quote decides, then the one that the fewest messages hold, then the
    longest.  Of several messages that hold it, the parent is the one whose other words
    and quotes agree best with the rest of the quote, then the latest before the reply.
    """
    own = store(said.where("level = 0").groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("holders")), "own_passages")
    found = said.where("level > 0").join(own, "key").where("first < id")
    chosen = F.min_by(F.struct("key", "level", "first", "holders"), F.struct("level", "holders", -F.col("size"), "key"))
    anchors = store(found.groupBy("id").agg(chosen.alias("a")).select("id", "a.*"), "anchors")
    several = anchors.where("holders > 1").select("id", F.col("key").alias("anchor"), F.col("level").alias("base"))
    return anchors.where("holders = 1").select("id", F.col("first").alias("parent")).unionByName(_best_holders(several, said))


def places(links: DataFrame) -> DataFrame:
    """``(id, parent, root, steps)``: the first message above each linked one and how far it is.

    Each round doubles the steps of those messages that have not reached the first one yet.
    """
    under_way = store(links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).cast("bigint").alias("steps"), F.lit(False).alias("done")), "places")
    done = under_way.where("done")
    while not under_way.isEmpty():
        above = done.unionByName(under_way).select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("done").alias("_done"))
        further = store(under_way.join(above, "root", "left").select(
            "id", "parent", F.coalesce("_root", "root").alias("root"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.coalesce("_done", F.lit(True)).alias("done"),
        ), "places")
        done, under_way = done.unionByName(further.where("done")), further.where("not done")
    return done.drop("done")


def conversations(messages: DataFrame, id: str = "message_id", text: str = "text") -> DataFrame:
    """``messages`` without quotes, with ``parent_id``, ``conversation_id`` and ``reply_depth``.

    Ids must ascend with the time of sending; where they do not, pass a struct of time and
    id.  Ordered by conversation, depth and id, each message follows what it answers.
    ``conversation_id`` is the id of the first message; one that quotes nothing known
    starts a conversation at depth 0.  Where several messages say the same, the original is
    the one that fits the rest of the quote best, then the latest before the reply.  Rows that share an id share one place, rows with a null id stand
    alone, with a null conversation.  A null text becomes an empty one.  A column named as
    a new one is replaced.
    """
    said = store(passages(messages.where(F.col(f"`{id}`").isNotNull()), id, text), "passages")
    found = places(parents(said))
    new = ("parent_id", "conversation_id", "reply_depth")
    kept = [c for c in messages.columns if c not in new]
    lines = messages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(f"`{id}`").alias("id")).withColumn("_lines", _lines(f"_row.`{text}`"))
    own = F.filter("_lines", lambda x, i: (x.level == 0) & ~_introduces(x, i))
    said_only = lines.select("_row", "id", F.trim(F.array_join(F.transform(own, lambda x: x.raw), "\n"), F.lit(" \t\n")).alias("_own"))
    return said_only.join(found, "id", "left").select(
        *(F.col("_own").alias(c) if c == text else F.col(f"_row.`{c}`") for c in kept),
        F.col("parent").alias("parent_id"), F.coalesce("root", "id").alias("conversation_id"), F.coalesce("steps", F.lit(0)).alias("reply_depth"),
    )
