"""Groups of texts whose word n-gram sets are alike, by PartEnum signatures.

Two sets with Jaccard index t or more, the smaller of size a, differ in at most
``a (1 - t) / t`` elements.  So sets are put in bands of like size, and each band has a
bound k on the difference.  A hash deals the elements into more than k parts; each part
(the subsets enumerated are those of one part of two) hashes to one signature.  As k
differences cannot reach every part, linked sets share a signature.  A set joins the band
of its own size and, if it is small enough for it, the next lower one.

Empty parts would be shared by chance, so they give no signature, and a set that is left
with too few signatures deals its elements anew into more parts, which both sets of such a
pair do.

Candidates whose sketches do not rule it out are verified on the full sets.  As only connected groups are asked for, a pair
needs no test once both sets are known to be in one group.  First everything that shares a
signature is compared with the best-connected set there; a group of thousands of near
copies thus costs thousands of comparisons, not millions.  What is still apart is compared
in blocks by size and by a bit sketch, which bounds how much two sets differ from below,
so only pairs that can be linked become rows and are verified.

Texts with equal sets are one node throughout, named by a 64-bit hash of the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.words import powers
from newsflow.operators.components import connected_components
from newsflow.operators.joins import bounded_broadcast
from newsflow.session import discard, store

U = np.uint64
DEALS = 12
#: Documents whose ids may be broadcast to find their texts again; beyond it the texts are shuffled once.
BROADCAST_ROWS = 1_000_000
#: Sets that share a signature are compared in blocks of about this many.
BLOCK_ROWS = 2048
SKETCH_BITS = 2048
#: Signatures are compared in so many passes, each over its own share of them, which bounds the disk that their shuffle takes.
PASSES = 4


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTES = mix((np.arange(256, dtype=U) + U(1)) * U(0x9E3779B97F4A7C15))
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` words in a row; of all words if there are fewer, of none if there are none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, U)
    up, down = powers(1 << max(10, len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, U)
    np.cumsum(_BYTES[raw] * up[:len(raw)], out=total[1:])
    words = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))
    n = max(1, len(words) - width + 1)
    out = np.full(n, min(width, len(words)), U)
    for i in range(min(width, len(words))):
        out = mix(out * U(0x9E3779B97F4A7C15) + words[i:i + n])
    return np.unique(out)


class Bands:
    """Size bands and their numbers of parts for one similarity, in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]
        self.shape: dict[int, tuple[int, int]] = {}

    def of(self, size: int) -> list[int]:
        """The bands in which a set of this size can have partners."""
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, -(-self.edges[-1] * 100 // self.percent)))
        band = int(np.searchsorted(self.edges, size, "right")) - 1
        return [band, band - 1] if band and size * self.percent <= (self.edges[band] - 1) * 100 else [band]

    def differences(self, band: int) -> int:
        """How many elements two linked sets of this band can differ in."""
        return (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent


def signatures(items: np.ndarray, bands: Bands) -> np.ndarray:
    """Signatures of a set of hashes: two sets as similar as ``bands`` asks share at least one.

    With more signatures than differences, one of them is of a part that no difference
    touches.  Whoever has fewer deals anew into more parts, as does any partner it could miss.
    """
    out = []
    for band in bands.of(len(items)) if len(items) else []:
        k = bands.differences(band)
        for deal in range(DEALS):
            parts = k + 1 + (k * (1 + 4 * deal) + 15) // 24 if k else 1
            seed = U((band * DEALS + deal + 1) * 0xD6E8FEB86659FD93 % 2**64)
            dealt = mix(items ^ seed)
            part = ((dealt >> U(32)) * U(parts)) >> U(32)
            order = np.argsort(part, kind="stable")
            part, dealt = part[order], mix(dealt[order])
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            out.append(mix(np.add.reduceat(dealt, first) + part[first] * U(0x9E3779B97F4A7C15) + seed))
            if len(first) > k:
                break
        else:  # after so many deals, empty parts count as any other
            out.append(mix(np.setdiff1d(np.arange(parts, dtype=U), part) * U(0x9E3779B97F4A7C15) + seed))
    return np.concatenate(out) if out else np.zeros(0, U)


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, node, signatures)``; copies met again by the same task carry no signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = shingles(text.as_py(), width)
                node = int(mix(np.add.reduce(mix(s), keepdims=True) + U(len(s)))[0].view(np.int64)) if len(s) else None
                rows.append((len(s), node, np.zeros(0, np.int64) if node in seen else signatures(s, bands).view(np.int64)))
                if len(seen) > 500_000:
                    seen.clear()
                seen.add(node)
            sizes, nodes, signs = zip(*rows, strict=True) if rows else ((), (), ())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in signs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(signs) if signs else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists],
                ["doc_id", "n_shingles", "node", "signatures"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint, signatures array<bigint>"
    )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``(signature, node)``, sorted by signature, whose signature the row before or after has too."""
    held, again = None, False  # the last row, whose successor is not known yet
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if held is not None:
            rows = np.vstack([held, rows])
        same = rows[1:, 0] == rows[:-1, 0]
        keep = np.concatenate([[again], same]) | np.concatenate([same, [False]])
        held, again = rows[-1], bool(same[-1]) if len(same) else again
        rows = rows[:-1][keep[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["signature", "node"])
    if again:
        yield pa.RecordBatch.from_arrays([pa.array(held[:1]), pa.array(held[1:])], ["signature", "node"])


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, text)`` of the nodes in ``wanted (doc_id, node)``."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(bounded_broadcast(wanted, BROADCAST_ROWS), "doc_id")
    return texts.select("node", "text")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, items)``: the full sets of the nodes in ``wanted (doc_id, node)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(t.as_py(), width).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.list_(pa.int64()))], ["node", "items"])

    return _texts(docs, wanted).mapInArrow(run, "node bigint, items array<bigint>")


def _linked(near: DataFrame, docs: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough, as edges ``(src, dst)``; ``first`` has a ``doc_id`` for each node."""
    near = store(near, "near")
    wanted = near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct()
    sets = store(_sets(docs, first.join(wanted, "node"), width), "sets")
    both = near.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    similar = both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common))
    edges = store(similar.select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")
    discard(sets)
    return edges


def _repeats(rows: DataFrame) -> DataFrame:
    """The distinct rows of ``(signature, node)`` whose signature occurs more than once."""
    found = []
    for i in range(PASSES):
        share = rows.where(F.pmod("signature", F.lit(PASSES)) == i).repartition("signature").sortWithinPartitions("signature")
        found.append(store(share.mapInArrow(_repeated, "signature bigint, node bigint").distinct(), "repeated"))
    return reduce(DataFrame.unionByName, found)


def sketch(items: np.ndarray) -> np.ndarray:
    """Bits that each element of the set flips; two sets differ in at least as many elements as bits."""
    bits = np.bincount((mix(items) >> U(53)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8))


def _sketches(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, n, sketch)``: size and sketch of the sets of the nodes in ``wanted (doc_id, node)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = [], []
            for text in batch.column(1):
                items = shingles(text.as_py(), width)
                sizes.append(len(items))
                sketches.append(sketch(items).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["node", "n", "sketch"])

    return _texts(docs, wanted).mapInArrow(run, "node bigint, n bigint, sketch binary")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that can be linked by size and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), U).reshape(batch.num_rows, SKETCH_BITS // 64) for c in ("sa", "sb"))
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            fits = apart * (100 + percent) <= batch["n"].to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    sizes = sketches.select("node", "n")
    near = pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
    near = near.where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent).select("a", "b", (F.col("na") + F.col("nb")).alias("n"))
    bits = sketches.select("node", "sketch")
    return near.join(bits.toDF("a", "sa"), "a").join(bits.toDF("b", "sb"), "b").mapInArrow(run, "a bigint, b bigint")


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups that can be linked by size and sketch, from rows sorted by block."""
    held: pa.Table | None = None

    def pairs(t: pa.Table) -> pa.RecordBatch:
        keys = np.column_stack([t[c].to_numpy() for c in ("signature", "low", "high")])
        node, root, n, side, main = (t[c].to_numpy() for c in ("node", "root", "n", "side", "main"))
        bits = np.frombuffer(b"".join(t["sketch"].to_pylist()), U).reshape(len(node), -1)
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
        found: list[np.ndarray] = []
        for at, end in zip(edges, edges[1:], strict=False):
            own = slice(at, end)
            alone = keys[at, 1] == keys[at, 2]
            for i in np.flatnonzero(~main[own]) + at:  # members of the main group need no test among themselves
                fits = (root[own] != root[i]) & (main[own] | (node[own] < node[i])) & (alone | (side[own] != side[i]))
                fits &= np.minimum(n[own], n[i]) * 100 >= np.maximum(n[own], n[i]) * percent
                j = np.flatnonzero(fits) + at
                apart = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)
                j = j[apart * (100 + percent) <= (n[j] + n[i]) * (100 - percent)]
                found.append(np.column_stack([np.full(len(j), node[i]), node[j]]))
        out = np.unique(np.vstack(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not rows.num_rows:
            continue
        keys = np.column_stack([rows[c].to_numpy() for c in ("signature", "low", "high")])
        last = int(np.argmax((keys == keys[-1]).all(axis=1)))  # the last block may go on in the next batch
        held = rows.slice(last)
        if last:
            yield pairs(rows.slice(0, last))
    if held is not None:
        yield pairs(held)


def _groups(shared: DataFrame, docs: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, root)`` of all nodes linked to another; ``shared`` has ``(signature, node)``, ``first`` a ``doc_id`` for each node."""
    # Most sets that share a signature are not alike.  Sketches tell, so full sets are made for the others only.
    sketches = store(_sketches(docs, first.join(shared.select("node").distinct(), "node"), width), "sketches")

    # First, all sets at a signature are compared with the one that shares most with others.
    n = F.count(F.lit(1)).over(Window.partitionBy("signature"))
    degree = shared.withColumn("n", n).groupBy("node").agg(F.sum("n").alias("degree"))
    center = shared.join(degree, "node").groupBy("signature").agg(F.max(F.struct("degree", "node")).alias("c")).select("signature", F.col("c.node").alias("b"))
    pairs = shared.join(center, "signature").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    edges = _linked(_possible(pairs, sketches, percent), docs, first, width, percent)
    roots = store(connected_components(edges).toDF("node", "root"), "roots")

    # Then whatever is still apart, in blocks of bounded size.
    known = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = known.groupBy("signature", "root").agg(F.count(F.lit(1)).alias("m"))
    mixed = sizes.groupBy("signature").agg(F.max(F.struct("m", "root")).alias("r"), F.sum("m").alias("m"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    mixed = mixed.select("signature", F.col("r.root").alias("largest"), F.ceil(F.col("m") / BLOCK_ROWS).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = known.join(mixed, "signature").select("signature", "node", "root", (F.col("root") == F.col("largest")).alias("main"), side.alias("side"), "blocks")
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "signature", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "node", "root", "main"
    ).join(sketches, "node")
    blocks = dealt.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
    near = blocks.mapInArrow(lambda b: _near(b, percent), "a bigint, b bigint").distinct()
    found = _linked(near, docs, first, width, percent)
    if found.isEmpty():
        return roots
    return connected_components(edges.unionByName(found)).toDF("node", "root")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Texts are linked if the Jaccard index of their sets of ``width``-word shingles, A-Z
    in lower case, is at least ``percent`` / 100.  ``component_id`` is the smallest
    doc_id reachable by links.  A text without words, or null, has an empty set and is
    linked with nothing; one with fewer than ``width`` words has one shingle.
    """
    signed = store(_signed(docs, width, percent), "signed")
    ids = store(signed.select("doc_id", "n_shingles", "node"), "ids")
    first = store(ids.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    flat = signed.select(F.explode("signatures").alias("signature"), "node")
    shared = _repeats(flat)
    discard(signed)  # the signatures take more room than all that follows
    roots = _groups(shared, docs, first, width, percent)
    named = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "root").select("node", "component_id")
    changed = groups.join(first, "node").select("node", "component_id")
    return ids.join(changed, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
