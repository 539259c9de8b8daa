"""Near-duplicate embeddings by an inverted multi-index.

Each vector is cut in two halves and each half has its own codebook, so a few codewords
make a fine grid of cells.  A search goes through the cells in order of their least
possible distance, one sorted sequence per half, and stops where no closer vector can be:
the cosine threshold is a distance, and a cell's border is a bound on it.  Two vectors on
either side of a border are at least as far apart as both are from it together, so one of
them is within half the squared distance, and it suffices that this one finds the other.
Recall is therefore complete whatever the codebooks, which are fitted on a bounded sample.
What the visited cells hold is verified by cosine in double precision.

The number of codewords grows with the square root of the largest label's rows: a vector
then visits more cells in a larger table, but compares itself with a smaller share of it.

Equal vectors are compared once and counted as often as they occur.  Cells are compared
in blocks of bounded size that return counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.components import connected_components
from newsflow.session import store

#: A grid has one cell for so many rows of the largest label, but at least ``MIN_CODEWORDS`` codewords
#: per half.  Visiting a cell costs as much as hundreds of comparisons, so cells should not be small.
ROWS_PER_CELL = 128
MIN_CODEWORDS = 4
SAMPLE = 20_000
BLOCK_ROWS = 2048


def codewords_for(rows: int) -> int:
    """Codewords per half for a label of ``rows`` different vectors."""
    return max(MIN_CODEWORDS, math.ceil(math.sqrt(rows / ROWS_PER_CELL)))


def codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centres of the rows of ``x``, at most as many as there are different rows."""
    x = np.unique(x, axis=0)
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        own = _distances(x, centres).argmin(axis=1)
        centres = np.array([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
    return np.unique(centres, axis=0)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1))


def _bounds(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row, and its least squared distance to the region of every codeword.

    A row's result must not depend on the rows beside it, as a matrix product's last bits
    do: whether a vector visits a cell is decided again where pairs are counted.
    """
    d = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
    own = d.argmin(axis=1)
    between = np.sqrt(_distances(centres, centres))[own]
    gap = (d - d[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-12)
    return own, np.where(between > 0, np.maximum(gap, 0), 0) ** 2


def visited(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(own cell, row numbers, cells)``: the cells that can hold a vector within squared distance ``reach``."""
    half = books[0].shape[1]
    (own1, low1), (own2, low2) = _bounds(x[:, :half], books[0]), _bounds(x[:, half:], books[1])
    rows, cells = [], []
    order1, order2 = np.argsort(low1, axis=1), np.argsort(low2, axis=1)
    sorted1, sorted2 = np.take_along_axis(low1, order1, 1), np.take_along_axis(low2, order2, 1)
    for i in range(sorted1.shape[1]):
        left = reach - sorted1[:, i]
        if not (left >= 0).any():
            break
        for j in range(sorted2.shape[1]):
            near = np.flatnonzero(sorted2[:, j] <= left)
            if not len(near):
                break
            rows.append(near)
            cells.append(order1[near, i] * len(books[1]) + order2[near, j])
    return own1 * len(books[1]) + own2, np.concatenate(rows), np.concatenate(cells)


def visits(x: np.ndarray, others: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> np.ndarray:
    """Matrix of whether each row of ``x`` visits the own cell of each of the ``others``."""
    half = books[0].shape[1]
    low1, low2 = _bounds(x[:, :half], books[0])[1], _bounds(x[:, half:], books[1])[1]
    own1, own2 = _bounds(others[:, :half], books[0])[0], _bounds(others[:, half:], books[1])[0]
    return low2[:, own2] <= reach - low1[:, own1]


def _books(shared: Broadcast, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks for vectors of this length; a length that the sample has not seen is one cell."""
    return shared.value.get(dims) or (np.zeros((1, dims // 2)), np.zeros((1, dims - dims // 2)))


def _compare(threshold: float, shared: Broadcast, reach: float):
    def run(block: pa.Table) -> pa.Table:
        ids, copies, asks = (block[c].to_numpy() for c in ("id", "copies", "asks"))
        x = np.vstack([v.values.to_numpy() for v in block["unit"]])
        p, m = np.flatnonzero(asks), np.flatnonzero(~asks)
        linked = (x[p] @ x[m].T >= threshold) & (ids[p][:, None] != ids[m])
        counts = np.zeros(len(ids), np.int64)
        counts[p] = linked @ copies[m]
        a, b = np.nonzero(linked)
        if len(a):  # who does not ask in return learns of the link here
            p1, m1 = np.unique(a), np.unique(b)
            silent = ~visits(x[m[m1]], x[p[p1]], _books(shared, x.shape[1]), reach)
            counts[m[m1]] = (silent & linked[np.ix_(p1, m1)].T) @ copies[p[p1]]
        root = ids.copy()
        while len(a):  # the smallest id spreads along the links
            low = np.minimum(root[p[a]], root[m[b]])
            before = root.copy()
            np.minimum.at(root, p[a], low)
            np.minimum.at(root, m[b], low)
            if (root == before).all():
                break
        told = (counts > 0) | (root != ids)
        return pa.table({"id": ids[told], "links": counts[told], "root": root[told]})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, codewords: int | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Only vectors of the same label and length are compared.  ``n_links`` counts the other
    vectors with cosine >= ``threshold``; ``component_id`` is the smallest vec_id reachable
    by links and ``kept`` marks it.  A null label, and a vector that is null, empty, zero or
    has a null or non-finite component, links with nothing.  ``codewords`` per half follow
    from the table's size unless given; they change the work, not the result.
    """
    v = F.col("embedding").cast("array<double>")
    size = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, b: a + b * b))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", v.alias("v"), size.alias("size"))
    usable = F.col("label").isNotNull() & F.col("size").isNotNull() & (F.col("size") > 0) & (F.col("size") < float("inf"))
    rows = rows.withColumn("unit", F.when(usable, F.transform("v", lambda a: a / F.col("size"))))
    rows = store(rows.select("vec_id", "label", "unit"), "vectors")
    distinct = rows.where("unit is not null").groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = store(distinct.withColumn("dims", F.size("unit")), "distinct")
    if codewords is None:
        largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0]
        codewords = codewords_for(largest or 0)
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("dims", "unit").toPandas()
    books = {}
    for d, part in sample.groupby("dims"):
        x = np.vstack(part["unit"])
        books[int(d)] = codebook(x[:, :d // 2], codewords), codebook(x[:, d // 2:], codewords)
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    reach = 1 - threshold + 1e-9  # half the squared distance of two unit vectors

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for d in np.unique(dims):
                at = np.flatnonzero(dims == d)
                x = np.vstack([batch.column(2)[int(i)].values.to_numpy() for i in at])
                own, rows, cells = visited(x, _books(shared, int(d)), reach)
                ids = batch.column(0).to_numpy()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, ids[rows]])), pa.array(np.concatenate([own, cells]).astype(np.int32)),
                     pa.array(np.repeat([False, True], [len(own), len(cells)]))], ["id", "cell", "asks"],
                )

    places = store(distinct.select("id", "dims", "unit").mapInArrow(index, "id bigint, cell int, asks boolean"), "cells")
    placed = places.join(distinct.select("id", "label", "dims", "copies"), "id")
    sizes = placed.groupBy("label", "dims", "cell").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_ROWS).cast("int").alias("held"), F.ceil(F.count_if("asks") / BLOCK_ROWS).cast("int").alias("asked"),
    ).where("held > 0 and asked > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("asked")).otherwise(F.col("held"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("asks"), F.col("held")).otherwise(F.col("asked")) - 1)
    blocks = placed.join(sizes, ["label", "dims", "cell"]).withColumn("own", own).withColumn("other", F.explode(others)).select(
        "id", "label", "dims", "cell", "asks", "copies",
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("h"), F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("a"),
    ).join(distinct.select("id", "unit"), "id")
    found = store(blocks.groupBy("label", "dims", "cell", "h", "a").applyInArrow(_compare(threshold, shared, reach), "id bigint, links bigint, root bigint"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    out = rows.join(known, ["label", "unit"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
