"""L2 logistic regression of many classes over sparse rows, for several penalties in the same passes.

Every pass costs classes x stored entries.  The rows are packed into blocks once, with their
entries in order of rows and of buckets, so that a task works on the values of all classes side
by side.  Tasks add up losses and gradients; the driver holds only what has the size of the
models and chooses the next coefficients by L-BFGS.

What is minimised, its start and its end are those of MLlib's ``LogisticRegression`` with
standardised features and intercepts.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Generator, Iterator, Sequence
from itertools import pairwise
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.vectors import vector_parts

#: Rows of a block.  Each bucket of a block is one step, so small blocks are slow.
BLOCK_ROWS = 4096
#: Earlier steps that L-BFGS remembers, and its conditions for the length of a step.
MEMORY, DECREASE, CURVATURE = 10, 1e-4, 0.9

Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``(label, indices, values)`` rows.

    A block has the labels, then the entries by row (row ends, buckets, values) and again by
    bucket (buckets held, their ends, rows, values).
    """
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK_ROWS):
            label, indices, values = whole.slice(start, BLOCK_ROWS).columns
            sizes = indices.value_lengths().to_numpy(zero_copy_only=False)
            bucket, value = (c.flatten().to_numpy(zero_copy_only=False) for c in (indices, values))
            order = np.argsort(bucket, kind="stable")
            row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            held, times = np.unique(bucket, return_counts=True)
            block = (label.to_numpy().astype(int), np.cumsum(sizes), bucket, value, held, np.cumsum(times), row[order], value[order])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])


def add_block(block: bytes, weights: np.ndarray, offsets: np.ndarray, total: np.ndarray) -> None:
    """Add a block's gradient to ``total``; its last two rows take the sums of the residuals and the losses.

    ``weights`` has a row per bucket, ``offsets (models, classes)`` and the columns of both other
    arrays belong to the classes of one model after the other.
    """
    label, row_ends, bucket, by_row, held, held_ends, row, by_bucket = pickle.loads(block)
    n = len(label)
    flat = np.empty((n, weights.shape[1]))
    for i, (a, b) in enumerate(pairwise([0, *row_ends.tolist()])):
        np.dot(by_row[a:b], weights.take(bucket[a:b], axis=0), out=flat[i])
    score = flat.reshape(n, *offsets.shape)
    score += offsets
    score -= score.max(axis=2, keepdims=True)
    own = np.arange(n), slice(None), label
    loss = -score[own]
    np.exp(score, out=score)
    sums = score.sum(axis=2)
    loss += np.log(sums)
    score /= sums[:, :, None]
    score[own] -= 1.0
    for j, (a, b) in zip(held.tolist(), pairwise([0, *held_ends.tolist()]), strict=True):
        total[j] += np.dot(by_bucket[a:b], flat.take(row[a:b], axis=0))
    total[-2] += flat.sum(axis=0)
    total[-1, ::offsets.shape[1]] += loss.sum(axis=0)


def step_length(x: np.ndarray, direction: np.ndarray, value: float, slope: float, t: float) -> Generator:
    """Try lengths until one meets the strong Wolfe conditions; returns the point, its value and gradient, or None."""

    def at(t: float) -> Generator:
        point = x + t * direction
        f, g = yield point
        return t, f, float(g @ direction), (point, f, g)

    def between(a: tuple, b: tuple) -> float:
        (l, fl, dl, _), (r, fr, dr, _) = sorted((a, b), key=lambda p: p[0])
        d1 = dl + dr - 3 * (fl - fr) / (l - r)
        d2 = np.sqrt(max(d1 * d1 - dl * dr, 0.0))
        bottom = dr - dl + 2 * d2
        t = r - (r - l) * (dr + d2 - d1) / bottom if bottom else l
        return float(np.clip(t, l + 0.1 * (r - l), l + 0.9 * (r - l)))

    low, high = (0.0, value, slope, None), None
    for i in range(20):
        now = yield from at(t)
        if now[1] > value + DECREASE * now[0] * slope or (now[1] >= low[1] and (i or high)):
            high = now
        elif abs(now[2]) <= CURVATURE * abs(slope):
            return now[3]
        elif high is None:
            low, high = (now, low) if now[2] >= 0 else (now, None)
        else:
            low, high = now, low if now[2] * (high[0] - low[0]) >= 0 else high
        t = between(low, high) if high else 1.5 * t
    return low[3]


def minimise(x: np.ndarray, max_iter: int, tol: float) -> Search:
    """L-BFGS as a generator: yields points, is sent their value and gradient, and returns the last point."""
    value, gradient = yield x
    first, values, steps = value, deque([value], 20), deque(maxlen=MEMORY)
    for i in range(max_iter):
        if np.linalg.norm(gradient) <= max(tol * value, 1e-8):
            break
        direction, used = -gradient, []
        for s, y, sy in reversed(steps):
            used.append((s @ direction) / sy)
            direction -= used[-1] * y
        if steps:
            _, y, sy = steps[-1]
            direction *= sy / (y @ y)
        for (s, y, sy), a in zip(steps, reversed(used), strict=True):
            direction += (a - (y @ direction) / sy) * s
        found = yield from step_length(x, direction, value, float(gradient @ direction), 1.0 if i else 1.0 / np.linalg.norm(direction))
        if found is None:
            break
        s, y = found[0] - x, found[2] - gradient
        if s @ y > 0:
            steps.append((s, y, s @ y))
        x, value, gradient = found
        values.append(value)
        if abs(value - max(values)) <= tol * abs(first):
            break
    return x


def fit_softmax(train: DataFrame, rows: np.ndarray, penalties: Sequence[float], max_iter: int, tol: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Coefficients (classes x buckets) and intercepts for every penalty.

    ``train`` has label and features, and ``rows`` counts its rows by label.
    """
    sc, n, classes = train.sparkSession.sparkContext, rows.sum(), len(rows)
    stats = train.select(Summarizer.metrics("mean", "std").summary(F.col("features")).alias("s")).first().s
    mean, std = stats["mean"].toArray(), stats["std"].toArray()
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    parts = vector_parts("features")
    packed = train.select("label", parts["indices"].alias("indices"), parts["values"].alias("values")).mapInArrow(pack, "block binary")
    blocks = packed.rdd.map(lambda r: bytes(r[0])).persist(StorageLevel.MEMORY_AND_DISK)

    def split(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the features as they are, buckets x classes, and intercepts."""
        x = x.reshape(-1, classes)
        weights = x[:-1] * scale[:, None]
        return weights, x[-1] - mean @ weights

    def evaluate(points: list[np.ndarray]) -> np.ndarray:
        weights, offsets = zip(*map(split, points), strict=True)
        shared = sc.broadcast((np.hstack(weights), np.stack(offsets)))

        def run(part: Iterator[bytes]) -> Iterator[np.ndarray]:
            weights, offsets = shared.value
            total = np.zeros((len(weights) + 2, weights.shape[1]))
            for block in part:
                add_block(block, weights, offsets, total)
            yield total

        try:
            return blocks.mapPartitions(run).treeReduce(iadd) / n
        finally:
            shared.destroy()

    start = np.zeros((len(mean) + 1, classes))
    start[-1] = np.log1p(rows) - np.log1p(rows).mean()
    searches = [minimise(start.ravel(), max_iter, tol) for _ in penalties]
    points, done = {i: next(s) for i, s in enumerate(searches)}, {}
    try:
        while points:
            sums = np.split(evaluate(list(points.values())), len(points), axis=1)
            for (i, x), total in zip(list(points.items()), sums, strict=True):
                inner = x.reshape(-1, classes)[:-1]
                slopes = (total[:-2] - np.outer(mean, total[-2])) * scale[:, None] + penalties[i] * inner
                value = total[-1, 0] + penalties[i] / 2 * (inner * inner).sum()
                try:
                    points[i] = searches[i].send((value, np.vstack([slopes, total[-2]]).ravel()))
                except StopIteration as end:
                    done[i] = end.value
                    del points[i]
    finally:
        blocks.unpersist()
    fitted = [split(done[i]) for i in range(len(penalties))]
    return [(weights.T, intercepts - intercepts.mean()) for weights, intercepts in fitted]
