"""Toxicity scores from a string-kernel support vector machine over the words of sentences.

Two words are alike when they share many three-letter subsequences.  Subsequences may
skip characters, each skip at a discount, so an insult is still recognised with letters
inserted, replaced or set apart (``m.o.r.o.n``, ``i d i o t``).  A sentence is the mean
of its words.  A support vector machine is fitted on labelled sentences in the space that
a few landmark words span (Nystroem's approximation).

Within that space the model is linear in the subsequences themselves, so after training
its landmarks fold into one table of subsequence weights.  Scoring a text is then a few
table look-ups per character, in time proportional to its length, whatever the number of
landmarks.  A document's score is calibrated from the margins of all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of the second and third letter after the first, with the discount for what is skipped.
STEPS = [(a, a + b, 0.6 ** (a + b - 2)) for a in range(1, 5) for b in range(1, 6 - a)]
SYMBOLS = 64
GAP, BLANK = 0, 63
GROUP_CHARS = 500_000


def _alphabet() -> np.ndarray:
    """Symbol of every code point: letters without their case, one for white space, none for the rest."""
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x3000):
        ch = chr(c)
        if ch.isalpha():
            low = ord(ch.lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + low % 36
        elif ch.isspace():
            table[c] = BLANK
    table[0x3000] = BLANK
    table[0x3001:] = 27 + np.arange(0x3001, 0x110000) % 36
    return table


_ALPHABET = _alphabet()


def _symbols(text: str) -> np.ndarray:
    """Symbols of a text that starts with a blank; blanks between single letters count as gaps."""
    s = _ALPHABET[np.frombuffer((" " + text + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    blank = np.pad(s == BLANK, 2, constant_values=True)
    s[blank[2:-2] & blank[:-4] & blank[4:] & ~blank[1:-3] & ~blank[3:-1]] = GAP
    s[0] = BLANK
    return s


def _subsequences(s: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """``(first places, codes, discount)`` of the subsequences that stay within a word."""
    wide = s.astype(np.int32)
    for j, k, discount in STEPS:
        n = len(s) - k
        if n <= 0:
            continue
        at = np.flatnonzero((word[:n] == word[k:]) & (s[:n] != GAP) & (s[j:j + n] != GAP) & (s[k:] != GAP))
        yield at, (wide[at] * SYMBOLS + wide[at + j]) * SYMBOLS + wide[at + k], discount


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word numbers, codes, weights)`` of all subsequences, each word scaled to the same size."""
    s = _symbols(" ".join(words))
    word = np.cumsum(s == BLANK) - 1
    found = list(_subsequences(s, word))
    words_of = np.concatenate([word[at] for at, _, _ in found])
    codes = np.concatenate([c for _, c, _ in found])
    weights = np.concatenate([np.full(len(c), discount) for _, c, discount in found])
    size = np.bincount(words_of, weights**2, word[-1] + 1)
    return words_of, codes, weights / np.sqrt(size[words_of])


@dataclass
class Model:
    """Weights of all subsequences, the margin's bias, and the calibration of documents."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray | None = None

    def margins(self, text: str) -> np.ndarray:
        """Distance of each word from the boundary; 1 is the usual highest one of a toxic document."""
        s = _symbols(text)
        word = np.cumsum(s == BLANK) - 1
        points, size = np.zeros(word[-1] + 1), np.full(word[-1] + 1, 1e-9)
        for at, codes, discount in _subsequences(s, word):
            points += discount * np.bincount(word[at], self.weights[codes], len(points))
            size += discount * discount * np.bincount(word[at], minlength=len(points))
        return (points / np.sqrt(size))[size > 0.5] + self.bias

    def features(self, text: str | None) -> np.ndarray:
        """What a document's score is made of; zero words give the plainest document."""
        m = np.sort(np.concatenate([self.margins(p) for p in _parts(text or "")]))[::-1]
        if not len(m):
            return np.array([1.0, 0, 0, 0, 0])
        hits = np.count_nonzero(m > 0.5)
        return np.array([1.0, np.clip(m[0], 0, 1.5), np.clip(m[:3].mean(), 0, 1.5), np.log1p(hits), np.sqrt(hits / len(m))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.calibration, -30, 30))))


def _parts(text: str) -> Iterator[str]:
    """A long text in parts, cut at blanks, so that its arrays stay small."""
    at = 0
    while len(text) - at > GROUP_CHARS and (cut := text.find(" ", at + GROUP_CHARS)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


def sentences(text: str, known: dict[str, str], longest: int = 16) -> list[list[str]]:
    """Words of each sentence; sentences without an end are cut after ``longest`` words.

    ``known`` holds each distinct word once, for all texts together.
    """
    out: list[list[str]] = []
    for line in text.lower().split("\n"):
        now: list[str] = []
        for w in line.split():
            word = w.strip(".,!?#*$%&|")
            now.append(known.setdefault(word, word))
            if w[-1] in ".!?" or len(now) == longest:
                out.append(now)
                now = []
        if now:
            out.append(now)
    return out


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a squared-hinge support vector machine, by Newton steps over blocks of rows."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        square, target = ridge * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), 4096):
            xs, ys, c = x[at:at + 4096].astype(float), y[at:at + 4096], cost[at:at + 4096]
            inside = ys * (xs @ w) < 1
            xs, c = xs[inside], c[inside]
            square += (xs * c[:, None]).T @ xs
            target += xs.T @ (c * ys[inside])
        new = np.linalg.solve(square, target)
        done = np.abs(new - w).max() < 1e-4 * (1 + np.abs(w).max())
        w = new
        if done:
            break
    return w


def _sentence_features(bags: list[list[str]], used: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Mean of the words' features for each sentence, and a constant for the bias; few sentences at a time, as their counts are dense."""
    out = np.full((len(bags), spread.shape[1] + 1), 0.1, np.float32)
    for at in range(0, len(bags), 400):
        part = bags[at:at + 400]
        lengths = np.array([len(b) for b in part])
        words_of, codes, values = _codes([w for b in part for w in b])
        column = np.minimum(np.searchsorted(used, codes), len(used) - 1)
        known = used[column] == codes
        row = np.repeat(np.arange(len(part)), lengths)[words_of[known]]
        counts = np.bincount(row * len(used) + column[known], values[known] / lengths[row], len(part) * len(used))
        out[at:at + 400, :-1] = counts.reshape(len(part), -1) @ spread
    return out


def _fit_words(texts: list[str], toxic: np.ndarray, landmarks: int, seed: int) -> Model:
    known: dict[str, str] = {}
    bags = [sentences(t, known) for t in texts]
    seen = [Counter(), Counter()]
    for bag, label in zip(bags, toxic, strict=True):
        seen[int(label)].update({w for s in bag for w in s if 2 < len(w) <= 24})
    n = np.bincount(toxic.astype(int), minlength=2)
    # Landmarks: words more frequent in toxic documents than chance allows, and a sample of all words.
    excess = {w: (c / n[1] - seen[0][w] / n[0]) / np.sqrt((c + seen[0][w] + 1) / n.sum()) for w, c in seen[1].items()}
    marked = sorted(excess, key=lambda w: (-excess[w], w))[:landmarks // 2]
    rest = sorted(set(seen[0]) - set(marked))
    rng = np.random.default_rng(seed)
    marks = marked + [rest[i] for i in rng.choice(len(rest), min(len(rest), landmarks - len(marked)), replace=False)]
    if not marks:  # no text has a word of three letters
        return Model(np.zeros(SYMBOLS**3, np.float32), 0.0)
    words_of, codes, values = _codes(marks)
    used, at = np.unique(codes, return_inverse=True)
    basis = np.bincount(words_of * len(used) + at, values, len(marks) * len(used)).reshape(len(marks), -1)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    strong = values > 1e-6 * values[-1]
    lift = vectors[:, strong] / np.sqrt(values[strong])  # Nystroem: kernel values to features
    spread = basis.T @ lift

    chosen, labels = [], []
    for bag, label in zip(bags, toxic, strict=True):
        if label:  # its most telling sentences; the others are as harmless as anyone's
            own = sorted(bag, key=lambda s: -max((excess.get(w, 0) for w in s), default=0))[:6]
        else:
            own = bag if len(bag) <= 8 else [bag[i] for i in rng.choice(len(bag), 8, replace=False)]
        own = [t for s in own if (t := [w for w in s if len(w) > 1])]
        chosen += own
        labels += [1.0 if label else -1.0] * len(own)
    x = _sentence_features(chosen, used, spread)
    y = np.array(labels)
    balance = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w = _svm(x, y, balance, 1.0)
    weights = np.zeros(SYMBOLS**3, np.float32)
    weights[used] = (lift @ w[:-1]) @ basis
    model = Model(weights, 0.1 * float(w[-1]))
    highest = [max((m.max() for p in _parts(t) if len(m := model.margins(p))), default=0) for t, label in zip(texts, toxic, strict=True) if label]
    scale = max(1e-3, float(np.median(highest)))
    return Model(weights / np.float32(scale), model.bias / scale)


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: list[str], toxic: list[int], landmarks: int = 256, seed: int = 7) -> Model:
    """The model for labelled texts.

    The calibration uses margins of documents that the words' weights were not fitted on.
    Without texts of both labels there is nothing to tell apart, and every text scores
    close to 0.
    """
    y = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return Model(np.zeros(SYMBOLS**3, np.float32), 0.0, np.array([-30.0, 0, 0, 0, 0]))
    fold = np.zeros(len(y), int)
    for label in (0, 1):
        own = np.flatnonzero(y == label)
        fold[own] = np.arange(len(own)) % 2
    x = np.zeros((len(y), 5))
    for f in (0, 1):
        fitted = [i for i in range(len(y)) if fold[i] != f]
        if len(set(y[fitted])) < 2:
            fitted = list(range(len(y)))
        part = _fit_words([texts[i] for i in fitted], y[fitted], landmarks, seed)
        for i in np.flatnonzero(fold == f):
            x[i] = part.features(texts[i])
    model = _fit_words(texts, y, landmarks, seed)
    model.calibration = _calibrate(x, y)
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, key: str = "doc_id") -> Model:
    """Fit on at most ``max_docs`` labelled documents, chosen by a hash of their key.

    ``labels`` has the key and ``toxic``; rows without a label or text are not used.
    """
    known = labels.where("toxic is not null").select(key, F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(max_docs)
    rows = docs.select(key, "text").where("text is not null").join(F.broadcast(chosen), key).select(key, "text", "toxic").collect()
    rows.sort(key=lambda r: r[0])
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``(key, score double)`` for every row of ``docs``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    return docs.select(key, "text").mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def filtered(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
