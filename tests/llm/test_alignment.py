"""Token alignment against a plain walk over both token lists.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from newsflow.llm import alignment

FILES = os.environ["TOKENIZER_DIR"]


def groups(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    value = alignment.byte_values()
    a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(second.IdToPiece(i)[3:5], 16)]) if second.IsByte(i) else second.IdToPiece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in second.encode(text)]
    if {b"".join(t for _, t in a), b"".join(t for _, t in b)} != {(" " + text).encode()}:
        return []
    out, now, n, m = [], ([], []), 0, 0
    while a or b:
        side = 0 if n <= m and a else 1
        i, t = (a, b)[side].pop(0)
        now[side].append(i)
        n, m = (n + len(t), m) if side == 0 else (n, m + len(t))
        if n == m:
            out.append(now)
            now = ([], [])
    return out


def expected(docs: list[tuple]) -> dict[int, tuple]:
    first = Tokenizer.from_file(os.path.join(FILES, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FILES, "piece_bpe_32k.model"))
    found = {d: groups(t, first, second) for d, t in docs}
    links = {d: [(x, y) for a, b in g for x in a for y in b] for d, g in found.items()}
    count = Counter(p for x in links.values() for p in set(x))
    highest: dict[int, int] = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    text = lambda g: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
    return {
        d: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[d]), sum(count[p] == highest[p[0]] for p in links[d]),
            sum(count[p] for p in links[d]), hashlib.sha256(text(g).encode()).hexdigest() if g else "")
        for d, g in found.items()
    }


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    letters = "ab 's'tre'll  \n\t é中١Ⅷ😀-!'\x1c the iaaaa"
    words = ["token", "alignment", "the", "the", "naïve", "漢字", "123456", "co-op,", "<|endoftext|>", "</s>", "x\n\ny", "ﬁ"]
    return [
        None, "", " ", "a", "a▁b", "a  b", " a", "a ", "\n", "foo \n  x", "foo\n bar", "b  c", "\0", "=" * 5000, "中" * 700 + "a" * 3000,
        *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)), *("".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(200)),
    ]


def check(spark, monkeypatch, **limits: int) -> None:
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    docs = list(enumerate(odd_texts()))
    definition = open(os.path.join(FILES, "byte_bpe_50k.json")).read()
    model = open(os.path.join(FILES, "piece_bpe_32k.model"), "rb").read()
    rows = alignment.align(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), definition, model).collect()
    assert len(rows) == len(docs)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    want = expected(docs)
    assert {d: (found[d], want[d]) for d in want if found[d] != want[d]} == {}


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    check(spark, monkeypatch)


def test_words_are_cut_where_both_tokenizers_cut():
    model = open(os.path.join(FILES, "piece_bpe_32k.model"), "rb").read()
    aligner = alignment.Aligner(open(os.path.join(FILES, "byte_bpe_50k.json")).read(), model)
    block = alignment.Block(0)
    texts = odd_texts()
    block.add(list(range(len(texts))), [t or "" for t in texts], aligner)
    want = expected(list(enumerate(texts)))
    assert [(r[2:6], r[6]) for r in block.rows] == [(want[i][:4], want[i][6]) for i in range(len(texts))]


def test_large_groups_and_counts_above_16_bits():
    model = open(os.path.join(FILES, "piece_bpe_32k.model"), "rb").read()
    aligner = alignment.Aligner(open(os.path.join(FILES, "byte_bpe_50k.json")).read(), model)
    import numpy as np
    a, b = np.zeros(300, np.int64) + 5, np.arange(600) % 2
    pairs, owner = aligner._pairs(a, b, np.zeros(300, np.int64), np.array([300]), np.array([600]))
    total = Counter()
    for p in pairs.tolist():
        total[p >> 31, (p >> 16) & 0x7FFF] += p & 0xFFFF
    assert total == {(5, 0): 90_000, (5, 1): 90_000} and set(owner) == {0}


def test_empty_table(spark):
    definition = open(os.path.join(FILES, "byte_bpe_50k.json")).read()
    model = open(os.path.join(FILES, "piece_bpe_32k.model"), "rb").read()
    docs = spark.createDataFrame([], "doc_id long, text string, pair int, block string")
    assert alignment.align(docs, definition, model).count() == 0
