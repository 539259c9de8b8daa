"""Operators on small tables against brute force, round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import bpe, embeddings, html, packing, privacy, quality, similarity, toxicity, warc
from newsflow.llm.words import WordTable, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts(n: int = 300) -> list[str | None]:
    rng = random.Random(4)
    letters = "ab 's'tre'll  \n\t é中١Ⅷ😀-!'\x1c the iaaaa"
    return [None, "", " ", "\n's", *("".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n))]


def test_encoding_equals_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    for limit in (400_000, 3):  # the smaller table starts afresh again and again
        table = WordTable(bpe.MergeReplay(sorted(ranks, key=ranks.get)), limit)
        found = [x for i in range(0, len(texts), 20) for x in encode_texts(texts[i:i + 20], table)]
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [expected.encode_ordinary(t or "") for t in texts]


def test_frequent_words_are_encoded_once():
    encoded: list[str] = []

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded.extend(words)
        return np.array([len(w) for w in words], np.uint32), np.ones(len(words), np.int64)

    table = WordTable(encode, 20)
    for i in range(30):
        [ids] = encode_texts([f"the {'x' * i} {'y' * i} {'z' * i} end"], table)
        assert np.frombuffer(ids, "<u4").sum() == 3 * i + 10
    assert len(table.rows) < 30
    assert encoded.count("the") == encoded.count(" end") == 1


def test_pieces_hold_the_tokens_of_few_documents_at_a_time():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()
    tokenizer = Tokenizer.from_str(definition)
    texts = odd_texts(1200)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    out = list(packing.cut(iter([batch]), packing._table(definition), 2, 16))
    assert max(len(set(b["doc_id"].to_pylist())) for b in out) <= packing.SLICE < len(texts)
    found: dict[int, list[int]] = {}
    for doc, ids in ((r["doc_id"], r["ids"]) for b in out for r in b.to_pylist()):
        found.setdefault(doc, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert list(found.values()) == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_decoding_returns_the_text(spark):
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.read_ranks(spark, path)
    texts = odd_texts(50)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: bytes(r.bytes).decode() for r in bpe.decode(bpe.encode(docs, tokens), tokens).collect()}
    assert out == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.round_trip(docs, tokens).exceptAll(bpe.decode(bpe.encode(docs, tokens), tokens)).count() == 0
    assert bpe.round_trip(docs.limit(0), tokens).count() == 0


def test_main_text_leaves_out_what_is_around():
    page = (
        "<html><body class='has-sidebar'><header><h1>Site</h1></header><div id=menu><a href=x>Home</a></div>"
        "<div class=story><h1>Title &amp; co</h1><div><p>First, long  paragraph, with commas.<p>Second<br>one</div></div>"
        "<div class=comments><p>I like, this, very, much, indeed</p></div><footer>c</footer></body></html>"
    )
    assert html.main_text(page) == "Title & co\n\nFirst, long paragraph, with commas.\n\nSecond one"
    assert [html.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_of_marked_wrappers():
    body = "<p>One, with words.</p><p>Two, with more.</p><p>Three, and the end.</p>"
    want = "One, with words.\n\nTwo, with more.\n\nThree, and the end."
    comments = "<div class=comments><p>I like, this, very, much, indeed</p></div>"
    for page in (
        f"<div class='content no-sidebar'>{body}{comments}</div>", f"<div class='post comments-open'>{body}{comments}</div>",
        f"<form action=x>{body}</form>", f"<div class=share-page><article>{body}</article></div>{comments}",
        f"<div id=search><h1></h1>{body}</div>",
    ):
        assert html.main_text(f"<html><body>{page}</body></html>") == want


def test_main_text_keeps_short_parts_beside_a_long_one():
    part = lambda name, n: f"<section><h2>{name}</h2>" + "<p>Words, and more words, that fill a line of the page.</p>" * n + "</section>"
    nested = html.main_text(f"<article><div>{part('Long', 40)}{part('Short', 2)}</div></article>")
    plain = html.main_text(f"<body><div>{part('Long', 40)}{part('Short', 1)}</div><div>{part('Other', 2)}</div></body>")
    assert nested.count("Words") == 42 and "Short" in nested
    assert plain.count("Words") == 43 and "Short" in plain and "Other" in plain


def test_main_text_leaves_out_readers_and_copyright_lines():
    comment = "<article class=comment><p>I like, this, very, much, indeed, and more so.</p></article>"
    rights = "<p>© 2020 A company with quite a long name, and all of its many rights are reserved in every country</p>"
    story = "<p>One, with words.</p><p class='notice-of-death'>Two, with more.</p><div class='related-work'><p>Three, and the end.</p></div>"
    want = "One, with words.\n\nTwo, with more.\n\nThree, and the end."
    for page in (
        f"<article>{story}<section class='related-posts'><p>Other, things</p></section>{comment * 3}</article>{rights}",
        f"<div>{story}</div><section class=comments>{comment.replace(' class=comment', '') * 5}</section>{rights}",
        f"<div>{story}</div><section>{comment * 5}</section>{rights}",
    ):
        assert html.main_text(f"<html><body>{page}</body></html>") == want


def test_main_text_of_deeply_nested_pages_takes_time_by_length():
    start = time.process_time()
    assert html.main_text("<div>" * 50_000 + "<p>One, two") == "One, two"
    assert html.main_text("<div class=comments>" * 20_000 + "<p>One, two" + "</b></section>" * 20_000) == "One, two"
    assert time.process_time() - start < 20


def test_pages_keep_their_other_columns(spark):
    rows = [(1, "kept", "<p>One, two</p>", "old"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, points string, html string, text string")
    assert sorted(map(tuple, html.extract(pages).collect())) == [(1, "kept", "One, two"), (2, None, "")]
    assert html.extract(pages.limit(0)).count() == 0


def test_quality_measurements(spark):
    texts = [None, "", "a b\n\na b\n", "x " * 30, "one two three four five six seven eight nine " * 2, "# a|b\n \n \n# a|b"]
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        n = Counter(windows)
        covered = {j for i, x in enumerate(windows) if n[x] > 1 for j in range(i, i + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def test_plan_uses_every_piece_once_and_fills_well():
    rng = random.Random(1)
    counts = Counter(rng.randrange(1, 1025) for _ in range(5000))
    out = packing.plan(counts, 1024)
    used = Counter()
    for lengths, times in out:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in out) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 90))] for _ in range(12)]
    texts: list[str | None] = [None, "", " \n", "Ab", "aB"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, 4, 85).collect()}
    assert out == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicate_embeddings(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.1], 0), (4, [1.0, 0.0], 1), (5, [0.0, 0.0], 0),
            (6, None, 0), (7, [float("nan"), 1.0], 0), (8, [1.0, 0.0], None), (9, [None, 1.0], 0), (10, [1.0, 0.3], 0)]
    out = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in out}
    assert links == {1: (2, 1), 2: (2, 1), 3: (3, 1), 10: (1, 1)} | {i: (0, i) for i in (4, 5, 6, 7, 8, 9)}


def clustered_vectors(rng: np.random.Generator, n: int) -> np.ndarray:
    """Unit vectors, half of them around a few centres so closely that many pairs are near the threshold."""
    centres = rng.normal(size=(max(2, n // 40), 16))
    x = np.vstack([rng.normal(size=(n - n // 2, 16)), centres[rng.integers(len(centres), size=n // 2)] + rng.normal(scale=0.14, size=(n // 2, 16))])
    return x / np.linalg.norm(x, axis=1)[:, None]


@pytest.mark.parametrize("codewords", [None, 1, 12])
def test_embedding_links_equal_brute_force(spark, codewords):
    rng = np.random.default_rng(5)
    x = clustered_vectors(rng, 600)
    x[50:60] = x[-1]  # copies of a vector with many links
    labels = rng.integers(2, size=len(x))
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.minimum(component, np.where(near, component, len(x)).min(axis=1))
    assert near.sum() > 1000
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    out = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), codewords=codewords)
    assert sorted(map(tuple, out.collect())) == [(i, int(near[i].sum()), int(c), bool(c == i)) for i, c in enumerate(component)]


def test_a_larger_table_compares_a_smaller_share():
    shares = []
    for n in (1000, 16_000):
        x = clustered_vectors(np.random.default_rng(6), n)
        k = embeddings.codewords_for(n)
        books = embeddings.codebook(x[:, :8], k), embeddings.codebook(x[:, 8:], k)
        own, _, cells = embeddings.visited(x, books, 0.02)
        shares.append(np.bincount(own, minlength=cells.max() + 1)[cells].sum() / n ** 2)
    assert shares[1] < shares[0] / 2


def test_surrogates_keep_type_and_identity(spark):
    texts = ["mail a.b@c.example.com or A.B@C.EXAMPLE.COM.", "call +1 (301) 555-0346 or +1 (301) 555-0347", "at 10.1.2.3, Mrs. Smith", "nothing here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.replace(docs, "key").collect()}
    assert out[3] == "nothing here" and out[4] is None
    low, up = re.findall(r"\S+@\S+[a-zA-Z]", out[0])
    assert low.upper() == up and "a.b@" not in out[0]
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[1])
    assert len(set(phones)) == 2 and "555-0346" not in out[1]
    assert "10.1.2.3" not in out[2] and "Smith" not in out[2] and "Mrs. " in out[2]


def test_names_keep_their_surrogates_without_a_title(spark):
    # All names are made up for the test.
    texts = [
        "Smith came. Mrs. Smith called. Smith's son, Mr. John Smith, and Dr. Ann O'Neil-Webb said: SMITH, Webb, smithy, Smithson.",
        "Smith and Jane stay here", "Prof. Dr. Smith, Господин Иванов. Иванов",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.replace(docs, "key").collect()}
    smith = re.match(r"\w+", out[0])[0]
    pattern = rf"{smith} came. Mrs. {smith} called. {smith}'s son, Mr. (\w+) {smith}, and Dr. (\w+) (\w)'(\w+)-(\w+) said: {smith.upper()}, \5, smithy, Smithson."
    found = re.fullmatch(pattern, out[0])
    assert found and not {smith, *found.groups()} & {"Smith", "John", "Ann", "Neil", "Webb"}
    assert out[1] == texts[1]
    assert re.fullmatch(rf"Prof. Dr. {smith}, Господин (\w+). \1", out[2]) and "Иванов" not in out[2]


def test_names_without_titles_addresses_and_dates(spark):
    # All names, numbers and addresses are made up for the test.
    texts = [
        "Jane Smith came. Smith left, and Jane too.", "Call 030 1234567 or 2001:db8:0:1::7, now 12:30:45.", "Born on 12.03.1980, DOB: 1980-03-12; on 2020-01-02 rain.",
        "12 Main Street, Hauptstraße 12.", "Mrs. 王 and 王, Dr. Παππάς, Mr. Will Young. Will you come? Then Will came.", "Mr. Luca met Mrs. Carmen, and Will you Come Here 2020",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.replace(docs, "key").collect()}
    jane, smith = re.fullmatch(r"(\w+a) (\w+n) came. \2 left, and \1 too.", out[0]).groups()
    assert {jane, smith}.isdisjoint({"Jane", "Smith"})
    assert re.fullmatch(r"Call 0\d\d \d{7} or 2001:db8:[0-9a-f:]{29}, now 12:30:45.", out[1]) and "1234567" not in out[1]
    day, month, year = re.fullmatch(r"Born on (\d\d).(\d\d).(\d{4}), DOB: \3-\2-\1; on 2020-01-02 rain.", out[2]).groups()
    assert (day, month, year) != ("12", "03", "1980")
    assert re.fullmatch(r"1\d (?!Main)\w+ Street, (?!Haupt)\w+straße 1\d.", out[3])
    assert re.fullmatch(r"Mrs. (?!王)([一-鿿]{3}) and \1, Dr. [Α-Ωα-ω]+, Mr. (?!Will)(\w+) \w+. Will you come\? Then \2 came.", out[4])
    assert re.fullmatch(r"Mr. \w+n met Mrs. \w+na, and Will you Come Here 2020", out[5])


def test_names_that_share_a_surrogate_get_longer_ones(spark, monkeypatch):
    # One syllable's worth of letters makes most of the made-up names clash.
    monkeypatch.setattr(privacy, "_syllables", lambda digest, letters, start: F.substring(digest, start + 1, 1 if start == 0 else 14))
    names = ["".join(chr(97 + (i // 26 ** k) % 26) for k in range(3)) for i in range(0, 9000, 90)]
    docs = spark.createDataFrame([(i, f"Mr. X{n}") for i, n in enumerate(names)], "doc_id long, text string")
    for listed in (10_000, 5):  # few clashes are listed, many make all names longer
        monkeypatch.setattr(privacy, "LISTED", listed)
        assert len({r.text for r in privacy.replace(docs, "key").collect()}) == len(names)


def test_long_account_numbers_are_replaced_whole(spark):
    # The account numbers are made up for the test.
    numbers = ["XX12" + "3456" * 4, "XX12" + "3456" * 6, "XX12" + "3456" * 7 + "789"]
    docs = spark.createDataFrame(list(enumerate(numbers)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.replace(docs, "key").collect()}
    for i, number in enumerate(numbers):
        assert re.fullmatch(r"XX\d+", out[i]) and len(out[i]) == len(number)
        half = 3 + (len(number) - 3) // 2
        assert out[i][3:half] != number[3:half] and out[i][half:] != number[half:]
        assert sum(a == b for a, b in zip(out[i][3:], number[3:])) < len(number) / 2


def test_archives_survive_magic_in_payloads(spark):
    inner = "x WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc"
    rows = [(1, "u", "a" * 1200), (2, None, None), (3, "u", inner), (4, "u", "a" * 1200)]
    out = {r.record_id: r for r in warc.round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(out) == 4
    assert out["<urn:page:3>"].payload == inner and out["<urn:page:2>"].payload == ""
    assert (out["<urn:page:1>"].record_type, out["<urn:page:1>"].refers_to) == ("revisit", "<urn:page:4>")


def test_toxicity_finds_altered_insults():
    rng = random.Random(5)
    words = ["".join(rng.choice("aeiourstn") for _ in range(rng.randrange(3, 8))) for _ in range(300)]
    texts, labels = [], []
    for i in range(240):
        w = [rng.choice(words) for _ in range(60)]
        if i % 4 == 0:
            for _ in range(3):
                w[rng.randrange(60)] = rng.choice(["blockhead", "dimwit", "fleabag"])
        texts.append(" ".join(w))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:160], labels[:160], landmarks=64)
    right = [(model.score(t) >= 0.3) == bool(y) for t, y in zip(texts[160:], labels[160:], strict=True)]
    assert np.mean(right) > 0.95
    plain, dotted = (model.margins(w).max() for w in ("tasone", "d.i.m.w.i.t"))
    assert dotted > plain
    assert 0 <= model.score(None) < 0.3


@pytest.mark.parametrize(("texts", "labels"), [([], []), (["some words here"] * 3, [1, 1, 1]), (["a", "b", "", "c"], [0, 1, 0, 1]), (["harmless words", "awful words"], [0, 1])])
def test_toxicity_learns_from_any_labels(texts, labels):
    model = toxicity.fit(texts, labels)
    assert all(0 <= model.score(t) <= 1 for t in (None, "", "some words", "a"))
    assert len(set(labels)) == 2 or model.score("some words") < 0.01


@pytest.mark.parametrize("operator", [
    lambda d: similarity.similar_groups(d), lambda d: quality.ledger(d), lambda d: privacy.replace(d, "k"),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).where(F.lit(True)).count() == 0
