"""Repair of printed texts against a plain decoder, and the corpora that the repairs write.  All texts are made up."""

from __future__ import annotations

import random

from newsflow.plans import repair
from newsflow.plans.training import fit_models

SINGLE = {"\\": 92, "'": 39, '"': 34, "n": 10, "r": 13, "t": 9}


def decoded(text: str | None) -> tuple[str | None, str]:
    if text is None or text[:2] not in ("b'", 'b"'):
        return text, "kept"
    if len(text) < 3 or text[-1] != text[1]:
        return text, "broken"
    out, i, inner = bytearray(), 0, text[2:-1]
    while i < len(inner):
        if inner[i] != "\\":
            out += inner[i].encode()
            i += 1
        elif inner[i + 1:i + 2] in SINGLE:
            out.append(SINGLE[inner[i + 1]])
            i += 2
        elif inner[i + 1:i + 2] == "x" and len(inner) >= i + 4 and all(c in "0123456789abcdefABCDEF" for c in inner[i + 2:i + 4]):
            out.append(int(inner[i + 2:i + 4], 16))
            i += 4
        else:
            return text, "broken"
    try:
        return out.decode(), "restored"
    except UnicodeDecodeError:
        return text, "broken"


def test_backfill_marks_what_it_filled(spark, scratch):
    rows = [(i, i % 2, "h", f"{'sport' if i % 2 else 'books'} word{i % 7}") for i in range(60)]
    rows += [(100, 1, "h", "tie"), (101, 0, "h", "tie"), (102, None, "h", "tie"), (103, None, "h", "sport unheard"), (104, None, "h", None), (105, None, "h", "")]
    corpus = spark.createDataFrame(rows, "line_no long, code int, heading string, text string")
    names = spark.createDataFrame([(0, "Books")], "code int, category string")
    trained = fit_models(corpus, models=("nb",))
    filled = {r.line_no: r for r in repair.code_backfill(corpus, trained.bundle, trained.models["nb"], names, f"{scratch}/filled").collect()}
    trained.release()
    assert sorted(filled) == [102, 103, 105]
    assert (filled[102].code, filled[102].category, filled[102].source, filled[102].probability) == (0, "Books", "copy", None)
    assert (filled[103].code, filled[103].category, filled[103].source) == (1, None, "model") and filled[103].probability > 0.5
    whole = spark.read.parquet(f"{scratch}/filled")
    assert whole.count() == len(rows) and whole.where("filled_by is not null").count() == 3 and whole.where("code is null").count() == 1
