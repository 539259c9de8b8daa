"""Property tests: CSV and record round trips, and tokens, over generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsflow.functions import text as ft

# Generated text mixes plain letters with every character the CSV dialect and the
# record codec must carry: quotes, separators, line breaks, backslashes, accents.
ALPHABET = st.sampled_from(list("ab Z09,\"'\\|\r\n\t\u000b\u000céü“”€ -_.:;"))
TEXT = st.text(alphabet=ALPHABET, max_size=40)
ROW = st.tuples(st.one_of(st.none(), st.integers(-10**6, 10**6)), st.one_of(st.none(), TEXT),
                st.one_of(st.none(), TEXT))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _python_tokens(text: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and text != "" else parts


@SETTINGS
@given(texts=st.lists(TEXT, min_size=1, max_size=10))
def test_tokens_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.t for r in df.select("id", ft.tokens("text").alias("t")).collect()}
    assert got == {i: _python_tokens(t) for i, t in enumerate(texts)}
