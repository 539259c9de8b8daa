"""Conversations rebuilt from quotes.  All messages here are made up for the tests."""

from __future__ import annotations

from newsflow.llm import quotations

MESSAGES = [
    (1, "Shall we meet on Monday?\nI have time after ten.\n\nBring the plans."),
    (2, "Monday is fine.\n\nAnn wrote:\n> Shall we meet on Monday? I have\n> time after ten.\n>\n> Bring the plans."),
    (3, "Bob wrote:\r\n> Monday is fine.\r\n>\r\n> Ann wrote:\r\n>> Bring the plans.\r\nSee you there."),
    (4, "> never sent\n> > Monday is fine.\n\nI am late"),
    (5, "> Bring the plans.\nWhich ones?\n\n> I have no such line\nWhat?"),
    (6, None), (7, ""), (8, "> > >"), (9, "> See me first\nA reply before its original"), (10, "See me first"),
    (11, "Thanks"), (12, "Thanks"), (13, "> Thanks\nWelcome"), (None, "> Thanks"), (3, "See you there."),
]


def test_replies_find_their_originals(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in MESSAGES], "message_id long, text string, parent_id string")
    rows = quotations.conversations(df).collect()
    assert len(rows) == len(MESSAGES)
    at = {r.message_id: (r.parent_id, r.conversation_id, r.reply_depth) for r in rows}
    assert at == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (2, 1, 2), 5: (1, 1, 1), 6: (None, 6, 0), 7: (None, 7, 0),
        8: (None, 8, 0), 9: (None, 9, 0), 10: (None, 10, 0), 11: (None, 11, 0), 12: (None, 12, 0), 13: (12, 12, 1), None: (None, None, 0),
    }
    text = {r.message_id: r.text for r in rows}
    assert text[2] == "Monday is fine." and text[3] == "See you there." and text[5] == "Which ones?\n\nWhat?" and text[6] == ""


def test_long_threads_and_popular_messages(spark):
    chain = [(i, f"line {i}" + (f"\n> line {i - 1}" if i else "")) for i in range(150)]
    star = [(1000 + i, f"answer {i}\n> line 0") for i in range(300)]
    out = quotations.conversations(spark.createDataFrame(chain + star, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_depth for r in out} == {i: i for i, _ in chain} | {i: 1 for i, _ in star}
    assert {r.conversation_id for r in out} == {0}


def test_the_rest_of_the_quote_tells_equal_messages_apart(spark):
    rows = [
        (1, "Is it red?"), (2, "Yes\n> Is it red?"), (3, "Is it blue?"), (4, "Yes\n> Is it blue?"),
        (5, "So red it is\n> Yes\n> > Is it red?"), (6, "So blue it is\n> Yes\n> > Is it blue?"), (7, "Good\n> Yes"),
    ]
    many = [(10 + i, f"question {i}" if i % 3 == 0 else f"Yes\n> question {i - 1}" if i % 3 == 1 else f"thanks {i}\n> Yes\n>> question {i - 2}") for i in range(1500)]
    late = [(2000, "At last\n> Yes\n>> question 0"), (2001, "Who?\n> Yes")]
    out = quotations.conversations(spark.createDataFrame(rows + many + late, "message_id long, text string")).collect()
    parent = {r.message_id: r.parent_id for r in out}
    assert [parent[i] for i in range(1, 8)] == [None, 1, None, 3, 2, 4, 4]
    assert all(parent[10 + i] == (10 + i - 1 if i % 3 else None) for i in range(1500))
    assert (parent[2000], parent[2001]) == (11, 1508)


def test_long_texts_and_empty_tables(spark):
    long = "word " * 200_000 + "\n" + ">" * 100_000 + "\n" + "> a\n" * 50_000
    df = spark.createDataFrame([(1, long)], "message_id long, text string")
    assert quotations.conversations(df).first().text == ("word " * 200_000).strip()
    assert quotations.conversations(df.where("message_id > 1")).count() == 0
