"""Feed ingest and the scoring feed: codes, quarantine, record encoding, newest articles."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from newsflow.plans import ingest

T0 = dt.datetime(2019, 4, 1)


def _pages(spark):
    # Made-up landed pages: the same article re-fetched later with a new section and text.
    def res(aid, section, date, headline="H", body="B", fields=True):
        r = {"article_id": aid, "webPublicationDate": date, "sectionName": section}
        if fields:
            r["fields"] = {"headline": headline, "bodyText": body}
        return r

    p1 = {"response": {"results": [res(1, "World news", "2019-01-26T08:00:00Z", "Old", "text"),
                                   res(2, "Sport", "2019-01-27T23:00:00Z"),
                                   res(3, "Food", "2019-01-25T10:00:00Z", fields=False)]}}
    p2 = {"response": {"results": [res(1, "World news", "2019-01-26T09:00:00Z", "New", "text"),
                                   res(4, "Books", "2019-01-26T12:00:00Z", None, "only body")]}}
    rows = [(1, 1, 1, T0, 200, json.dumps(p1)), (2, 1, 1, T0 + dt.timedelta(days=1), 200, json.dumps(p2)),
            (3, 1, 2, T0, 500, None)]
    return spark.createDataFrame(
        rows, "page_id long, window_id int, page_no int, requested_at timestamp, http_status int, payload string"
    )


def test_ingest_rows_codes_and_values(spark):
    rows = {(r.page_id, r.pos): r for r in ingest.feed_ingest_rows(_pages(spark)).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (2, 1)}
    assert rows[(1, 0)].code == 0 and rows[(1, 1)].code == 1 and rows[(2, 1)].code == 2
    assert bytes(rows[(1, 0)].value).decode() == "0||Old text"
    assert bytes(rows[(2, 1)].value).decode() == "2||only body"
    assert bytes(rows[(2, 1)].key).decode() == "4"


def test_quarantine_reasons(spark):
    got = {(r.page_id, r.pos): r.reason for r in ingest.quarantine(_pages(spark)).collect()}
    assert got == {(3, None): "http_error", (1, 2): "missing_fields"}


def test_scoring_feed_takes_latest_version_and_range(spark):
    cand = ingest.ingest_candidates(_pages(spark))
    dictionary = ingest.section_dictionary(cand)
    got = ingest.newest_coded_articles(cand, dictionary, "2019-01-26", "2019-01-27", n=2).collect()
    assert [r.article_id for r in got] == [2, 4]
    all_rows = {r.article_id: r for r in ingest.newest_coded_articles(cand, dictionary, "2019-01-26",
                                                                       "2019-01-27", n=10).collect()}
    assert bytes(all_rows[1].value).decode() == "0||New text"
    assert all_rows[1].published_at == dt.datetime(2019, 1, 26, 9, 0)
