"""Feed pages: classification of pages, flattening, first-seen and per-page codes."""

from __future__ import annotations

import datetime as dt
import json
from newsflow.sources import feed as feedsrc

T0 = dt.datetime(2019, 4, 1, 0, 0, 0)


def _page(results):
    return json.dumps({"response": {"status": "ok", "results": results}})


def _result(aid, section, headline="H", body="B", date="2019-01-26T10:00:00Z", fields=True):
    r = {"article_id": aid, "webPublicationDate": date}
    if section is not None:
        r["sectionName"] = section
    if fields:
        r["fields"] = {"headline": headline, "bodyText": body}
    return r


def _pages(spark):
    # Made-up landed pages: three usable, a duplicate landing, an error, bad JSON and a null payload.
    p0 = _page([_result(1, "Sport"), _result(2, "Books"), _result(3, "Sport"), _result(4, "Food")])
    p1 = _page([_result(5, "Food"), _result(6, "Sport", headline=None), _result(7, None), _result(8, "Food", fields=False)])
    rows = [
        (10, 1, 1, T0, 200, p0),
        (11, 1, 2, T0 + dt.timedelta(hours=1), 200, p1),
        (11, 1, 2, T0 + dt.timedelta(hours=1), 200, p1),
        (12, 2, 1, T0 + dt.timedelta(hours=2), 200, _page([])),
        (13, 2, 2, T0, 429, json.dumps({"message": "rate limited"})),
        (14, 2, 3, T0, 200, '{"response": {"results": [1, 2'),
        (15, 2, 4, T0, 500, None),
        (16, 2, 5, T0, 200, json.dumps({"message": "no response"})),
    ]
    return spark.createDataFrame(
        rows, "page_id long, window_id int, page_no int, requested_at timestamp, http_status int, payload string"
    )


def test_feed_scan_problems(spark):
    got = {r.page_id: (r.problem, r.n_results) for r in feedsrc.feed_scan(_pages(spark)).collect()}
    assert got == {
        10: (None, 4), 11: (None, 4), 12: (None, 0), 13: ("http_error", None),
        14: ("invalid_json", None), 15: ("http_error", None), 16: ("no_results", None),
    }


def test_article_merge_is_idempotent(spark, scratch):
    from newsflow.plans.articles import article_upsert

    folder = f"{scratch}/articles-test"
    pages = _pages(spark)
    first = sorted(article_upsert(spark, pages, folder).collect())
    again = sorted(article_upsert(spark, pages, folder).collect())
    assert first == again
    a6 = [r for r in first if r.article_id == 6][0]
    assert a6.headline is None and a6.fetches == 1


def test_page_without_status_is_an_http_error(spark):
    rows = [(20, 1, 1, T0, None, _page([_result(5, "Sport")]))]
    df = spark.createDataFrame(
        rows, "page_id long, window_id int, page_no int, requested_at timestamp, http_status int, payload string"
    )
    assert feedsrc.feed_scan(df).first().problem == "http_error"
    assert feedsrc.feed_flatten(df).count() == 0
