from datetime import datetime, timedelta

from eventide.llm import revisits

COLUMNS = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, address string"
START = datetime(2024, 3, 1)


def capture(record_id, url, minutes, status, headers, body=None):
    at = None if minutes is None else START + timedelta(minutes=minutes)
    return (record_id, url, at, status, headers, body, "extra column")


def test_outcomes(spark):
    page = "https://www.Example.org:443/a/?q=1"
    rows = [
        capture(1, page, 0, 200, {"ETag": '"x"', "Content-Type": "text/html", "Date": "old"}, "first"),
        capture(2, page, 90, 200, {"ETag": 'W/"y"', "etag": '"z"', "Date": "old"}, "second"),
        capture(3, "http://example.org/a?q=1#top", 30, 304, {"etag": 'W/"x"', "Date": "new", "Content-Type": "ignored"}),
        capture(4, page, 500, 304, {"Etag": '"y"'}),
        capture(5, page, 500, 304, {"Etag": '"x"'}),
        capture(6, page, 501, 304, None),
        capture(7, page, -1, 304, {"Etag": '"x"'}),
        capture(8, page, 90, 304, {"Etag": '"y"'}),
        capture(9, None, 90, 304, {}),
        capture(10, page, None, 304, {}),
        capture(11, "http://b.net", 0, 200, {"Last-Modified": "monday"}, None),
        capture(12, "http://b.net/", 5, 304, {"Last-Modified": "monday", "ETag": '"n"'}),
        capture(13, page, 600, 404, {}, "gone"),
    ]
    got = revisits.resolve_revisits(spark.createDataFrame(rows + rows[:5], COLUMNS)).collect()
    found = {r.record_id: (r.response_id, r.outcome, r.body) for r in got}
    assert len(got) == len(found) == 9
    assert found == {
        3: (1, "resolved", "first"), 4: (2, "resolved", "second"), 5: (2, "changed", None), 6: (2, "unconfirmed", "second"),
        7: (None, "missing", None), 8: (2, "resolved", "second"), 9: (None, "missing", None), 10: (None, "missing", None),
        12: (11, "resolved", None),
    }
    assert next(r.headers for r in got if r.record_id == 3) == {"etag": 'W/"x"', "date": "new", "content-type": "text/html"}


def test_empty_table(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], COLUMNS)).count() == 0
