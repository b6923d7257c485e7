"""Chat-record decoding, quarantine and daily backups on made-up records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import messages as M

LOG = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def log(spark, values, topic="chat-messages", times=None):
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else bytearray(v if isinstance(v, bytes) else json.dumps(v).encode())
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((topic, 0, i, None, raw, ts, 0))
    return spark.createDataFrame(rows, LOG)


def chat(sent_at, sender="ann", recipient="bob", message="hi"):
    # A made-up chat message for the test.
    return {"sender": sender, "recipient": recipient, "sentAt": sent_at, "message": message}


def test_json_envelope_and_kinds(spark):
    values = [{"kind": "ping", "n": 2}, {"kind": 5, "n": 1.5}, {"kind": "ping", "n": 3}, b"not json", [1]]
    recs = log(spark, values, topic="json-events")
    kinds = {(r.kind, r.events, r.n_sum) for r in M.json_kind_counts(recs).collect()}
    assert kinds == {("ping", 2, 5), (None, 1, None)}
    with pytest.raises(Exception, match="not JSON"):
        M.json_envelope(recs).count()
    ok = M.json_envelope(log(spark, values[:3], topic="json-events"))
    row = ok.select(F.to_json("value").alias("v"), "metadata").first()
    assert json.loads(row.v) == {"kind": "ping", "n": 2} and row.metadata.topic == "json-events"


def test_numbered_records_lines(spark):
    recs = log(spark, [b"a", None, b"c"], topic="text-lines")
    got = sorted((r.n, r.line.split(": ", 1)[1]) for r in M.numbered_records(recs).collect())
    assert got == [(1, "(a,1)"), (2, "(null,2)"), (3, "(c,3)")]
