"""Typed and lenient CSV scans and text lines on small files written by the test."""

import datetime as dt
import os

import pytest


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_producer_records_and_broker_options(spark):
    from eventide.sources.topics import as_producer_records, broker_options

    df = spark.createDataFrame([(0, 5, "HELLO"), (1, 6, None)], "partition int, offset long, value string")
    recs = as_producer_records(df, "out-topic", keep=("offset",)).collect()
    assert [(r.offset, r.key, None if r.value is None else bytes(r.value), r.topic) for r in recs] == [
        (5, None, b"HELLO", "out-topic"), (6, None, None, "out-topic")]
    opts = broker_options("broker:9092", "text-lines", starting="latest", **{"kafka.group.id": "g"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "text-lines", "startingOffsets": "latest",
                    "kafka.group.id": "g"}
