"""Per-account sequence rules against plain sequential models, on random made-up payments."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.plans import payments as P
from eventide.plans import people as PE

SCHEMA = "txn_id long, account_id long, event_time_ms long, arrival_ts timestamp, amount double"
T0 = dt.datetime(2024, 3, 1)

amounts = st.sampled_from([0.5, 0.999, 1.0, -2.0, 20.0, 500.0, 500.01, 900.0, math.nan, None, 0.285, 2.675])
txn = st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 400), amounts)


def _rows(drawn):
    return [(i, a, 0, T0 + dt.timedelta(seconds=s), amt) for i, (a, s, amt) in enumerate(drawn)]


def _by_account(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def fraud_model(rows, timeout_s=None):
    alerts = []
    for recs in _by_account(rows).values():
        prev = None
        for r in recs:
            amt = r[4]
            large = amt is not None and not math.isnan(amt) and amt > 500
            if prev is not None and large:
                p_amt = prev[4]
                small = p_amt is not None and not math.isnan(p_amt) and p_amt < 1
                fresh = timeout_s is None or (r[3] - prev[3]).total_seconds() < timeout_s
                if small and fresh:
                    alerts.append(r[0])
            prev = r
    return sorted(alerts)


def pairs_model(rows):
    out = []
    for acct, recs in _by_account(rows).items():
        vals = [int(Decimal(repr(r[4] * 100.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                for r in recs if r[4] is not None and not math.isnan(r[4])]
        for i in range(len(vals) // 2):
            total = vals[2 * i] + vals[2 * i + 1]
            out.append((acct, i + 1, int(abs(total) // 2) * (1 if total >= 0 else -1)))
    return sorted(out)


@settings(max_examples=12, deadline=None)
@given(st.lists(txn, min_size=1, max_size=50))
def test_fraud_rules_match_model(spark, drawn):
    rows = _rows(drawn)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.txn_id for r in P.small_then_large_alerts(df).collect()) == fraud_model(rows)
    got = sorted(r.txn_id for r in P.small_then_large_alerts(df, timeout_ms=60_000).collect())
    assert got == fraud_model(rows, timeout_s=60)


@settings(max_examples=12, deadline=None)
@given(st.lists(txn, min_size=1, max_size=50))
def test_pair_averages_match_model(spark, drawn):
    rows = _rows(drawn)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in P.count_window_average(df).collect()) == pairs_model(rows)


def test_sort_within_each_partition(spark):
    # Made-up people, spread over three partitions.
    people = spark.createDataFrame([(i, f"n{i}", None, None) for i in [200, 4, 5, 1, 77, 3, 50, 9, 8]],
                                   "person_id long, last_name string, country string, gender string")
    one = PE.sorted_within_partitions(people.coalesce(1))
    assert [r.person_id for r in one.collect()] == [1, 3, 4, 5, 8, 9, 50, 77, 200]
    many = PE.sorted_within_partitions(people.repartition(3)).withColumn("pid", F.spark_partition_id())
    seen = {}
    for r in many.collect():
        seen.setdefault(r.pid, []).append(r.person_id)
    assert all(ids == sorted(ids) for ids in seen.values())
    assert sorted(i for ids in seen.values() for i in ids) == [1, 3, 4, 5, 8, 9, 50, 77, 200]
