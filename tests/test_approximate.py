"""Estimates stay within their error bounds of exact counts and ranks."""

import bisect
import math

from pyspark.sql import functions as F

from eventide.plans import payments as P
from eventide.plans import text as T


def within(estimated, exact, share):
    estimated, exact = dict(map(tuple, estimated.collect())), dict(map(tuple, exact.collect()))
    assert estimated.keys() == exact.keys() and exact
    assert all(abs(estimated[k] - n) <= share * n for k, n in exact.items())


def test_distinct_accounts_within_five_percent(spark, sf_small):
    hour = F.timestamp_seconds(F.floor(F.col("event_time_ms") / 3_600_000) * 3600)
    exact = spark.read.parquet(f"{sf_small}/transactions.parquet").groupBy(hour).agg(F.count_distinct("account_id"))
    within(P.approx_distinct_accounts_hourly(spark, sf_small).select("window_start", "accounts"), exact, 0.05)


def test_distinct_words_within_five_percent(spark, sf_small):
    exact = T.tokenize_lower(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/message_log.parquet").where("topic = 'text-lines'").select("partition", "offset", "timestamp"),
        ["partition", "offset"],
    ).groupBy(F.to_date("timestamp")).agg(F.count_distinct("token"))
    within(T.approx_distinct_words_daily(spark, sf_small).select("day", "distinct_words"), exact, 0.05)


def test_percentiles_within_one_percent_of_rank(spark, sf_small):
    txns = spark.read.parquet(f"{sf_small}/transactions.parquet").dropDuplicates(["txn_id"])
    valid = txns.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    days = valid.groupBy(F.to_date(F.timestamp_millis("event_time_ms")).alias("day")).agg(F.sort_array(F.collect_list("amount")).alias("amounts"))
    amounts = {r.day: r.amounts for r in days.collect()}
    found = P.approx_amount_percentiles_daily(spark, sf_small).collect()
    assert {r.day: r.n for r in found} == {day: len(a) for day, a in amounts.items()}
    for r in found:
        ranked = amounts[r.day]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect.bisect_left(ranked, value) + 1, bisect.bisect_right(ranked, value)
            wanted, slack = math.ceil(q * r.n), 0.01 * r.n
            assert low <= high and low - slack <= wanted <= high + slack
