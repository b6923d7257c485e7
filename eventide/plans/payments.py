"""Payment jobs over the ``transactions`` table.

Transactions arrive at least once: a redelivered row is an exact copy, so
jobs that count transactions first drop copies by ``txn_id``. Arrival order
is ``arrival_ts`` then ``txn_id``; a copy is a separate arrival right after
its twin. One account can hold a large share of all rows, so per-account
scans are bucketed by arrival time, finer for hot accounts (see
``eventide.operators.ordered``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.functions.time import from_epoch_millis, utc_date, window_start
from eventide.operators import ordered
from eventide.operators.patterns import FLAG_TIMEOUT_MS, small_then_large
from eventide.operators.windows import sessions
from eventide.sources.tables import read_table

ARRIVAL = ("arrival_ts", "txn_id")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (copies carry identical values)."""
    return txns.dropDuplicates(["txn_id"])


def valid_amount(col: str = "amount"):
    """The amount, or null when it is null or NaN."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def alert_every_transaction(txns: DataFrame) -> DataFrame:
    """One alert per transaction row; the alert id is the account id."""
    return txns.select(F.col("account_id").alias("id"), "txn_id")


def small_then_large_alerts(txns: DataFrame, timeout_ms: int | None = None) -> DataFrame:
    """Alerts: a large amount directly after a small one on the same account."""
    hits = small_then_large(txns, key="account_id", order=ARRIVAL, clock="arrival_ts", timeout_ms=timeout_ms)
    return hits.select(F.col("account_id").alias("id"), "txn_id", "arrival_ts", "amount")


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per account and UTC day of arrival."""
    return alerts.groupBy(F.col("id").alias("account_id"), utc_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts")
    )


def cents(col: str = "amount"):
    """Amount times 100 in double precision, rounded half away from zero, as a long."""
    return F.round(F.col(col) * F.lit(100.0), 0).cast("long")


def count_window_average(txns: DataFrame, size: int = 2) -> DataFrame:
    """Per account, average each run of ``size`` successive amounts, in whole cents.

    Null and NaN amounts are skipped. Runs do not overlap; an incomplete last
    run emits nothing. The division truncates toward zero.
    """
    vals = txns.where(F.col("amount").isNotNull() & ~F.isnan("amount")).withColumn("_cents", cents())
    bucket = ordered.load_time_bucket(vals, "account_id", "arrival_ts")
    numbered = ordered.row_numbers(vals, ["account_id"], list(ARRIVAL), bucket, "_n")
    runs = numbered.withColumn("pair_no", F.floor((F.col("_n") - 1) / size).cast("long") + 1)
    agg = runs.groupBy("account_id", "pair_no").agg(F.count(F.lit(1)).alias("_k"), F.sum("_cents").alias("_s"))
    return agg.where(F.col("_k") == size).select(
        "account_id", "pair_no", F.expr(f"_s div {int(size)}").alias("avg_cents")
    )


def ingest_clean(txns: DataFrame) -> DataFrame:
    """Distinct transactions with event time as a millisecond timestamp."""
    return distinct_transactions(txns).select(
        "txn_id", "account_id", from_epoch_millis("event_time_ms").alias("event_ts"), "arrival_ts", "amount"
    )


def account_totals(txns: DataFrame) -> DataFrame:
    """Per account: distinct transactions, total of valid amounts, last arrival."""
    return distinct_transactions(txns).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(valid_amount()), F.lit(0.0)).alias("total_amount"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )


def running_balance(txns: DataFrame) -> DataFrame:
    """Running sum of each account's amounts in arrival order; null and NaN add 0.

    Copies of a transaction share account and arrival time, so they are
    dropped within the scan's partitioning rather than by a separate shuffle.
    """
    run = ordered.running_sum(
        txns, ["account_id"], list(ARRIVAL), ordered.load_time_bucket(txns, "account_id", "arrival_ts"),
        F.coalesce(valid_amount(), F.lit(0.0)), "running_total", distinct_on=["txn_id"],
    )
    return run.select("txn_id", "account_id", "running_total")


def global_numbering(txns: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Number every row 1..N in arrival order, without a single-task sort.

    ``bucket`` overrides the arrival-time buckets sized to the input.
    """
    bucket = ordered.sized_time_bucket(txns, "arrival_ts") if bucket is None else bucket
    numbered = ordered.row_numbers(txns, [], list(ARRIVAL), bucket, "n")
    return numbered.select("n", "txn_id")


def lateness_daily(txns: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Per UTC day of event time: transactions, late ones, and the largest lateness."""
    d = distinct_transactions(txns)
    late_us = F.unix_micros("arrival_ts") - F.col("event_time_ms") * 1000
    return d.groupBy(utc_date(from_epoch_millis("event_time_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(late_us > late_after_s * 1_000_000, 1)).alias("late_txns"),
        (F.max(late_us) / 1e6).alias("max_lateness_s"),
    )


def hourly_spend(txns: DataFrame) -> DataFrame:
    """Per account and event-time hour: transactions and total of valid amounts."""
    d = distinct_transactions(txns)
    return d.groupBy("account_id", window_start(from_epoch_millis("event_time_ms"), 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum(valid_amount()), F.lit(0.0)).alias("total_amount")
    )


def top_accounts_daily(txns: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of event time, the ``k`` accounts with the largest total.

    The rank filter lets Spark keep only ``k`` rows per day in each task
    before the shuffle (a window group limit).
    """
    d = distinct_transactions(txns).where(valid_amount().isNotNull())
    totals = d.groupBy(utc_date(from_epoch_millis("event_time_ms")).alias("day"), "account_id").agg(
        F.sum("amount").alias("total_amount")
    )
    w = Window.partitionBy("day").orderBy(F.col("total_amount").desc(), F.col("account_id").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", "rank", "account_id", "total_amount"
    )


def distinct_accounts_hourly(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per event-time hour (HyperLogLog++)."""
    return txns.groupBy(window_start(from_epoch_millis("event_time_ms"), 3600).alias("window_start")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts")
    )


def amount_percentiles_daily(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: exact count and approximate 50th, 90th and 99th percentile amounts."""
    d = distinct_transactions(txns).where(valid_amount().isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy(utc_date(from_epoch_millis("event_time_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def filter_above(txns: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Rows whose amount is strictly above ``threshold``; null and NaN never pass."""
    return txns.where((F.col("amount") > threshold) & ~F.isnan("amount"))


def split_by_sign(txns: DataFrame) -> DataFrame:
    """Route rows to branch ``positive`` (amount > 0) or ``non_positive`` (<= 0).

    Null and NaN amounts go to neither branch. Write the result with
    ``write.partitionBy("branch")`` to give each branch its own folder.
    """
    branch = F.when(F.isnan("amount"), None).when(F.col("amount") > 0, "positive").when(F.col("amount") <= 0, "non_positive")
    return txns.select("txn_id", branch.alias("branch")).where(F.col("branch").isNotNull())


def sum_above(txns: DataFrame, threshold: float = 30.0) -> DataFrame:
    """One row with the sum of amounts above ``threshold``; no row when none qualifies."""
    kept = filter_above(txns, threshold)
    return kept.agg(F.sum("amount").alias("total")).where(F.col("total").isNotNull())


def tumbling_max(
    txns: DataFrame, window_seconds: int = 5, delay_ms: int = 20_000
) -> DataFrame:
    """Per event-time window, the transaction with the largest amount.

    Rows are read in arrival order with a bounded-delay watermark; rows whose
    window had closed are dropped. Ties go to the earliest arrival.
    """
    from eventide.operators.windows import closed_before, tumbling_end, with_watermark_before

    ev = txns.withColumn("_event_ts", from_epoch_millis("event_time_ms"))
    wm = with_watermark_before(ev, "_event_ts", list(ARRIVAL), delay_ms=delay_ms)
    kept = wm.where(~closed_before(tumbling_end("_event_ts", window_seconds)))
    kept = kept.where(valid_amount().isNotNull())
    rank = F.struct(F.col("amount"), (-F.unix_micros("arrival_ts")).alias("a"), (-F.col("txn_id")).alias("t"))
    best = F.max_by(F.struct("txn_id", "account_id", "amount"), rank)
    return kept.groupBy(window_start("_event_ts", window_seconds).alias("window_start")).agg(best.alias("_b")).select(
        "window_start", "_b.txn_id", "_b.account_id", "_b.amount"
    )


def velocity_features(txns: DataFrame, span_seconds: int = 86_400, slots: int = 96) -> DataFrame:
    """For each transaction, its account's transactions in the ``span_seconds`` before it arrived: count and total.

    One arriving exactly the span earlier counts, one arriving at the same
    instant does not. Copies count once; null and NaN amounts count but add
    nothing. Each transaction stands in its account's slot of time twice: when it
    arrived, and when the span after it ends. So a slot holds both ends of the
    spans of its transactions. A slot is as long as the span, or, for accounts
    with a large share of the rows, one of ``slots`` parts; the parts between
    the ends come from totals. Amounts are only ever added, so tiny, huge and
    infinite ones keep their effect.
    """
    span = span_seconds * 1_000_000
    slots = math.gcd(span, slots)  # so that the parts fill the span
    busy = [k for k in ordered.hot_keys(txns, "account_id") if k is not None]
    once = distinct_transactions(txns).select(
        "txn_id", "account_id", F.unix_micros("arrival_ts").alias("us"), F.coalesce(valid_amount(), F.lit(0.0)).alias("amount")
    )
    event = lambda at, arrives: F.struct(at.alias("us"), F.lit(arrives).alias("arrives"))
    width = F.when(F.col("account_id").isin(busy), span // slots).otherwise(span) if busy else F.lit(span)
    events = once.withColumn("e", F.explode(F.array(event(F.col("us"), True), event(F.col("us") + span, False)))).select(
        F.when(F.col("e.arrives"), F.col("txn_id")).alias("txn_id"), "account_id", "e.us", "e.arrives", "amount",
        F.floor(F.col("e.us") / width).alias("slot"),
    )
    in_slot = Window.partitionBy("account_id", "slot")
    earlier = in_slot.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    later = in_slot.orderBy(-F.col("us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    arrived, ending = F.col("arrives"), ~F.col("arrives")
    priors = events.select(
        "txn_id", "account_id", "slot", "arrives",
        (F.count_if(arrived).over(earlier) + F.count_if(ending).over(later)).alias("n"),
        (_total(F.when(arrived, F.col("amount")), earlier) + _total(F.when(ending, F.col("amount")), later)).alias("total"),
    ).where("arrives")
    if busy:
        whole = Window.partitionBy("account_id").orderBy("slot").rangeBetween(1 - slots, -1)
        parts = events.where(arrived & F.col("account_id").isin(busy)).groupBy("account_id", "slot").agg(
            F.count("*").alias("n"), F.sum("amount").alias("total")
        )
        between = parts.select("account_id", "slot", F.sum("n").over(whole).alias("more"), F.sum("total").over(whole).alias("more_total"))
        priors = priors.join(between, ["account_id", "slot"], "left").withColumns({
            "n": F.col("n") + F.coalesce("more", F.lit(0)), "total": F.col("total") + F.coalesce("more_total", F.lit(0.0))
        })
    return priors.select("txn_id", "account_id", F.col("n").alias("prior_txns"), F.col("total").alias("prior_total"))


def _total(amount: Column, window: WindowSpec) -> Column:
    """Sum over a window, 0 if nothing is in it."""
    return F.coalesce(F.sum(amount).over(window), F.lit(0.0))


def total_restatements(txns: DataFrame) -> DataFrame:
    """Account totals reported at a day's close that late transactions changed.

    A day's report holds what arrived before the midnight (UTC) that ends it.
    One row per account and day with a late transaction: the reported and the
    final number and total. Copies count once; null and NaN amounts count as
    transactions but add nothing.
    """
    event_time = from_epoch_millis("event_time_ms")
    midnight = F.floor(F.unix_micros(event_time) / 86_400_000_000) * 86_400_000_000 + 86_400_000_000
    on_time = F.unix_micros("arrival_ts") < midnight
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    days = distinct_transactions(txns).groupBy("account_id", utc_date(event_time).alias("day")).agg(
        F.count_if(on_time).alias("reported_txns"), total(F.when(on_time, valid_amount())).alias("reported_total"),
        F.count("*").alias("final_txns"), total(valid_amount()).alias("final_total"),
    )
    return days.where("final_txns > reported_txns")


def arrival_sessions(txns: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Each account's transactions grouped into sessions that a pause of more than ``gap_ms`` in arrivals ends."""
    found = sessions(txns.select("account_id", "arrival_ts"), ["account_id"], "arrival_ts", gap_ms)
    return found.select(
        "account_id", "session_start",
        (F.col("session_last") + F.expr(f"INTERVAL {int(gap_ms) - 1} MILLISECONDS")).alias("session_rowtime"),
        F.col("events").alias("txns"),
    )


# Jobs: (spark, folder) -> DataFrame over the transactions table.

def fraud_alert_every_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return alert_every_transaction(transactions(spark, folder))


def fraud_small_then_large(spark: SparkSession, folder: str) -> DataFrame:
    return small_then_large_alerts(transactions(spark, folder))


def fraud_small_then_large_timeout(spark: SparkSession, folder: str) -> DataFrame:
    return small_then_large_alerts(transactions(spark, folder), timeout_ms=FLAG_TIMEOUT_MS)


def fraud_alert_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return alert_counts_daily(small_then_large_alerts(transactions(spark, folder)))


def count_window_average_cents(spark: SparkSession, folder: str) -> DataFrame:
    return count_window_average(transactions(spark, folder))


def transaction_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_clean(transactions(spark, folder))


def account_balance_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return account_totals(transactions(spark, folder))


def running_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    return running_balance(transactions(spark, folder))


def global_arrival_numbering(spark: SparkSession, folder: str) -> DataFrame:
    return global_numbering(transactions(spark, folder))


def transaction_lateness_daily(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_daily(transactions(spark, folder))


def account_hourly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_spend(transactions(spark, folder))


def top_accounts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return top_accounts_daily(transactions(spark, folder))


def approx_distinct_accounts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_accounts_hourly(transactions(spark, folder))


def approx_amount_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return amount_percentiles_daily(transactions(spark, folder))


def filter_amount_above(spark: SparkSession, folder: str) -> DataFrame:
    return filter_above(transactions(spark, folder))


def split_transactions_by_sign(spark: SparkSession, folder: str) -> DataFrame:
    return split_by_sign(transactions(spark, folder))


def sum_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return sum_above(transactions(spark, folder))


def tumbling_max_amount(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_max(transactions(spark, folder))


def account_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_features(transactions(spark, folder))


def daily_total_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return total_restatements(transactions(spark, folder))


def account_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_sessions(transactions(spark, folder))


# DuckDB statements stating what the jobs above return, over views named
# after the tables. Tests compare each job with its statement.

ALERTS_SMALL_THEN_LARGE_SQL = """
WITH t AS (
  SELECT *, lag(amount) OVER (PARTITION BY account_id ORDER BY arrival_ts, txn_id) AS prev_amount
  FROM transactions)
SELECT account_id AS id, txn_id, arrival_ts, amount FROM t
WHERE amount > 500 AND NOT isnan(amount) AND prev_amount < 1 AND NOT isnan(prev_amount)
"""

ALERTS_SMALL_THEN_LARGE_TIMEOUT_SQL = """
WITH t AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(arrival_ts) OVER w AS prev_ts
  FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, txn_id))
SELECT account_id AS id, txn_id, arrival_ts, amount FROM t
WHERE amount > 500 AND NOT isnan(amount) AND prev_amount < 1 AND NOT isnan(prev_amount)
  AND arrival_ts - prev_ts < INTERVAL 60 SECOND
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT id AS account_id, CAST(timezone('UTC', arrival_ts) AS DATE) AS day, count(*) AS alerts
FROM ({ALERTS_SMALL_THEN_LARGE_SQL}) GROUP BY ALL
"""

ALERT_EVERY_TRANSACTION_SQL = "SELECT account_id AS id, txn_id FROM transactions"

COUNT_WINDOW_AVERAGE_SQL = """
WITH v AS (
  SELECT account_id, CAST(round(amount * 100.0) AS BIGINT) AS c,
         row_number() OVER (PARTITION BY account_id ORDER BY arrival_ts, txn_id) AS n
  FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT account_id, (n - 1) // 2 + 1 AS pair_no,
       CAST(trunc(sum(c) / 2) AS BIGINT) AS avg_cents
FROM v GROUP BY account_id, (n - 1) // 2 + 1 HAVING count(*) = 2
"""

INGEST_DEDUP_SQL = """
SELECT DISTINCT txn_id, account_id, make_timestamptz(event_time_ms * 1000) AS event_ts, arrival_ts, amount
FROM transactions
"""

ACCOUNT_TOTALS_SQL = """
SELECT account_id, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS total_amount,
       max(arrival_ts) AS last_arrival_ts
FROM (SELECT DISTINCT * FROM transactions) GROUP BY account_id
"""

RUNNING_BALANCE_SQL = """
SELECT txn_id, account_id,
       sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END)
         OVER (PARTITION BY account_id ORDER BY arrival_ts, txn_id ROWS UNBOUNDED PRECEDING) AS running_total
FROM (SELECT DISTINCT * FROM transactions)
"""

GLOBAL_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY arrival_ts, txn_id) AS n, txn_id FROM transactions
"""

LATENESS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
l AS (SELECT CAST(timezone('UTC', make_timestamptz(event_time_ms * 1000)) AS DATE) AS day,
             (epoch_us(arrival_ts) - event_time_ms * 1000) AS late_us FROM d)
SELECT day, count(*) AS txns, count(*) FILTER (WHERE late_us > 300000000) AS late_txns,
       max(late_us) / 1e6 AS max_lateness_s
FROM l GROUP BY day
"""

HOURLY_SPEND_SQL = """
SELECT account_id, make_timestamptz((event_time_ms // 3600000) * 3600000000) AS window_start,
       count(*) AS txns, coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS total_amount
FROM (SELECT DISTINCT * FROM transactions) GROUP BY ALL
"""

TOP_ACCOUNTS_DAILY_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', make_timestamptz(event_time_ms * 1000)) AS DATE) AS day, account_id,
         sum(amount) AS total_amount
  FROM (SELECT DISTINCT * FROM transactions) WHERE amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_amount DESC, account_id) AS rank FROM t)
SELECT day, CAST(rank AS INTEGER) AS rank, account_id, total_amount FROM r WHERE rank <= 10
"""

FILTER_ABOVE_SQL = """
SELECT * FROM transactions WHERE amount > 30 AND NOT isnan(amount)
"""

SPLIT_BY_SIGN_SQL = """
SELECT txn_id, CASE WHEN amount > 0 THEN 'positive' ELSE 'non_positive' END AS branch
FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)
"""

SUM_ABOVE_SQL = """
SELECT sum(amount) AS total FROM transactions WHERE amount > 30 AND NOT isnan(amount) HAVING count(*) > 0
"""

TUMBLING_MAX_SQL = """
WITH o AS (
  SELECT *, make_timestamptz(event_time_ms * 1000) AS ev,
         max(event_time_ms) OVER (ORDER BY arrival_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_ms
  FROM transactions),
k AS (
  SELECT *, (event_time_ms // 5000) * 5000 AS ws FROM o
  WHERE wm_ms IS NULL OR (event_time_ms // 5000) * 5000 + 5000 - 1 > wm_ms - 20000),
v AS (SELECT * FROM k WHERE amount IS NOT NULL AND NOT isnan(amount)),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY amount DESC, arrival_ts, txn_id) AS rn FROM v)
SELECT make_timestamptz(ws * 1000) AS window_start, txn_id, account_id, amount FROM r WHERE rn = 1
"""

VELOCITY_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) txn_id, account_id, epoch_us(arrival_ts) AS us, amount FROM transactions)
SELECT txn_id, account_id, count(*) OVER w AS prior_txns,
       coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END) OVER w, 0.0) AS prior_total
FROM d WINDOW w AS (PARTITION BY account_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
"""

ARRIVAL_SESSIONS_SQL = """
WITH t AS (SELECT account_id, epoch_us(arrival_ts) AS us FROM transactions),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY account_id ORDER BY us) <= 60000000 THEN 0 ELSE 1 END AS opens FROM t),
s AS (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY us, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT account_id, make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us) + 59999000) AS session_rowtime, count(*) AS txns
FROM s GROUP BY account_id, session
"""

RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) account_id, event_time_ms // 86400000 AS day, epoch_us(arrival_ts) // 86400000000 AS arrived,
                  CASE WHEN NOT isnan(amount) THEN amount END AS amount FROM transactions)
SELECT account_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day,
       count(*) FILTER (WHERE arrived <= day) AS reported_txns, coalesce(sum(amount) FILTER (WHERE arrived <= day), 0.0) AS reported_total,
       count(*) AS final_txns, coalesce(sum(amount), 0.0) AS final_total
FROM d GROUP BY ALL HAVING final_txns > reported_txns
"""
