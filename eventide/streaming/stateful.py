"""Per-key state for streams.

Each handler receives one key's rows of a micro-batch, sorts them by the
stream's order (rows of one batch arrive in no particular order), works on
them as whole pandas columns, and keeps only what the next batch needs in
the state store. State is saved with the query's checkpoint, so it survives
restarts. Across micro-batches, the order of the stream itself holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from eventide.operators.joins import changelog_pairs
from eventide.operators.patterns import LARGE_AMOUNT, SMALL_AMOUNT
from eventide.plans.payments import cents
from eventide.plans.sensors import SILENCE_SECONDS
from eventide.session import ship_package
from eventide.streaming.keyed import use_processor_state


def _batch(batches: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    return pd.concat(list(batches), ignore_index=True).sort_values(list(order), kind="stable").reset_index(drop=True)


def _micros(ts: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ts, utc=True).astype("int64") // 1000).to_numpy()


def small_then_large_stream(
    txns: DataFrame,
    timeout_ms: int | None = None,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    buckets: int = 512,
) -> DataFrame:
    """Alerts of the small-then-large rule over a transaction stream.

    Accounts are hashed into ``buckets``, and one Python call handles all
    accounts of a bucket. Its state lists the accounts whose last arrival was
    small, with the time of that arrival (``arrival_ts``); other accounts need
    none. Payments without an account raise no alert. Output: id, txn_id,
    arrival_ts, amount.
    """
    ship_package(txns.sparkSession)
    timeout_us = None if timeout_ms is None else int(timeout_ms) * 1000

    def run(key, batches, state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(batches, ["account_id", "arrival_ts", "txn_id"])
        account, clock = pdf["account_id"].to_numpy(), _micros(pdf["arrival_ts"])
        amount = pdf["amount"].astype("float64").to_numpy()
        is_small = np.nan_to_num(amount, nan=np.inf) < small
        is_large = np.nan_to_num(amount, nan=-np.inf) > large
        first = np.append(True, account[1:] != account[:-1])
        last = np.append(first[1:], True)
        prev_small = np.append(False, is_small[:-1])
        prev_clock = np.append(0, clock[:-1])
        # Each account's first row follows what the state knows of that account.
        pending, since = (np.array(v, "int64") for v in (state.get if state.exists else ([], [])))
        if len(pending):
            at = np.minimum(np.searchsorted(pending, account[first]), len(pending) - 1)
            prev_small[first], prev_clock[first] = pending[at] == account[first], since[at]
        else:
            prev_small[first] = False
        hit = is_large & prev_small
        if timeout_us is not None:
            hit &= (clock - prev_clock) < timeout_us
        quiet = ~np.isin(pending, account)
        pending = np.append(pending[quiet], account[last & is_small])
        since = np.append(since[quiet], clock[last & is_small])
        if len(pending):
            order = np.argsort(pending)
            state.update((pending[order].tolist(), since[order].tolist()))
        elif state.exists:
            state.remove()
        if hit.any():
            yield pdf.loc[hit, ["account_id", "txn_id", "arrival_ts", "amount"]].rename(columns={"account_id": "id"})

    known = txns.where(F.col("account_id").isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(buckets)))
    return known.groupBy("bucket").applyInPandasWithState(
        run, "id long, txn_id long, arrival_ts timestamp, amount double", "pending array<long>, since array<long>",
        "append", GroupStateTimeout.NoTimeout,
    )


def running_counts_stream(df: DataFrame, key: str, order: Sequence[str], out: str = "running_count") -> DataFrame:
    """Add ``out``: the key's count so far, including this row, across micro-batches.

    State per key is one number. Output: the input columns plus ``out``.
    """
    ship_package(df.sparkSession)
    schema = StructType([*df.schema.fields, StructField(out, LongType(), True)])

    def run(k, batches, state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(batches, order)
        base = state.get[0] if state.exists else 0
        pdf[out] = np.arange(base + 1, base + len(pdf) + 1, dtype="int64")
        state.update((int(base + len(pdf)),))
        yield pdf

    return df.groupBy(key).applyInPandasWithState(run, schema, "seen long", "append", GroupStateTimeout.NoTimeout)


def count_window_average_stream(txns: DataFrame, size: int = 2) -> DataFrame:
    """Per account, averages of successive runs of ``size`` amounts in whole cents.

    State holds the pending values of an incomplete run and the number of
    runs emitted. Division truncates toward zero. Output: account_id,
    pair_no, avg_cents.
    """
    ship_package(txns.sparkSession)

    def run(key, batches, state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(batches, ["arrival_ts", "txn_id"])
        pending, done = ([], 0) if not state.exists else (json.loads(state.get[0]), state.get[1])
        values = pending + pdf["cents"].tolist()
        full = len(values) // size
        rows = []
        for i in range(full):
            total = sum(values[i * size:(i + 1) * size])
            rows.append((key[0], done + i + 1, int(abs(total) // size) * (1 if total >= 0 else -1)))
        state.update((json.dumps(values[full * size:]), done + full))
        if rows:
            yield pd.DataFrame.from_records(rows, columns=["account_id", "pair_no", "avg_cents"])

    valid = txns.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    return valid.select("account_id", "arrival_ts", "txn_id", cents().cast("long").alias("cents")).groupBy("account_id").applyInPandasWithState(
        run, "account_id long, pair_no long, avg_cents long", "pending string, runs long",
        "append", GroupStateTimeout.NoTimeout,
    )


class _RulePairs(StatefulProcessor):
    """Matches items by the rules of one part; state is one entry per rule and one per (colour, rule) buffer."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rules = handle.getMapState("rules", "rule_id long", "first_shape string, second_shape string, effective_seq long")
        self.buffers = handle.getMapState("buffers", "color string, rule_id long", "seqs array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        for r in pdf[pdf["kind"] == "rule"].itertuples(index=False):
            if not self.rules.containsKey((r.rule_id,)):
                self.rules.updateValue((r.rule_id,), (r.first_shape, r.second_shape, r.effective_seq))
        items = pdf[pdf["kind"] == "item"].sort_values("seq", kind="stable")
        if items.empty:
            return
        by_shape: dict[str, list[tuple]] = {}
        for (rule_id,), (first, second, after) in list(self.rules.iterator()):
            for shape in {first, second}:
                by_shape.setdefault(shape, []).append((rule_id, shape == second, shape == first, after))
        touched: dict[tuple[str, int], list[int]] = {}
        out = []
        for seq, color, shape in zip(items["seq"].tolist(), items["color"], items["shape"]):
            for rule_id, closes, opens, after in by_shape.get(shape, ()):
                if seq <= after:
                    continue
                at = (color, rule_id)
                if at not in touched:
                    touched[at] = list(self.buffers.getValue(at)[0]) if self.buffers.containsKey(at) else []
                if closes:
                    out.extend((rule_id, color, first, seq) for first in touched[at])
                    touched[at] = []
                if opens:
                    touched[at].append(seq)
        for at, seqs in touched.items():
            self.buffers.updateValue(at, (seqs,))
        if out:
            yield pd.DataFrame.from_records(out, columns=["rule_id", "color", "first_seq", "second_seq"])

    def close(self) -> None:
        pass


def rule_pairs_stream(items: DataFrame, rules: DataFrame, buckets: int = 64, rule_buckets: int = 8) -> DataFrame:
    """Shape-rule matching where rules arrive as a second stream.

    State is split by colour into ``buckets`` and by rule into
    ``rule_buckets``, so the rules share the work on a colour that most items
    have. An item goes to all parts of its colour's bucket, a rule to its part
    of every bucket. A micro-batch reads and rewrites only the buffers of
    colours and rules that its items touch. A rule covers items with ``seq``
    above its ``effective_seq``; results are exact when a rule arrives no
    later than the first item it covers. Output: rule_id, color, first_seq,
    second_seq.
    """
    ship_package(items.sparkSession)
    use_processor_state(items.sparkSession)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Numbers that do not apply are 0, as pandas would turn columns with nulls into floating point.
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    tagged_items = items.select(
        F.pmod(F.hash("color"), F.lit(buckets)).alias("bucket"), every(rule_buckets).alias("part"), F.lit("item").alias("kind"),
        F.col("seq").cast("long").alias("seq"), "color", "shape",
        zero.alias("rule_id"), none.alias("first_shape"), none.alias("second_shape"), zero.alias("effective_seq"),
    )
    tagged_rules = rules.select(
        every(buckets).alias("bucket"), F.pmod(F.hash(F.col("rule_id").cast("long")), F.lit(rule_buckets)).alias("part"),
        F.lit("rule").alias("kind"), zero.alias("seq"), none.alias("color"), none.alias("shape"),
        F.col("rule_id").cast("long").alias("rule_id"), "first_shape", "second_shape", F.col("effective_seq").cast("long").alias("effective_seq"),
    )
    return tagged_items.unionByName(tagged_rules).groupBy("bucket", "part").transformWithStateInPandas(
        _RulePairs(), "rule_id long, color string, first_seq long, second_seq long", "append", "none"
    )


def left_join_changelog_stream(facts: DataFrame, dims: DataFrame, key: str, fact_ts: str, dim_ts: str,
                               fact_cols: Sequence[str], dim_cols: Sequence[str], buckets: int = 64) -> DataFrame:
    """The change log of ``operators.joins.left_join_changelog`` over two streams.

    Spark's stream-stream join finds the pairs; any fact may still meet a
    later dimension row, so it keeps all rows. Facts padded with nulls come
    from state per key: the first arrival of a dimension row and, until then,
    the facts that wait for it. The facts of a key are spread over ``buckets``
    groups, and every dimension row reaches all of them. The log equals that
    of the batch form as long as no dimension row comes in a later micro-batch
    than a fact that arrived after it.
    """
    ship_package(facts.sparkSession)
    as_json = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    waiting_facts = facts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.pmod(F.xxhash64(*fact_cols), F.lit(buckets)).cast("int").alias("bucket"),
        F.unix_micros(fact_ts).alias("us"), F.to_json(F.struct(*fact_cols), as_json).alias("fact"),
    )
    arrivals = dims.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
        F.unix_micros(dim_ts).alias("us"), F.lit(None).cast("string").alias("fact"),
    )

    def run(group, batches, state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        first, waiting = state.get if state.exists else (None, [])
        is_fact = pdf["fact"].notna()
        if first is None and not is_fact.all():
            first = int(pdf.loc[~is_fact, "us"].min())
        padded = pdf[is_fact] if first is None else pdf[is_fact & (pdf["us"] < first)]
        if len(padded):
            yield pd.DataFrame({"is_add": True, "us": padded["us"], "fact": padded["fact"]})
        waiting = [*waiting, *padded["fact"]]
        if first is not None and waiting:
            yield pd.DataFrame({"is_add": False, "us": first, "fact": waiting})
            waiting = []
        state.update((first, waiting))

    changes = waiting_facts.unionByName(arrivals).groupBy("key", "bucket").applyInPandasWithState(
        run, "is_add boolean, us long, fact string", "first_us long, waiting array<string>", "append", GroupStateTimeout.NoTimeout
    )
    nulls = [F.lit(None).cast(dims.schema[c].dataType).alias(c) for c in dim_cols]
    fact = F.from_json("fact", facts.select(*fact_cols).schema, as_json)
    padded_rows = changes.select("is_add", F.timestamp_micros("us").alias("change_ts"), fact.alias("fact")).select(
        "is_add", "change_ts", *[F.col("fact")[c].alias(c) for c in fact_cols], *nulls
    )
    without_key = facts.where(F.col(key).isNull()).select(F.lit(True).alias("is_add"), F.col(fact_ts).alias("change_ts"), *fact_cols, *nulls)
    pairs = changelog_pairs(facts, dims, key, fact_ts, dim_ts, fact_cols, dim_cols)
    return pairs.unionByName(padded_rows).unionByName(without_key)


def silence_alerts_stream(readings: DataFrame, timeout_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Alerts for sensors that have sent nothing for ``timeout_seconds``, over readings in order of arrival.

    State per sensor is its last arrival. Its deadline is a timer on the
    stream's clock, which the arrivals of all sensors move on, so a sensor
    that never reports again raises its alert too. State and timers are kept
    with the query's checkpoint.
    """
    ship_package(readings.sparkSession)
    timeout_us = int(timeout_seconds) * 1_000_000

    def run(key, batches, state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            last = state.get[0]
            state.remove()
            yield pd.DataFrame({"sensor_id": [key[0]], "last_us": [last]})
            return
        arrivals = np.unique(np.concatenate([b["us"].unique() for b in batches]))
        if state.exists:
            arrivals = np.unique(np.append(arrivals, state.get[0]))
        silent = arrivals[:-1][np.diff(arrivals) >= timeout_us]
        last = int(arrivals[-1])
        state.update((last,))
        # Timers count in milliseconds; one that is already due fires with the next batch.
        state.setTimeoutTimestamp(max(-(-(last + timeout_us) // 1000), state.getCurrentWatermarkMs() + 1))
        if len(silent):
            yield pd.DataFrame({"sensor_id": key[0], "last_us": silent})

    clocked = readings.withWatermark("arrival_ts", "1 second").select("sensor_id", "arrival_ts", F.unix_micros("arrival_ts").alias("us"))
    alerts = clocked.groupBy("sensor_id").applyInPandasWithState(
        run, "sensor_id string, last_us long", "last_us long", "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select(
        "sensor_id", F.timestamp_micros("last_us").alias("last_arrival_ts"), F.timestamp_micros(F.col("last_us") + timeout_us).alias("alert_ts")
    )
