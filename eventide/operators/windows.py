"""Event-time windows closed by a watermark that follows arrival order.

A stream processor that reads records in arrival order keeps a watermark: the
largest event time seen so far, minus an allowed delay. A window whose end
(minus 1 ms) is at or before the watermark is closed, and records still
arriving for it are dropped. Structured Streaming advances its watermark once
per micro-batch, so on a replay it drops fewer rows than a per-record
watermark would; these batch operators give the per-record answer exactly.

The watermark is a running maximum over the whole arrival order. It is
computed with ``ordered.max_before`` bucketed by arrival time, so no task sees
more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.session import materialize

WATERMARK = "watermark"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_watermark_before(
    df: DataFrame,
    event_ts: Column | str,
    order: Sequence[Column | str],
    delay_ms: int = 0,
    out: str = WATERMARK,
) -> DataFrame:
    """Add ``out``: the watermark just before each row, as a timestamp.

    It is the largest ``event_ts`` among rows earlier in ``order`` minus
    ``delay_ms``; null for the first row. ``order[0]`` must be a timestamp
    (the arrival time); buckets are spans of it sized to the input.
    """
    order_cols = [_c(c) for c in order]
    bucket = ordered.sized_time_bucket(df, order_cols[0])
    scanned = ordered.max_before(df, [], order_cols, bucket, F.unix_micros(_c(event_ts)), "_wm_us")
    return scanned.withColumn(
        out, F.timestamp_micros(F.col("_wm_us") - F.lit(int(delay_ms) * 1000))
    ).drop("_wm_us")


def closed_before(window_end: Column, watermark: Column | str = WATERMARK) -> Column:
    """True when the window had closed: its end minus 1 ms is at or before the watermark."""
    wm = _c(watermark)
    return F.coalesce(
        (F.unix_micros(window_end) - F.lit(1000)) <= F.unix_micros(wm), F.lit(False)
    )


def tumbling_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    width = int(seconds) * 1_000_000
    start = F.floor(F.unix_micros(_c(ts)) / F.lit(width)).cast("long") * F.lit(width)
    return F.timestamp_micros(start + F.lit(width))


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    hot: list | None = None,
) -> DataFrame:
    """Gap sessions per key: a row joins the current session when it is at most
    ``gap_ms`` after the previous row (exactly the gap joins).

    Output: keys, session_start, session_last (last event time), events.
    A session is found by flagging rows that open one (via the previous row)
    and carrying the opening time forward, both as bucketed scans; a hot key
    gets fine time buckets and is spread over them rather than sorted in one
    task. ``hot`` lists the hot key values when known (see
    ``ordered.hot_keys``).
    """
    if len(keys) == 1:
        bucket = ordered.load_time_bucket(df, keys[0], ts, hot=hot)
    else:
        bucket = ordered.time_bucket(ts, ordered.COARSE_BUCKET_SECONDS)
    prev = ordered.previous_values(df, keys, [ts], bucket, [ts], prefix="_prev_")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_prev_{ts}"))
    opens = F.col(f"_prev_{ts}").isNull() | (gap > F.lit(int(gap_ms) * 1000))
    flagged = materialize(prev.withColumn("_open", F.when(opens, F.unix_micros(F.col(ts)))))
    started = ordered.running_max(flagged, keys, [ts], bucket, "_open", "_start_us")
    return started.groupBy(*keys, "_start_us").agg(
        F.max(ts).alias("session_last"), F.count(F.lit(1)).alias("events")
    ).select(*keys, F.timestamp_micros("_start_us").alias("session_start"), "session_last", "events")
