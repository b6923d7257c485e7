"""Ordered scans that stay parallel when one key holds much of the data.

Stream jobs often read records "in arrival order per key": the previous
record of an account, a running total, the n-th record, the largest event time
seen so far. The obvious Spark form is a window partitioned by the key, but a
window partition runs in one task, and one account or one word can hold a
large share of all rows.

Every scan here therefore partitions by ``(key, bucket)``, where ``bucket`` is
an order-preserving slice of the ordering (usually a span of time). Each
bucket is scanned locally with a window function. Its boundary is then fixed
from a summary table with one row per non-empty ``(key, bucket)``: the last
row of the previous bucket, the totals of all earlier buckets, or the first
match in a later bucket. The summary is built with a map-side partial
aggregate, never exceeds the input, and is usually far smaller; the join back
reuses the window's hash partitioning, so only the summary side moves for it.

Bucket widths follow the load: ``load_time_bucket`` gives the few keys that
hold a large share of rows narrow buckets and all others wide ones, and
``sized_time_bucket`` sizes the buckets of key-less scans from the input's
row count and time range.

Keys are compared null-safely: they travel as one struct column, and struct
equality treats null fields as equal, so a null key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths, in seconds, of keyed scans over a time order: most keys
# use coarse buckets, which keep the bucket summary small; keys holding at
# least HOT_KEY_SHARE of the rows use fine buckets, which keep a bucket small
# even for a key holding a large share of a month of data.
COARSE_BUCKET_SECONDS = 3600
FINE_BUCKET_SECONDS = 60
HOT_KEY_SHARE = 0.01
# Scans over the whole table (no key), such as a watermark or a global
# numbering, size their time buckets from the data: about this many rows per
# bucket on average, and never narrower than one second.
ROWS_PER_BUCKET = 200_000

_GK = "_ord_key"
_BK = "_ord_bucket"
_SB = "_ord_super"
# Buckets per super-bucket when a scan has no key and the bucket summary
# itself is prefix-summed in two levels.
_SUPER_WIDTH = 1024


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket id of a timestamp: whole ``seconds``-wide spans since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Values of ``key`` holding at least ``share`` of the rows of ``df``.

    One pass counts rows per key, combined map-side; the per-key counts (one
    row per key) are kept only while this function runs. The total comes
    from them, and only keys over the threshold reach the driver: at most
    ``1 / share`` of them.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        if total == 0:
            return []
        hot = counts.where(F.col("_n") >= F.lit(share * total)).select(key)
        return [r[0] for r in hot.limit(int(1 / share) + 1).collect() ]
    finally:
        counts.unpersist()


def load_time_bucket(
    df: DataFrame,
    key: str,
    ts: Column | str,
    coarse_seconds: int = COARSE_BUCKET_SECONDS,
    fine_seconds: int = FINE_BUCKET_SECONDS,
    share: float = HOT_KEY_SHARE,
    hot: list | None = None,
) -> Column:
    """Time bucket whose width depends on the key's load.

    Hot keys get ``fine_seconds`` buckets, all other keys ``coarse_seconds``.
    The width is fixed per key, so buckets stay ordered within a key. ``hot``
    defaults to ``hot_keys(df, key, share)``; pass it when a cheaper input
    (such as the raw table) holds the same keys. The list is small by
    construction and travels in the plan as a literal set.
    """
    hot = hot_keys(df, key, share) if hot is None else hot
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = F.lit(int(coarse_seconds) * 1_000_000)
    if hot:
        is_hot = F.coalesce(F.col(key).isin([k for k in hot if k is not None]), F.lit(None in hot))
        width = F.when(is_hot, F.lit(int(fine_seconds) * 1_000_000)).otherwise(width)
    return F.floor(F.unix_micros(ts) / width).cast("long")


def sized_time_bucket(df: DataFrame, ts: Column | str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Time bucket sized so buckets hold about ``rows_per_bucket`` rows on average.

    One aggregate pass (row count and the time range of the middle 98% of the
    rows, which a few stray times cannot stretch) picks the width, at least
    one second. Small inputs get a few wide buckets, so the bucket summary
    stays tiny; large inputs get narrow ones, so no task holds much more
    than the target even when arrivals come in bursts of a few times the mean.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    stats = df.select(F.unix_micros(ts).alias("_us")).agg(
        F.count("_us").alias("n"), F.percentile_approx("_us", [0.01, 0.99]).alias("range")
    ).first()
    width = 1_000_000
    if stats.n:
        span = max(int(stats.range[1]) - int(stats.range[0]), 1)
        width = max(width, -(-span * int(rows_per_bucket) // int(stats.n)))
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def value_bucket(value: Column | str, width: int) -> Column:
    """Bucket id of a number: whole ``width``-wide spans."""
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value / F.lit(int(width))).cast("long")


def _cols(names: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _with_keys(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    gk = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    return df.withColumn(_GK, gk).withColumn(_BK, bucket)


def _local(order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(_GK, _BK).orderBy(*_cols(order))


def _attach(local: DataFrame, summary: DataFrame) -> DataFrame:
    return local.join(summary, [_GK, _BK], "left")


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the directly preceding row of the key.

    ``order`` must be non-decreasing in ``bucket`` within a key. Rows tied on
    the whole of ``order`` are taken in any order among themselves, which is
    exact when tied rows are identical copies.
    """
    base = _with_keys(df, keys, bucket)
    w = _local(order)
    local = base.withColumn("_ord_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_ord_lag_{c}", F.lag(c).over(w))
    last = base.groupBy(_GK, _BK).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*_cols(order))).alias("_ord_last")
    )
    wk = Window.partitionBy(_GK).orderBy(_BK)
    before = last.select(_GK, _BK, F.lag("_ord_last").over(wk).alias("_ord_before"))
    out = _attach(local, before)
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_ord_rn") == 1, F.col("_ord_before")[c]).otherwise(F.col(f"_ord_lag_{c}")),
        )
    drop = [_GK, _BK, "_ord_rn", "_ord_before"] + [f"_ord_lag_{c}" for c in cols]
    return out.drop(*drop)


def _prefix_before(summary: DataFrame, value: str, how: str, keyed: bool) -> DataFrame:
    """Per (key, bucket): ``how`` (sum or max) of ``value`` over earlier buckets."""
    agg = F.sum if how == "sum" else F.max
    if keyed:
        w = Window.partitionBy(_GK).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
        return summary.select(_GK, _BK, agg(value).over(w).alias("_ord_pre"))
    # No key: the summary has one row per bucket. Prefix it in two levels so
    # that no single task holds every bucket.
    s = summary.withColumn(_SB, F.floor(F.col(_BK) / _SUPER_WIDTH))
    w_in = Window.partitionBy(_GK, _SB).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    inner = s.select(_GK, _BK, _SB, agg(value).over(w_in).alias("_ord_in"))
    sup = s.groupBy(_GK, _SB).agg(agg(value).alias("_ord_sup"))
    w_sup = Window.partitionBy(_GK).orderBy(_SB).rowsBetween(Window.unboundedPreceding, -1)
    sup = sup.select(_GK, _SB, agg("_ord_sup").over(w_sup).alias("_ord_out"))
    both = inner.join(sup, [_GK, _SB], "left")
    if how == "sum":
        pre = F.coalesce(F.col("_ord_in"), F.lit(0)) + F.coalesce(F.col("_ord_out"), F.lit(0))
        pre = F.when(F.col("_ord_in").isNull() & F.col("_ord_out").isNull(), None).otherwise(pre)
    else:
        pre = F.greatest(F.col("_ord_in"), F.col("_ord_out"))
    return both.select(_GK, _BK, pre.alias("_ord_pre"))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column | str,
    out: str,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows up to and including this one.

    Null values add nothing. The first rows of a key with only nulls so far
    get 0. With ``distinct_on``, rows repeating those columns within a key
    and bucket are dropped first, inside the scan's own partitioning, so
    removing copies costs no extra shuffle (copies must share key and bucket).
    A task then gets about ``ROWS_PER_BUCKET`` rows, however many there are.
    """
    value = F.col(value) if isinstance(value, str) else value
    base = _with_keys(df, keys, bucket)
    if distinct_on:
        # By number, since Spark would merge partitions by their packed size, which hides what a task must hold.
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_BUCKET))
        base = base.repartition(tasks, _GK, _BK).dropDuplicates([_GK, _BK, *distinct_on])
    base = base.withColumn("_ord_v", F.coalesce(value, F.lit(0)))
    w = _local(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_ord_run", F.sum("_ord_v").over(w))
    summary = base.groupBy(_GK, _BK).agg(F.sum("_ord_v").alias("_ord_tot"))
    pre = _prefix_before(summary, "_ord_tot", "sum", keyed=bool(keys))
    res = _attach(local, pre).withColumn(
        out, F.col("_ord_run") + F.coalesce(F.col("_ord_pre"), F.lit(0).cast(local.schema["_ord_run"].dataType))
    )
    return res.drop(_GK, _BK, "_ord_v", "_ord_run", "_ord_pre")


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... per key in ``order``, without gaps.

    With no keys this numbers the whole table, yet no task holds more than one
    bucket of rows.
    """
    base = _with_keys(df, keys, bucket)
    local = base.withColumn("_ord_rn", F.row_number().over(_local(order)).cast("long"))
    summary = base.groupBy(_GK, _BK).agg(F.count(F.lit(1)).alias("_ord_cnt"))
    pre = _prefix_before(summary, "_ord_cnt", "sum", keyed=bool(keys))
    res = _attach(local, pre).withColumn(out, F.col("_ord_rn") + F.coalesce(F.col("_ord_pre"), F.lit(0)))
    return res.drop(_GK, _BK, "_ord_rn", "_ord_pre")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column | str,
    out: str,
) -> DataFrame:
    """Add ``out``: largest ``value`` over the key's rows strictly before this one.

    Null when there is no earlier row. This is the "watermark before a record"
    of a stream read in ``order``.
    """
    value = F.col(value) if isinstance(value, str) else value
    base = _with_keys(df, keys, bucket).withColumn("_ord_v", value)
    w = _local(order).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_ord_loc", F.max("_ord_v").over(w))
    summary = base.groupBy(_GK, _BK).agg(F.max("_ord_v").alias("_ord_mx"))
    pre = _prefix_before(summary, "_ord_mx", "max", keyed=bool(keys))
    res = _attach(local, pre).withColumn(out, F.greatest(F.col("_ord_loc"), F.col("_ord_pre")))
    return res.drop(_GK, _BK, "_ord_v", "_ord_loc", "_ord_pre")


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column | str,
    out: str,
) -> DataFrame:
    """Add ``out``: the first non-null ``value`` among the key's rows strictly after this one.

    ``order`` must be unique within a key. The local scan runs in descending
    order with a running frame, which is linear, unlike an unbounded-following
    frame.
    """
    if not keys:
        raise ValueError("next_value needs at least one key column")
    value = F.col(value) if isinstance(value, str) else value
    order_cols = _cols(order)
    base = _with_keys(df, keys, bucket).withColumn("_ord_v", value)
    w_desc = (
        Window.partitionBy(_GK, _BK)
        .orderBy(*[c.desc() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = base.withColumn("_ord_loc", F.last("_ord_v", ignorenulls=True).over(w_desc))
    first_in = base.groupBy(_GK, _BK).agg(
        F.min_by("_ord_v", F.when(F.col("_ord_v").isNotNull(), F.struct(*order_cols))).alias("_ord_first")
    )
    wk = Window.partitionBy(_GK).orderBy(F.col(_BK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = first_in.select(_GK, _BK, F.last("_ord_first", ignorenulls=True).over(wk).alias("_ord_after"))
    res = _attach(local, after).withColumn(out, F.coalesce(F.col("_ord_loc"), F.col("_ord_after")))
    return res.drop(_GK, _BK, "_ord_v", "_ord_loc", "_ord_after")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column | str,
    out: str,
) -> DataFrame:
    """Add ``out``: largest ``value`` over the key's rows up to this one, ties included.

    Rows tied on ``order`` (peers) see each other, so a value set on any row
    of a tie reaches all of them. Peers must share a bucket.
    """
    value = F.col(value) if isinstance(value, str) else value
    base = _with_keys(df, keys, bucket).withColumn("_ord_v", value)
    w = _local(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_ord_loc", F.max("_ord_v").over(w))
    summary = base.groupBy(_GK, _BK).agg(F.max("_ord_v").alias("_ord_mx"))
    pre = _prefix_before(summary, "_ord_mx", "max", keyed=bool(keys))
    res = _attach(local, pre).withColumn(out, F.greatest(F.col("_ord_loc"), F.col("_ord_pre")))
    return res.drop(_GK, _BK, "_ord_v", "_ord_loc", "_ord_pre")
