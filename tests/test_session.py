"""Checkpointing, hot-key detection and bucket sizing."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.session import materialize


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    saved = materialize(df)
    assert saved.count() == 100
    assert saved._jdf.queryExecution().analyzed().toString().startswith("LogicalRDD")


def test_hot_keys_find_heavy_values_only(spark):
    rows = [(1,)] * 500 + [(2,)] * 30 + [(i,) for i in range(100, 1100)]
    df = spark.createDataFrame(rows, "k long")
    assert ordered.hot_keys(df, "k", share=0.02) == [1]
    assert sorted(ordered.hot_keys(df, "k", share=0.01)) == [1, 2]
    assert ordered.hot_keys(df.where("k < 0"), "k") == []


def test_load_bucket_is_finer_for_hot_keys(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(1, t0 + dt.timedelta(minutes=i)) for i in range(120)] + [(2, t0), (2, t0 + dt.timedelta(minutes=90))]
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    buckets = df.withColumn("b", ordered.load_time_bucket(df, "k", "ts", share=0.5))
    per_key = {r.k: r.n for r in buckets.groupBy("k").agg(F.countDistinct("b").alias("n")).collect()}
    assert per_key == {1: 120, 2: 2}


def test_sized_bucket_scales_with_rows(spark):
    t0 = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=i),) for i in range(1000)], "ts timestamp")
    few = df.select(ordered.sized_time_bucket(df, "ts", rows_per_bucket=250).alias("b")).distinct().count()
    many = df.select(ordered.sized_time_bucket(df, "ts", rows_per_bucket=1).alias("b")).distinct().count()
    assert 4 <= few <= 5 and many == 1000


def test_stray_times_do_not_widen_buckets(spark):
    rows = spark.range(10_000).select(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 10).alias("ts"))
    rows = rows.unionByName(spark.range(1).select(F.timestamp_seconds("id").alias("ts")))
    sizes = rows.groupBy(ordered.sized_time_bucket(rows, "ts", rows_per_bucket=500).alias("b")).count()
    assert sizes.agg(F.max("count")).first()[0] <= 1500
