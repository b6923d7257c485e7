"""Page-view windows, sessions and ad joins on hand-made events."""

import datetime as dt

from eventide.plans import web as W

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
VIEWS = "view_id long, nation string, rowtime timestamp, arrival_ts timestamp"


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def views(spark, events):
    """events: (view_id, nation, rowtime ms, arrival ms)."""
    return spark.createDataFrame([(i, n, at(r), at(a)) for i, n, r, a in events], VIEWS)


def test_late_rows_dropped_after_window_closes(spark):
    df = views(spark, [(1, "X", 1000, 1), (2, "X", 25000, 2), (3, "X", 2000, 3), (4, "X", 21000, 4)])
    got = {r.window_start: (r.views_kept, r.views_late) for r in W.counts_with_late(df).collect()}
    assert got == {at(0): (1, 1), at(20000): (2, 0)}


def test_sessions_join_at_exactly_the_gap(spark):
    df = views(spark, [(1, "X", 0, 0), (2, "X", 1000, 1), (3, "X", 2001, 2), (4, None, 0, -2), (5, "x", 500, -1)])
    got = sorted((r.nation or "", r.session_start, r.session_rowtime, r.views) for r in W.view_sessions(df).collect())
    assert got == [("", at(0), at(999), 1), ("X", at(0), at(1999), 2), ("X", at(2001), at(3000), 1), ("x", at(500), at(1499), 1)]


def test_sessions_with_equal_rowtimes_stay_together(spark):
    df = views(spark, [(1, "X", 0, 0), (2, "X", 5000, 1), (3, "X", 5000, 2), (4, "X", 5000, 3), (5, "X", 5500, 4)])
    got = sorted((r.session_start, r.views) for r in W.view_sessions(df).collect())
    assert got == [(at(0), 1), (at(5000), 4)]
    daily = W.session_summary_daily(W.view_sessions(df)).first()
    assert (daily.sessions, daily.views, daily.max_views) == (2, 5, 4)


def test_hop_windows_hold_every_overlapping_window(spark):
    df = views(spark, [(1, "X", 7000, 0)])
    got = sorted((r.window_start, r.window_end) for r in W.hop_counts(spark, df, size_s=10, slide_s=5).collect())
    assert got == [(at(0), at(10000)), (at(5000), at(15000))]


def test_hop_windows_closed_by_watermark(spark):
    # After the 30 s view the watermark is 30 s: windows ending by then are closed.
    df = views(spark, [(1, "X", 30000, 0), (2, "X", 1000, 1), (3, "X", 29000, 2), (4, "X", 35000, 3)])
    got = sorted((r.window_start, r.views) for r in W.hop_counts(spark, df).collect())
    assert got == [(at(30000), 2)]


IMPS = "impression_id string, placement string, rowtime timestamp"
CLICKS = "click_id string, impression_id string, rowtime timestamp"


def test_click_pairs_inclusive_second_before(spark):
    imps = spark.createDataFrame([("i1", "top", at(10000))], IMPS)
    clicks = spark.createDataFrame(
        [("c1", "i1", at(8999)), ("c2", "i1", at(9000)), ("c3", "i1", at(10000)), ("c4", "i1", at(10001)),
         ("c5", None, at(10000))], CLICKS)
    got = sorted(r.click_id for r in W.click_pairs(imps, clicks).collect())
    assert got == ["c2", "c3"]


def test_click_through_and_orphans(spark):
    imps = spark.createDataFrame(
        [("i1", "top", at(0)), ("i1", "top", at(0)), ("i2", "top", at(1000)), ("i3", None, at(2000))], IMPS)
    clicks = spark.createDataFrame(
        [("c1", "i1", at(5)), ("c1", "i1", at(5)), ("c2", "i1", at(9)), ("c3", "nope", at(9)), ("c4", None, at(9))], CLICKS)
    ctr = {r.placement: (r.impressions, r.clicked, r.ctr) for r in W.click_through_hourly(imps, clicks).collect()}
    assert ctr == {"top": (2, 1, 0.5), None: (1, 0, 0.0)}
    assert sorted(r.click_id for r in W.orphans(imps, clicks).collect()) == ["c3", "c4"]


def test_long_windows_with_short_slides_copy_no_rows(spark, sf_small):
    from pyspark.sql import functions as F

    from eventide.plans import web as W

    views = spark.read.parquet(f"{sf_small}/page_views.parquet")
    hops = W.hop_counts(spark, views, size_s=3600, slide_s=10)
    plain = W.timed_views(views).select("nation", "watermark", F.window("rowtime", "1 hour", "10 seconds").alias("w"))
    plain = plain.where("watermark IS NULL OR unix_micros(w.end) - 1000 > unix_micros(watermark)").groupBy("nation", "w.start", "w.end").count()
    assert hops.count() == plain.count() and hops.exceptAll(plain).isEmpty()
    plan = hops._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("count(1)") and "Expand" not in plan  # the outer steps are printed first
