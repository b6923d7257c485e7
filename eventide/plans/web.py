"""Jobs over page views and ad impressions and clicks.

Page views are read in arrival order (``arrival_ts`` then ``view_id``) with a
watermark that follows the largest ``rowtime`` seen; windows that had closed
drop rows still arriving for them. Repeated rows count each time unless a job
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_date, window_start
from eventide.operators import ordered
from eventide.operators.joins import interval_join
from eventide.operators.windows import closed_before, sessions, tumbling_end, with_watermark_before
from eventide.session import materialize
from eventide.sources.tables import read_table

VIEW_ARRIVAL = ("arrival_ts", "view_id")
TIMED_VIEWS = "page_views_timed"


def timed_views(views: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Page views with the watermark before each row (largest earlier rowtime minus delay)."""
    return with_watermark_before(views, "rowtime", list(VIEW_ARRIVAL), delay_ms=delay_ms)


def hop_counts(spark: SparkSession, views: DataFrame, size_s: int = 10, slide_s: int = 10, view: str = TIMED_VIEWS) -> DataFrame:
    """Views per nation in hopping windows, in SQL over a registered view.

    ``rowtime`` is the view's time attribute. A view counts in every window
    holding its rowtime except windows that had closed before it arrived.

    Window k starts at k slides from the epoch. Views are counted once by the
    first and last window they belong to, and these counts are then spread
    over the windows, so long windows with short slides copy no rows.
    """
    timed_views(views).createOrReplaceTempView(view)
    size, slide = int(size_s) * 1_000_000, int(slide_s) * 1_000_000
    return spark.sql(
        f"""
        WITH spans AS (
            SELECT nation, floor(unix_micros(rowtime) / {slide}) AS last_k,
                   greatest(floor((unix_micros(rowtime) - {size}) / {slide}),
                            floor((unix_micros(watermark) + 1000 - {size}) / {slide})) + 1 AS first_k,
                   count(*) AS views
            FROM {view} WHERE rowtime IS NOT NULL GROUP BY 1, 2, 3),
        hops AS (SELECT nation, views, explode(sequence(first_k, last_k)) AS k FROM spans WHERE first_k <= last_k)
        SELECT nation, timestamp_micros(k * {slide}) AS window_start, timestamp_micros(k * {slide} + {size}) AS window_end,
               sum(views) AS views
        FROM hops GROUP BY nation, k
        """
    )


def peak_hours(views: DataFrame, size_s: int = 3600, slide_s: int = 10) -> DataFrame:
    """Each nation's busiest span of ``size_s`` seconds per UTC day of its start, to ``slide_s`` seconds.

    Views are first counted per slide. The earliest of the busiest spans ends
    with a slide that holds a view, or starts the day: otherwise a span that
    starts one slide earlier would be as busy. So one running sum per slide
    with a view is enough. ``size_s`` and a day must be multiples of ``slide_s``.
    """
    if size_s % slide_s or 86_400 % slide_s or size_s > 86_400:
        raise ValueError("a span must be a multiple of the slide, and a day too")
    slide, size, per_day = slide_s * 1_000_000, size_s // slide_s, 86_400 // slide_s
    slides = views.dropDuplicates(["view_id"]).groupBy("nation", F.floor(F.unix_micros("rowtime") / slide).alias("at")).agg(F.count("*").alias("n"))
    # A slide counts in spans that start on its own day and, early in the day, also on the day before.
    day = lambda at: F.floor(at / per_day)
    dated = slides.withColumn("day", F.explode(F.array_distinct(F.array(day(F.col("at")), day(F.col("at") - size + 1)))))
    span = Window.partitionBy("nation", "day").orderBy("at").rangeBetween(1 - size, Window.currentRow)
    ended = dated.withColumns({"start": F.col("at") - size + 1, "views": F.sum("n").over(span)}).where(day(F.col("start")) == F.col("day"))
    midnight = F.col("day") * per_day
    first = dated.where(F.col("at") < midnight + size).groupBy("nation", "day").agg(F.sum("n").alias("views")).withColumn("start", midnight)
    best = ended.select("nation", "day", "start", "views").unionByName(first.select("nation", "day", "start", "views")).groupBy("nation", "day").agg(
        F.max(F.struct("views", (-F.col("start")).alias("before"))).alias("best")
    )
    return best.select(
        "nation", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.timestamp_micros(-F.col("best.before") * slide).alias("peak_start"), "best.views",
    )


def view_sessions(views: DataFrame, gap_ms: int = 1000) -> DataFrame:
    """Sessions per nation with a ``gap_ms`` gap, after dropping late views.

    A view is late when ``rowtime + gap - 1 ms`` is at or before the watermark
    before it. ``session_rowtime`` is the last view plus the gap minus 1 ms.
    """
    timed = timed_views(views)
    late = F.coalesce(
        F.unix_micros("rowtime") + F.lit((gap_ms - 1) * 1000) <= F.unix_micros("watermark"), F.lit(False)
    )
    hot = ordered.hot_keys(views, "nation")
    s = sessions(materialize(timed.where(~late)), ["nation"], "rowtime", gap_ms, hot=hot)
    return s.select(
        "nation", "session_start",
        (F.col("session_last") + F.expr(f"INTERVAL {int(gap_ms) - 1} MILLISECONDS")).alias("session_rowtime"),
        F.col("events").alias("views"),
    )


def session_summary_daily(sess: DataFrame) -> DataFrame:
    """Per nation and UTC day of session start: sessions, views and the largest session."""
    return sess.groupBy("nation", utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("views").alias("views"), F.max("views").alias("max_views")
    )


def counts_with_late(views: DataFrame, seconds: int = 10, delay_ms: int = 0) -> DataFrame:
    """Per tumbling window: views kept and views dropped as late."""
    timed = timed_views(views, delay_ms)
    late = closed_before(tumbling_end("rowtime", seconds))
    return timed.groupBy(window_start("rowtime", seconds).alias("window_start")).agg(
        F.count(F.when(~late, 1)).alias("views_kept"), F.count(F.when(late, 1)).alias("views_late")
    )


def click_pairs(impressions: DataFrame, clicks: DataFrame, before_ms: int = 1000) -> DataFrame:
    """Clicks paired with impressions of the same id, the click in
    ``[impression - before_ms, impression]``."""
    imp = impressions.select("impression_id", F.col("rowtime").alias("impression_time"))
    clk = clicks.select("click_id", F.col("impression_id").alias("_clicked_id"), F.col("rowtime").alias("click_time"))
    pairs = interval_join(imp, clk, "impression_id", "_clicked_id", "impression_time", "click_time", -before_ms, 0)
    return pairs.select("impression_id", "impression_time", "click_id", "click_time")


def click_through_hourly(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per placement and impression hour: impressions, clicked impressions and their ratio.

    Both sides are reduced to one row per impression id before the join, so
    the join shuffles ids only once.
    """
    imps = impressions.dropDuplicates(["impression_id"])
    clicked = clicks.where(F.col("impression_id").isNotNull()).groupBy("impression_id").agg(
        F.lit(True).alias("clicked")
    )
    marked = imps.join(clicked, "impression_id", "left")
    agg = marked.groupBy("placement", window_start("rowtime", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicked")
    )
    return agg.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def orphans(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct clicks whose impression id is null or names no impression."""
    known = impressions.select("impression_id")
    distinct_clicks = clicks.dropDuplicates(["click_id"])
    return distinct_clicks.join(known, "impression_id", "left_anti").select("click_id", "impression_id", "rowtime")


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def _ads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ad_impressions"), read_table(spark, folder, "ad_clicks")


# Jobs: (spark, folder) -> DataFrame.

def page_view_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return peak_hours(read_table(spark, folder, "page_views"))


def page_view_hop_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hop_counts(spark, _views(spark, folder))


def page_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return view_sessions(_views(spark, folder))


def page_view_session_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary_daily(view_sessions(_views(spark, folder)))


def page_view_counts_late_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return counts_with_late(_views(spark, folder))


def impression_click_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    return click_pairs(*_ads(spark, folder))


def click_through_by_placement_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return click_through_hourly(*_ads(spark, folder))


def orphan_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return orphans(*_ads(spark, folder))


# DuckDB statements stating what the jobs return.

_TIMED_VIEWS_SQL = """
SELECT *, max(epoch_us(rowtime)) OVER (ORDER BY arrival_ts, view_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
FROM page_views
"""

HOP_COUNTS_SQL = f"""
WITH t AS ({_TIMED_VIEWS_SQL})
SELECT nation, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end, count(*) AS views
FROM (SELECT nation, wm, (epoch_us(rowtime) // 10000000) * 10000000 AS ws FROM t)
WHERE wm IS NULL OR ws + 10000000 - 1000 > wm
GROUP BY ALL
"""

SESSIONS_SQL = f"""
WITH t AS ({_TIMED_VIEWS_SQL}),
k AS (SELECT nation, epoch_us(rowtime) AS r FROM t WHERE wm IS NULL OR epoch_us(rowtime) + 999000 > wm),
g AS (SELECT *, CASE WHEN r - lag(r) OVER (PARTITION BY nation ORDER BY r) <= 1000000 THEN 0 ELSE 1 END AS o FROM k),
s AS (SELECT *, sum(o) OVER (PARTITION BY nation ORDER BY r, o DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT nation, make_timestamptz(min(r)) AS session_start, make_timestamptz(max(r) + 999000) AS session_rowtime,
       count(*) AS views
FROM s GROUP BY nation, sid
"""

SESSION_SUMMARY_SQL = f"""
SELECT nation, CAST(timezone('UTC', session_start) AS DATE) AS day, count(*) AS sessions,
       sum(views) AS views, max(views) AS max_views
FROM ({SESSIONS_SQL}) GROUP BY ALL
"""

LATE_DROPPED_SQL = f"""
WITH t AS ({_TIMED_VIEWS_SQL}),
w AS (SELECT (epoch_us(rowtime) // 10000000) * 10000000 AS ws, wm FROM t)
SELECT make_timestamptz(ws) AS window_start,
       count(*) FILTER (WHERE NOT coalesce(ws + 10000000 - 1000 <= wm, false)) AS views_kept,
       count(*) FILTER (WHERE coalesce(ws + 10000000 - 1000 <= wm, false)) AS views_late
FROM w GROUP BY ws
"""

CLICK_PAIRS_SQL = """
SELECT i.impression_id, i.rowtime AS impression_time, c.click_id, c.rowtime AS click_time
FROM ad_impressions i JOIN ad_clicks c ON c.impression_id = i.impression_id
 AND c.rowtime BETWEEN i.rowtime - INTERVAL 1 SECOND AND i.rowtime
"""

CLICK_THROUGH_SQL = """
WITH i AS (SELECT DISTINCT impression_id, placement, rowtime FROM ad_impressions),
c AS (SELECT DISTINCT impression_id FROM ad_clicks WHERE impression_id IS NOT NULL),
m AS (SELECT i.*, c.impression_id IS NOT NULL AS clicked FROM i LEFT JOIN c USING (impression_id))
SELECT placement, make_timestamptz((epoch_us(rowtime) // 3600000000) * 3600000000) AS window_start,
       count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM m GROUP BY ALL
"""

ORPHAN_CLICKS_SQL = """
SELECT DISTINCT click_id, impression_id, rowtime FROM ad_clicks c
WHERE impression_id IS NULL OR NOT EXISTS (SELECT 1 FROM ad_impressions i WHERE i.impression_id = c.impression_id)
"""

PEAK_HOURS_SQL = """
WITH p AS (SELECT nation, epoch_us(rowtime) // 10000000 AS s, count(*) AS n
           FROM (SELECT DISTINCT ON (view_id) nation, rowtime FROM page_views) GROUP BY ALL),
w AS (SELECT nation, unnest(range(s - 359, s + 1)) AS start, n FROM p),
c AS (SELECT nation, start // 8640 AS day, start, CAST(sum(n) AS BIGINT) AS views FROM w GROUP BY ALL)
SELECT nation, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, make_timestamptz(start * 10000000) AS peak_start, views
FROM c QUALIFY row_number() OVER (PARTITION BY nation, day ORDER BY views DESC, start) = 1
"""
