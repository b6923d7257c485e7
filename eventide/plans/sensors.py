"""Jobs over sensor readings and the production items on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators import ordered
from eventide.operators.joins import left_join_changelog
from eventide.session import materialize
from eventide.sources.files import read_csv_lenient
from eventide.sources.tables import read_table

# Time without a reading after which a sensor counts as silent.
SILENCE_SECONDS = 6 * 3600


def enrich(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Each reading with the item ids of its line; readings without an item keep a null.

    Works unchanged when ``readings`` is a stream.
    """
    lines = items.select(F.col("line_id").alias("_item_line"), "item_id")
    joined = readings.join(lines, F.col("line_id") == F.col("_item_line"), "left")
    return joined.select("reading_id", "sensor_id", "reading_value", "item_id")


def enrichment_changelog(readings: DataFrame, items: DataFrame) -> DataFrame:
    """The reading-to-item left join as additions and withdrawals over arrival time."""
    return left_join_changelog(
        readings.select("reading_id", "sensor_id", "line_id", "reading_value", "arrival_ts"),
        items.select("item_id", "line_id", "arrival_ts"),
        key="line_id",
        fact_ts="arrival_ts",
        dim_ts="arrival_ts",
        fact_cols=["reading_id", "sensor_id", "reading_value"],
        dim_cols=["item_id"],
    )


def line_minute_stats(readings: DataFrame, seconds: int = 60) -> DataFrame:
    """Per line and minute of rowtime: readings, valid ones, and min, max, mean of valid values.

    Copies (same ``reading_id``) count once; null line is its own group.
    """
    d = readings.dropDuplicates(["reading_id"])
    valid = F.when(~F.isnan("reading_value"), F.col("reading_value"))
    return d.groupBy("line_id", window_start("rowtime", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(valid).alias("valid"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
        F.avg(valid).alias("avg_value"),
    )


def sensor_item_enrichment_from_csv(spark: SparkSession, folder: str, items_csv: str) -> DataFrame:
    """Readings of ``folder`` enriched with items read leniently from ``items_csv``."""
    return enrich(read_table(spark, folder, "sensor_readings"), read_csv_lenient(spark, items_csv))


def silences(readings: DataFrame, timeout_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """An alert for each arrival that its sensor followed with nothing for ``timeout_seconds``.

    A reading that arrives exactly at the deadline comes too late. The last
    arrival of every sensor raises an alert too, as the clock runs on.
    ``streaming.stateful.silence_alerts_stream`` raises the same alerts live.
    """
    arrivals = readings.select("sensor_id", "arrival_ts").distinct()
    bucket = ordered.load_time_bucket(readings, "sensor_id", "arrival_ts")
    following = ordered.next_value(arrivals, ["sensor_id"], ["arrival_ts"], bucket, "arrival_ts", "next_ts")
    deadline = F.timestamp_micros(F.unix_micros("arrival_ts") + int(timeout_seconds) * 1_000_000)
    silent = F.col("next_ts").isNull() | (F.col("next_ts") >= deadline)
    return following.where(silent).select("sensor_id", F.col("arrival_ts").alias("last_arrival_ts"), deadline.alias("alert_ts"))


def outliers(readings: DataFrame, history: int = 20, limit: float = 10.0, block: int = 10_000) -> DataFrame:
    """Readings further from the median of their sensor's last ``history`` ones than ``limit`` times the median distance.

    Readings are taken in order of arrival; copies count once, and null, NaN
    and infinite values are left out. A sensor's first ``history`` readings
    raise no alert. Readings are cut into blocks of their sensor, each with the
    ``history`` readings before it, so a busy sensor is shared by many tasks.
    """
    value = F.col("reading_value")
    usable = readings.dropDuplicates(["reading_id"]).where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    usable = materialize(usable.select("reading_id", "sensor_id", "arrival_ts", "reading_value"))
    order = ["arrival_ts", "reading_id"]
    numbered = ordered.row_numbers(usable, ["sensor_id"], order, ordered.load_time_bucket(usable, "sensor_id", "arrival_ts"), "n")
    own, following = F.floor((F.col("n") - 1) / block), F.floor((F.col("n") - 1 + history) / block)
    blocks = numbered.withColumn("block", F.explode(F.sequence(own, following)))
    before = Window.partitionBy("sensor_id", "block").orderBy("n").rowsBetween(-history, -1)
    low, high = (history - 1) // 2, history // 2
    median = lambda values: (F.get(F.array_sort(values), F.lit(low)) + F.get(F.array_sort(values), F.lit(high))) / 2
    seen = blocks.withColumn("last", F.collect_list("reading_value").over(before)).where((own == F.col("block")) & (F.col("n") > history))
    seen = seen.withColumn("expected", median(F.col("last")))
    seen = seen.withColumn("spread", median(F.transform("last", lambda v: F.abs(v - F.col("expected")))))
    return seen.where(F.abs(value - F.col("expected")) > limit * F.col("spread")).select(
        "reading_id", "sensor_id", "arrival_ts", "reading_value", "expected", "spread"
    )


# Jobs: (spark, folder) -> DataFrame.

def sensor_item_enrichment_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment_changelog(read_table(spark, folder, "sensor_readings"), read_table(spark, folder, "production_items"))


def sensor_line_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return line_minute_stats(read_table(spark, folder, "sensor_readings"))


def sensor_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return silences(read_table(spark, folder, "sensor_readings"))


def sensor_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return outliers(read_table(spark, folder, "sensor_readings"))


# DuckDB statements stating what the jobs return.

ENRICHMENT_SQL = """
SELECT r.reading_id, r.sensor_id, r.reading_value, i.item_id
FROM sensor_readings r LEFT JOIN production_items i ON r.line_id = i.line_id
"""

CHANGELOG_SQL = """
WITH f AS (SELECT line_id, min(arrival_ts) AS first_ts FROM production_items WHERE line_id IS NOT NULL GROUP BY line_id),
p AS (SELECT r.*, f.first_ts FROM sensor_readings r LEFT JOIN f USING (line_id))
SELECT true AS is_add, greatest(r.arrival_ts, i.arrival_ts) AS change_ts, r.reading_id, r.sensor_id, r.reading_value, i.item_id
FROM sensor_readings r JOIN production_items i ON r.line_id = i.line_id
UNION ALL
SELECT true, arrival_ts, reading_id, sensor_id, reading_value, NULL FROM p WHERE first_ts IS NULL OR first_ts > arrival_ts
UNION ALL
SELECT false, first_ts, reading_id, sensor_id, reading_value, NULL FROM p WHERE first_ts > arrival_ts
"""

LINE_MINUTE_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
v AS (SELECT line_id, (epoch_us(rowtime) // 60000000) * 60000000 AS ws,
             CASE WHEN NOT isnan(reading_value) THEN reading_value END AS x FROM d)
SELECT line_id, make_timestamptz(ws) AS window_start, count(*) AS readings, count(x) AS valid,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value
FROM v GROUP BY line_id, ws
"""

SILENCES_SQL = """
WITH a AS (SELECT DISTINCT sensor_id, arrival_ts FROM sensor_readings),
n AS (SELECT *, lead(arrival_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts) AS next_ts FROM a)
SELECT sensor_id, arrival_ts AS last_arrival_ts, arrival_ts + INTERVAL 6 HOUR AS alert_ts
FROM n WHERE next_ts IS NULL OR next_ts >= arrival_ts + INTERVAL 6 HOUR
"""

OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings WHERE isfinite(reading_value)),
h AS (SELECT *, list(reading_value) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS last FROM d),
e AS (SELECT *, list_median(last) AS expected FROM h WHERE len(last) = 20),
s AS (SELECT *, list_median(list_transform(last, lambda v: abs(v - expected))) AS spread FROM e)
SELECT reading_id, sensor_id, arrival_ts, reading_value, expected, spread FROM s WHERE abs(reading_value - expected) > 10 * spread
"""
