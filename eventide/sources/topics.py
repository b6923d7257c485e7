"""Topic records: the key, value and position columns of a message broker.

Jobs take a DataFrame with the columns Spark's Kafka source produces
(``key, value, topic, partition, offset, timestamp, timestampType``); the
event tables store the same columns with ``timestamp_type`` for the last one.
That DataFrame can come from a table, a folder of files replayed as a stream,
or a live broker through ``broker_stream``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import uppercase


def records_of(df: DataFrame, topic: str) -> DataFrame:
    """Records of one topic. The filter reaches the Parquet scan."""
    return df.where(F.col("topic") == topic)


def text_of(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD. Null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(col.cast("string"))


def arrival_order() -> list[Column]:
    """Order in which a consumer sees records: broker time, partition, offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def read_strings(df: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Every record of ``topic`` with its value as text, keeping its position."""
    return records_of(df, topic).select(
        "partition", "offset", text_of("value").alias("value"), "timestamp"
    )


def relay_uppercase(df: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Upper-case each value of ``topic``; output records carry a null key."""
    return records_of(df, topic).select(
        "partition", "offset", uppercase(text_of("value")).alias("value")
    )


def as_producer_records(df: DataFrame, topic: str, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows for a broker sink: null key, UTF-8 value bytes, target topic.

    ``keep`` carries other columns along, e.g. the source position.
    """
    return df.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def offset_gaps(df: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count and offsets missing from it."""
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("_distinct"),
    ).select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
    )


def broker_options(servers: str, topic: str, starting: str = "earliest", **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting`` maps a consumer's ``auto.offset.reset``; a restarted query
    resumes from its checkpoint, not from consumer-group offsets, so no
    group commit setting is needed.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    opts.update(extra)
    return opts


def broker_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", **extra: str) -> DataFrame:
    """Streaming DataFrame over a live topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in broker_options(servers, topic, starting, **extra).items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def broker_sink(df: DataFrame, servers: str, checkpoint: str, query_name: str | None = None):
    """Start writing ``key, value, topic`` rows to a broker; at-least-once delivery."""
    writer = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
