"""Jobs over the message log: topic reads, chat messages, backups and JSON events.

The log holds broker records ``topic, partition, offset, key, value,
timestamp``. Arrival order, where a job needs one, is broker time, then
partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_paths import register_json_paths
from eventide.functions.time import local_as_utc, utc_date, window_start
from eventide.operators import ordered
from eventide.operators.graph import connected_components
from eventide.operators.windows import closed_before, tumbling_end, with_watermark_before
from eventide.session import materialize
from eventide.sources import messages as msg
from eventide.sources.tables import read_table
from eventide.sources.topics import (
    arrival_order,
    offset_gaps,
    read_strings,
    records_of,
    relay_uppercase,
    text_of,
)

CHAT_TOPIC = "chat-messages"
JSON_TOPIC = "json-events"
DAY_SECONDS = 86_400
# The backup watermark trails the largest event time seen by this much.
BACKUP_DELAY_MS = 15


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_log")


def messages_with_day(decoded: DataFrame) -> DataFrame:
    """Decoded chat rows with ``day``, the calendar date of ``sent_at``."""
    return msg.decoded_only(decoded).withColumn("day", F.to_date("sent_at"))


def sender_day_counts(decoded: DataFrame) -> DataFrame:
    """Messages and distinct non-null recipients per sender and day; null send times skipped."""
    rows = messages_with_day(decoded).where(F.col("sent_at").isNotNull())
    return rows.groupBy("sender", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("recipient").alias("recipients")
    )


def pair_counts(decoded: DataFrame) -> DataFrame:
    """Per directed (sender, recipient) pair: messages, first and last send time."""
    return msg.decoded_only(decoded).groupBy("sender", "recipient").agg(
        F.count(F.lit(1)).alias("messages"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )


def heavy_senders_daily(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders holding more than ``share`` of a day's messages, with their counts.

    Counts are exact. Records are decoded and counted once, per day and
    sender; the totals of the days are sums of these counts.
    """
    rows = messages_with_day(decoded)
    per_sender = materialize(rows.groupBy("day", "sender").agg(F.count(F.lit(1)).alias("_n")))
    per_day = per_sender.groupBy(F.col("day").alias("_day")).agg(F.sum("_n").alias("_total"))
    joined = per_sender.join(per_day, per_sender["day"].eqNullSafe(per_day["_day"]))
    return joined.where(F.col("_n") > F.col("_total") * share).select(
        "day", "sender", F.col("_n").cast("double").alias("est_messages")
    )


def timed_messages(decoded: DataFrame, delay_ms: int = BACKUP_DELAY_MS, seen_us: int | None = None) -> DataFrame:
    """Decoded messages with a send time, their day (``window_start``) and whether they come too ``late`` for its backup.

    Event time is ``sent_at`` read as UTC and truncated to the second. The
    watermark before a record is the largest event time among earlier records
    minus ``delay_ms``; a record is late if its day had closed by then. With
    ``seen_us``, the largest event time of records read before these, the
    answer is the same however a stream is cut. The decoded records and the
    result are checkpointed (when a checkpoint folder is set), since both feed
    two-branch scans.
    """
    kept = msg.decoded_only(decoded).where(F.col("sent_at").isNotNull())
    ev = materialize(kept.withColumn("_event_ts", local_as_utc("sent_at", truncate_to_second=True)))
    wm = with_watermark_before(ev, "_event_ts", arrival_order(), delay_ms=delay_ms)
    if seen_us is not None:
        wm = wm.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(seen_us - delay_ms * 1000))))
    late = closed_before(tumbling_end("_event_ts", DAY_SECONDS))
    return materialize(wm.select("*", late.alias("late"), window_start("_event_ts", DAY_SECONDS).alias("window_start")))


def backup_candidates(decoded: DataFrame, delay_ms: int = BACKUP_DELAY_MS) -> DataFrame:
    """The messages that their day's backup still accepts."""
    return timed_messages(decoded, delay_ms).where(~F.col("late"))


def late_messages(timed: DataFrame) -> DataFrame:
    """The messages that no daily backup holds, as they came too late."""
    return timed.where("late").select("partition", "offset", utc_date("_event_ts").alias("day"), "sender", "recipient", "sent_at", "message")


def backup_quarantine(decoded: DataFrame) -> DataFrame:
    """Records that no backup can hold: those that do not decode and those without a send time."""
    reason = F.coalesce("reason", F.when(F.col("sent_at").isNull(), F.lit("no sentAt")))
    return msg.quarantine(decoded.withColumn("reason", reason))


def _ordered_messages() -> F.Column:
    """The group's messages as an array, in arrival order."""
    entry = F.struct(
        F.col("timestamp").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"),
        F.struct("sender", "recipient", "sent_at", "message").alias("m"),
    )
    return F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["m"])


def daily_backups(decoded: DataFrame) -> DataFrame:
    """One backup per UTC day: the day's messages in arrival order, a creation time and a UUID."""
    c = backup_candidates(decoded)
    return c.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("message_count"), _ordered_messages().alias("messages")
    ).select(
        "window_start", "message_count", "messages",
        F.localtimestamp().alias("backup_timestamp"), F.expr("uuid()").alias("uuid"),
    )


def daily_backup_parts(decoded: DataFrame, max_messages: int = 10_000) -> DataFrame:
    """Daily backups cut into numbered parts of at most ``max_messages`` messages.

    Messages are numbered within their day in arrival order with a scan
    bucketed by arrival minute, so no task holds a whole day.
    """
    return cut_into_parts(backup_candidates(decoded), max_messages)


def cut_into_parts(timed: DataFrame, max_messages: int) -> DataFrame:
    """The messages of each day in numbered parts of at most ``max_messages``, in order of arrival."""
    numbered = ordered.row_numbers(
        timed, ["window_start"], arrival_order(), ordered.time_bucket("timestamp", ordered.FINE_BUCKET_SECONDS), "_n"
    )
    parts = numbered.withColumn("part_no", (F.floor((F.col("_n") - 1) / max_messages) + 1).cast("int"))
    return parts.groupBy("window_start", "part_no").agg(
        F.count(F.lit(1)).alias("message_count"), _ordered_messages().alias("messages")
    )


def backup_json(backups: DataFrame) -> DataFrame:
    """Backups (or backup parts) as JSON text with ``inputMessages``, ``backupTimestamp`` and ``uuid``.

    Local times are written as ``[y,M,d,H,m(,s(,nanos))]`` arrays and null
    fields are kept. Parts, which carry no creation time or id, get them here.
    """
    as_array = F.transform(
        "messages",
        lambda m: F.struct(
            m["sender"].alias("sender"), m["recipient"].alias("recipient"),
            msg.local_time_array(m["sent_at"]).alias("sentAt"), m["message"].alias("message"),
        ),
    )
    created = F.col("backup_timestamp") if "backup_timestamp" in backups.columns else F.localtimestamp()
    ident = F.col("uuid") if "uuid" in backups.columns else F.expr("uuid()")
    doc = F.struct(
        as_array.alias("inputMessages"),
        msg.local_time_array(created).alias("backupTimestamp"),
        ident.alias("uuid"),
    )
    keys = [c for c in ("window_start", "part_no") if c in backups.columns]
    return backups.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def json_envelope(log: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Keys and values parsed as JSON documents of any shape, with record metadata.

    A key or value that is not UTF-8 JSON fails the job, naming the record.
    """
    recs = records_of(log, topic)

    def parsed(col: str) -> F.Column:
        text = F.col(col).cast("string")
        doc = F.when(F.is_valid_utf8(text), msg.only_value(msg.wrapped_json(text), text))
        bad = F.col(col).isNotNull() & doc.isNull()
        return doc, bad

    key_doc, key_bad = parsed("key")
    val_doc, val_bad = parsed("value")
    message = F.format_string(
        "record topic=%s partition=%s offset=%s is not JSON", F.col("topic"), F.col("partition"), F.col("offset")
    )
    guard = F.when(~(key_bad | val_bad), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return recs.where(guard).select(
        key_doc.alias("key"), val_doc.alias("value"),
        F.struct(F.col("offset"), F.col("topic"), F.col("partition")).alias("metadata"),
    )


_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_kind_counts(log: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Per UTC day of broker time and event kind: events and the sum of integer ``n``.

    Values that are not a JSON object are skipped. ``kind`` is the top-level
    field when it is a string, else null.
    """
    recs = records_of(log, topic)
    text = F.col("value").cast("string")
    parsed = recs.select("timestamp", F.when(F.is_valid_utf8(text), msg.only_value(msg.wrapped_json(text), text)).alias("v"))
    objects = parsed.where(F.schema_of_variant("v").startswith("OBJECT"))
    kind_type = F.schema_of_variant(F.variant_get("v", "$.kind", "variant"))
    n_type = F.schema_of_variant(F.variant_get("v", "$.n", "variant"))
    rows = objects.select(
        utc_date("timestamp").alias("day"),
        F.when(kind_type == "STRING", F.variant_get("v", "$.kind", "string")).alias("kind"),
        F.when(n_type.isin(_INTEGER_KINDS), F.variant_get("v", "$.n", "bigint")).alias("n"),
    )
    return rows.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("events"), F.sum("n").alias("n_sum"))


def json_field_catalog_of(log: DataFrame, topic: str = JSON_TOPIC) -> DataFrame:
    """Which fields the JSON values of ``topic`` hold, of which types, how often and since when.

    One row per path and type; see ``functions.json_paths``. Values that are
    not UTF-8 JSON are skipped.
    """
    spark = log.sparkSession
    register_json_paths(spark)
    return spark.sql("""
        SELECT p.path, p.type, count(*) AS records, sum(p.n) AS occurrences, min(timestamp) AS first_seen, max(timestamp) AS last_seen
        FROM {records}, LATERAL json_paths(value) AS p
        GROUP BY p.path, p.type
    """, records=records_of(log, topic).select("timestamp", "value"))


def numbered_records(log: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Every record of ``topic`` numbered 1..N in arrival order, with a result line.

    The line is ``<processing time>: (<value>,<n>)``; a null value prints as
    ``null``.
    """
    recs = records_of(log, topic).select("partition", "offset", "timestamp", text_of("value").alias("text"))
    numbered = ordered.row_numbers(recs, [], arrival_order(), ordered.sized_time_bucket(recs, "timestamp"), "n")
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    line = F.format_string("%s: (%s,%d)", now, F.coalesce(F.col("text"), F.lit("null")), F.col("n"))
    return numbered.select("partition", "offset", "n", line.alias("line"))


def _chat(spark: SparkSession, folder: str) -> DataFrame:
    return msg.chat_messages(message_log(spark, folder), CHAT_TOPIC)


def restore_backups(published: DataFrame) -> DataFrame:
    """The chat messages held by published backups (column ``value``, JSON as ``backup_json`` writes it).

    Backups can be delivered more than once; those with the same ``uuid`` are
    one. ``pos`` is a message's place in its day's backup, from 1.
    """
    shape = "inputMessages array<struct<sender string, recipient string, sentAt array<bigint>, message string>>, uuid string"
    backups = published.select(F.from_json("value", shape).alias("b")).select("b.*").dropDuplicates(["uuid"])
    rows = backups.select(F.posexplode("inputMessages").alias("at", "m")).select("at", "m.*")
    sent_at = msg.local_time_from_array("sentAt")
    return rows.select(
        F.to_date(sent_at).alias("day"), (F.col("at") + 1).cast("long").alias("pos"),
        "sender", "recipient", sent_at.alias("sent_at"), "message",
    )


def contact_groups(decoded: DataFrame) -> DataFrame:
    """Per day, the groups of people whom messages link, directly or through others.

    One row per day and person: ``group_id`` is the smallest name of the
    group, ``group_size`` its number of people. Messages without a sender,
    recipient or send time link nobody.
    """
    person = lambda c: F.struct("day", F.col(c).alias("person"))
    sent = messages_with_day(decoded).select("day", "sender", "recipient").dropna()
    links = materialize(sent.select(person("sender").alias("a"), person("recipient").alias("b")).distinct())
    people = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    grouped = people.join(connected_components(links), "id", "left").select("id", F.coalesce("component", "id").alias("group"))
    grouped = materialize(grouped)
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group").select("id.day", "id.person", F.col("group.person").alias("group_id"), "group_size")


def spread_of_news(decoded: DataFrame, source: str | None = None) -> DataFrame:
    """Whom a piece of news could have reached through messages, and when at the earliest.

    ``source`` knows it from the start (default: whoever sent most messages;
    of equals the smallest name). Whoever knows it passes it on with every
    message sent later than the moment they learned it. Each round follows the
    messages of those who were reached, or reached earlier, in the round
    before, until there are none. Returns ``person, reached_at, told_by``
    without the source; repeated records change nothing.
    """
    sent = materialize(msg.decoded_only(decoded).select("sender", "recipient", "sent_at").dropna())
    if source is None:
        busiest = sent.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
        source = busiest.sender if busiest else ""
    links = sent.where((F.col("recipient") != source) & (F.col("recipient") != F.col("sender"))).distinct()
    links = materialize(links)
    news = materialize(links.where(F.col("sender") == source).groupBy(F.col("recipient").alias("person")).agg(F.min("sent_at").alias("reached_at")))
    reached = news
    while not news.isEmpty():
        told = links.join(news, (F.col("sender") == F.col("person")) & (F.col("sent_at") > F.col("reached_at")))
        told = told.groupBy(F.col("recipient").alias("person")).agg(F.min("sent_at").alias("at"))
        news = materialize(
            told.join(reached, "person", "left").where(F.col("reached_at").isNull() | (F.col("at") < F.col("reached_at")))
            .select("person", F.col("at").alias("reached_at"))
        )
        reached = materialize(reached.unionByName(news).groupBy("person").agg(F.min("reached_at").alias("reached_at")))
    # The source has no entry among the reached, so its messages need no earlier moment.
    knew = reached.select(F.col("person").alias("sender"), F.col("reached_at").alias("knew_at"))
    telling = links.join(reached, (F.col("recipient") == F.col("person")) & (F.col("sent_at") == F.col("reached_at"))).join(knew, "sender", "left")
    telling = telling.where((F.col("sender") == source) | (F.col("knew_at") < F.col("sent_at")))
    return telling.groupBy("person", "reached_at").agg(F.min("sender").alias("told_by"))


# Jobs: (spark, folder) -> DataFrame.

def topic_read_strings(spark: SparkSession, folder: str) -> DataFrame:
    return read_strings(message_log(spark, folder), "text-lines")


def uppercase_topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    return relay_uppercase(message_log(spark, folder), "text-lines")


def json_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return json_field_catalog_of(message_log(spark, folder))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps(message_log(spark, folder))


def topic_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.fail_on_undecodable(_chat(spark, folder)).select(
        "partition", "offset", "sender", "recipient", "sent_at", "message"
    )


def message_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decoded_only(_chat(spark, folder)).select(
        "partition", "offset", "sender", "recipient", "sent_at", "message"
    )


def message_counts_per_sender_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sender_day_counts(_chat(spark, folder))


def conversation_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pair_counts(_chat(spark, folder))


def approx_top_senders_daily(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_senders_daily(_chat(spark, folder))


def daily_message_backup(spark: SparkSession, folder: str) -> DataFrame:
    return daily_backups(_chat(spark, folder))


def daily_message_backup_parts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_backup_parts(_chat(spark, folder))


def message_spread(spark: SparkSession, folder: str) -> DataFrame:
    return spread_of_news(_chat(spark, folder))


def json_envelope_consume(spark: SparkSession, folder: str) -> DataFrame:
    return json_envelope(message_log(spark, folder))


def json_event_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return json_kind_counts(message_log(spark, folder))


def checkpointed_record_counter(spark: SparkSession, folder: str) -> DataFrame:
    return numbered_records(message_log(spark, folder))


def daily_contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    return contact_groups(msg.chat_messages(message_log(spark, folder)))


# DuckDB statements stating what the jobs return.

TOPIC_READ_STRINGS_SQL = """
SELECT "partition", "offset", decode(value) AS value, "timestamp" FROM message_log WHERE topic = 'text-lines'
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM message_log GROUP BY ALL
"""

JSON_KIND_COUNTS_SQL = """
WITH j AS (
  SELECT "timestamp", try_cast(decode(value) AS JSON) AS v FROM message_log
  WHERE topic = 'json-events' AND value IS NOT NULL)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CASE WHEN json_type(v, '$.kind') = 'VARCHAR' THEN v ->> '$.kind' END AS kind,
       count(*) AS events,
       CAST(sum(CASE WHEN json_type(v, '$.n') IN ('BIGINT', 'UBIGINT') THEN CAST(v ->> '$.n' AS BIGINT) END) AS BIGINT) AS n_sum
FROM j WHERE json_type(v) = 'OBJECT' GROUP BY ALL
"""
