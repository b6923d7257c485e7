"""Word jobs over the ``text-lines`` topic of the message log.

Each record's value is one line of text, decoded as UTF-8 with invalid bytes
replaced. Null values yield nothing; a value repeated at another offset counts
again. Words are runs of ASCII letters, digits and underscore, lower-cased
first unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens, word_tokens
from eventide.functions.time import utc_date, window_start
from eventide.operators import ordered
from eventide.sources.tables import read_table
from eventide.sources.topics import arrival_order, records_of, text_of

TEXT_TOPIC = "text-lines"
TOKENS_VIEW = "text_tokens"


def text_lines(log: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """Non-null lines of the topic: partition, offset, timestamp, line."""
    recs = records_of(log, topic).where(F.col("value").isNotNull())
    return recs.select("partition", "offset", "timestamp", text_of("value").alias("line"))


def tokens(lines: DataFrame, lower: bool = True, on_space: bool = False) -> DataFrame:
    """One row per token: partition, offset, timestamp, pos (0-based), token."""
    toks = space_tokens("line") if on_space else word_tokens("line", lower=lower)
    return lines.select("partition", "offset", "timestamp", F.posexplode(toks).alias("pos", "token"))


def word_count(toks: DataFrame) -> DataFrame:
    """Occurrences of each token. Partial counts are combined before the shuffle."""
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_sql(spark: SparkSession, toks: DataFrame, view: str = TOKENS_VIEW) -> DataFrame:
    """The same count, by registering the tokens as a view and querying it in SQL."""
    toks.createOrReplaceTempView(view)
    return spark.sql(f"SELECT token AS word, count(*) AS count FROM {view} GROUP BY token")


def running_counts(toks: DataFrame, bucket: F.Column | None = None) -> DataFrame:
    """For every token occurrence, its word's count so far in arrival order.

    Arrival order is broker time, partition, offset, then token position. A
    frequent word is spread over arrival-time buckets instead of one task;
    ``bucket`` overrides the load-based bucket column.
    """
    order = arrival_order() + [F.col("pos")]
    words = toks.withColumnRenamed("token", "word")
    if bucket is None:
        bucket = ordered.load_time_bucket(words, "word", "timestamp")
    counted = ordered.row_numbers(words, ["word"], order, bucket, "running_count")
    return counted.select("partition", "offset", "pos", "word", "running_count")


def windowed_counts(toks: DataFrame, seconds: int = 5) -> DataFrame:
    """Tokens per word in tumbling windows of the arrival clock (broker time)."""
    start = window_start("timestamp", seconds)
    return toks.groupBy(start.alias("window_start"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("window_end"),
        "word",
        "count",
    )


def top_words_daily(toks: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of broker time, the ``k`` most frequent words (ties by word)."""
    counts = toks.groupBy(utc_date("timestamp").alias("day"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", "rank", "word", "count"
    )


def distinct_words_daily(toks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per UTC day of broker time (HyperLogLog++)."""
    return toks.groupBy(utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_words")
    )


def _tokens_of(spark: SparkSession, folder: str, lower: bool = True, on_space: bool = False) -> DataFrame:
    return tokens(text_lines(read_table(spark, folder, "message_log")), lower=lower, on_space=on_space)


# Jobs: (spark, folder) -> DataFrame.

def tokenize_lower(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_of(spark, folder).select("partition", "offset", "pos", "token")


def tokenize_keep_case(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_of(spark, folder, lower=False).select("partition", "offset", "pos", "token")


def tokenize_on_space(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_of(spark, folder, on_space=True).select("partition", "offset", "pos", "token")


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(_tokens_of(spark, folder))


def word_count_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_sql(spark, _tokens_of(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return running_counts(_tokens_of(spark, folder))


def processing_time_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_counts(_tokens_of(spark, folder, on_space=True))


def word_count_top_k_daily(spark: SparkSession, folder: str) -> DataFrame:
    return top_words_daily(_tokens_of(spark, folder))


def approx_distinct_words_daily(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_words_daily(_tokens_of(spark, folder))


# DuckDB statements stating what the jobs return. DuckDB lower-cases the dotted
# capital I (U+0130) to a plain "i"; the Unicode default mapping gives "i"
# plus a combining dot (U+0307), so the statements map it first.

_LINES_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS line
FROM message_log WHERE topic = 'text-lines' AND value IS NOT NULL
"""

TOKENS_LOWER_SQL = f"""
WITH l AS ({_LINES_SQL}),
s AS (SELECT "partition", "offset", list_filter(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS t FROM l)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM s, range(1, len(t) + 1) r(i)
"""

TOKENS_KEEP_CASE_SQL = TOKENS_LOWER_SQL.replace("lower(replace(line, chr(304), 'i' || chr(775)))", "line")

TOKENS_ON_SPACE_SQL = f"""
WITH l AS ({_LINES_SQL}),
s AS (SELECT "partition", "offset",
        CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
             ELSE string_split(rtrim(line, ' '), ' ') END AS t FROM l)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM s, range(1, len(t) + 1) r(i)
"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({TOKENS_LOWER_SQL}) GROUP BY token"

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_LOWER_SQL}), m AS (SELECT "partition", "offset", "timestamp" FROM message_log WHERE topic = 'text-lines')
SELECT "partition", "offset", pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY m."timestamp", "partition", "offset", pos) AS running_count
FROM t JOIN m USING ("partition", "offset")
"""

PROCESSING_TIME_WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_ON_SPACE_SQL}), m AS (SELECT "partition", "offset", "timestamp" FROM message_log WHERE topic = 'text-lines')
SELECT make_timestamptz((epoch_us(m."timestamp") // 5000000) * 5000000) AS window_start,
       make_timestamptz((epoch_us(m."timestamp") // 5000000) * 5000000 + 5000000) AS window_end,
       token AS word, count(*) AS count
FROM t JOIN m USING ("partition", "offset") GROUP BY ALL
"""

TOP_WORDS_DAILY_SQL = f"""
WITH t AS ({TOKENS_LOWER_SQL}), m AS (SELECT "partition", "offset", "timestamp" FROM message_log WHERE topic = 'text-lines'),
c AS (SELECT CAST(timezone('UTC', m."timestamp") AS DATE) AS day, token AS word, count(*) AS count
      FROM t JOIN m USING ("partition", "offset") GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, word COLLATE C) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
"""


def words_in_file(spark: SparkSession, path: str, lower: bool = False) -> DataFrame:
    """Count the words of a text file (one line per row), keeping case by default."""
    from eventide.sources.files import read_text_lines

    lines = read_text_lines(spark, path)
    toks = lines.select(F.explode(word_tokens("line", lower=lower)).alias("token"))
    return word_count(toks)
