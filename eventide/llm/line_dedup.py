"""Dropping lines that many documents repeat, with built-in functions only.

A line is compared by its key: white space stripped at both ends and A-Z
lower-cased. Every document names each of its keys once, so counting rows per
key counts documents. Keys found in enough documents are joined back to the
lines, and each document is put together again from the positions it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize
from eventide.sources.tables import read_table

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
# Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def _key_hashes(text: Column, min_chars: int) -> Column:
    """128-bit hash of each line's key, in order; null for lines whose key is too short to count.

    Upper-case letters are mapped before the text is split: the mapping
    touches no line break, and one call per text is cheaper than one per line.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(
        keys,
        lambda k: F.when(F.length(k) >= min_chars, F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))),
    )


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_KEY_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines whose key has ``min_chars`` code points or more and is found in ``min_documents`` documents.

    Only the document with the largest ``key`` value keeps such a line, with
    all its repeats there. Returns ``df`` with ``text`` replaced and
    ``n_lines`` (before dropping) and ``n_dropped`` added; columns of these
    names are replaced. A null or empty text is one empty line and becomes an
    empty text. Rows that share a key value count as one document. A row
    without a key value takes no part and keeps its text.
    """
    others = [c for c in df.columns if c not in (text, "n_lines", "n_dropped")]
    # The caller's columns travel in one struct, so their names cannot clash with those used here.
    rows = df.select(
        F.struct(*[F.col(c) for c in others]).alias("row"), F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    lines = rows.where(F.col("doc").isNotNull()).select(
        "doc", F.xxhash64("text").alias("print"), F.posexplode(_key_hashes(F.col("text"), min_chars)).alias("at", "line")
    ).where(F.col("line").isNotNull())
    # Read back from a checkpoint, the repeated lines leave Spark free to split the join on a very common one.
    repeated = materialize(
        lines.groupBy("line")
        .agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("line", "keeper")
    )
    dropped = (
        lines.join(repeated, "line")
        .where(F.col("doc") < F.col("keeper"))
        .groupBy("doc", "print")
        .agg(F.collect_set("at").alias("drop"))
    )
    joined = rows.withColumn("print", F.xxhash64("text")).join(dropped, ["doc", "print"], "left")
    all_lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("drop"))
    new_text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")
    )
    return joined.select(
        *[new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns if c == text or c in others],
        F.size(all_lines).cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
    )


def kept_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the SHA-256 digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
