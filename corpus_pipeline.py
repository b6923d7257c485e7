"""Preparing a text corpus: choose good documents, drop repeated lines, near copies and benchmark leaks, encode.

Each stage takes ``(spark, docs, folder)`` and returns the documents that
stay, with their columns; the last one returns their token ids. ``folder``
holds the side tables ``labels`` and ``benchmark``. ``docs`` needs the
columns ``doc_id`` and ``text``; others are carried along whatever their
names. An empty table gives an empty result in every stage, and rows without
an id are judged by their texts like all others unless a stage says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, quality, words
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def _identity() -> Column:
    """Id and hash of the text: tells rows apart that lack an id or share one. Missing ids are equal in it."""
    return F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("print")).alias("key")


def choose_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resampling towards good text chooses.

    Null and empty texts weigh neutrally, repeated rows stay or go together,
    and documents tied with the last one chosen stay.
    """
    chosen = quality.good_documents(spark, folder, docs).select(F.struct("doc_id", "print").alias("key")).distinct()
    return docs.select(F.struct("*").alias("row"), _identity()).join(chosen, "key", "left_semi").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents repeat, and keep ``n_chars`` in step with the text.

    The document with the largest id keeps such a line. Null texts become
    empty. Rows that share an id count as one document; rows without an id
    keep all lines.
    """
    others = [c for c in docs.columns if c != "text"]
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest id.

    Texts without words are nobody's copies. Of rows with equal id and text
    one stays; rows without an id are compared with each other only, and only
    for equal texts.
    """
    classes = jaccard_join.near_duplicates(docs)
    copies = classes.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Ids alone tell whether any row can be repeated; mostly none is, and the texts need no further shuffle.
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least five words.

    Shorter items stand in clean texts by chance and give nothing away. Null
    and empty texts stay; repeated rows stay or go together.
    """
    leaks = decontaminate.benchmark_passages(docs.select(_identity(), "text"), read_table(spark, folder, "benchmark"), key="key")
    leaks = leaks.where(F.col("n_words") >= words.SHINGLE_WORDS).select("key").distinct()
    return docs.select(F.struct("*").alias("row"), _identity()).join(leaks, "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; repeated rows and rows without an id are encoded as they are.
    """
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("quality", choose_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each writes its result to the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    scratch = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{scratch}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
