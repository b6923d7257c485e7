"""Choosing documents that read like known good ones, by importance resampling.

Two hashed n-gram models are counted: one over all documents and one over
documents labelled good. A document's importance weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the logarithms and
keeping the largest sums draws a sample without replacement, each document
in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.llm.toxicity import labelled_sample
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

BUCKETS = 1 << 16
# Most labelled documents that the model of good text is counted over.
FIT_DOCUMENTS = 20_000

# White space is 0, ASCII punctuation 2, everything else 1; a token is a run of one kind.
_KIND = np.ones(256, np.uint8)
_KIND[:128] = [0 if chr(b).isspace() or b < 32 else 1 if chr(b).isalnum() else 2 for b in range(128)]


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and every pair of successive tokens, and the row of each."""
    data, first = words.text_bytes(texts)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[first] = True
    bounds = np.flatnonzero(edge)
    token = kind[bounds[:-1]] > 0
    starts, ends = bounds[:-1][token], bounds[1:][token]
    hashes = words.span_hashes(data, starts, ends)
    row = np.searchsorted(first, starts, side="right") - 1
    together = row[1:] == row[:-1]
    pairs = words.mix(hashes[:-1][together] * np.uint64(3) + hashes[1:][together])
    buckets = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([row, row[1:][together]])


def weigh_ngrams(df: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in ``good`` texts to its share in all texts (columns ``text``).

    The counts of all texts, scaled to the size of the good ones, are what good text would hold if it were like the
    whole. Both gain the same pseudo-count, so that a chance difference in a rare n-gram weighs little; otherwise long
    texts that the good ones don't include would seem bad. The less the counts vary beyond chance, the larger it is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in words.slices(batch, "text"):
                total += np.bincount(_ngrams(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    def counts(texts: DataFrame) -> np.ndarray:
        found = np.zeros(BUCKETS)
        lower = texts.select(F.lower("text").alias("text")).mapInArrow(count, "bucket long, n long")
        for r in lower.where("n > 0").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
            found[r.bucket] = r.n
        return found

    everything, chosen = counts(df), counts(good)
    if not chosen.sum() or not everything.sum():
        return np.zeros(BUCKETS)
    expected = everything * (chosen.sum() / everything.sum())
    # Ratios follow a gamma distribution around 1 with this shape, fitted to the variance that Poisson noise leaves open.
    shape = (expected**2).sum() / max(((chosen - expected) ** 2 - expected).sum(), 1e-9)
    return np.log(chosen + shape) - np.log(expected + shape)


def _kth_largest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, found by counting in ever narrower ranges; at most ``few`` values are collected."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = df.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        if step <= 0 or low + step == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        ranges = sorted(inside.groupBy(place.alias("at")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect(), reverse=True)
        for _, n, least, most in ranges:
            if above + n >= k:
                low, high = least, most
                break
            above += n
        if n <= few:
            values = df.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in values), reverse=True)[k - above - 1]


def resample(df: DataFrame, good: DataFrame, size: int, key: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """Sample ``size`` rows of ``df``, each in proportion to how typical its text is of the ``good`` ones (column ``text``).

    Returns ``key``, ``print`` (a hash of the text), ``log_weight`` and
    ``sample_key`` of the chosen rows; rows tied with the last are all
    chosen. The noise depends on seed, key and text only, so a rerun chooses
    the same rows and repeated rows share their fate. A null or empty text, or no good texts to learn from, gives
    the neutral log weight 0. Null keys are allowed; other columns take no part.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ratios = spark.sparkContext.broadcast(weigh_ngrams(rows, good.where(F.col("text").isNotNull())))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                buckets, row = _ngrams(part.column("text"))
                weight = np.bincount(row, ratios.value[buckets], part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("print"), pa.array(weight)], names=["key", "print", "log_weight"])

    source = rows.select("key", F.xxhash64("text").alias("print"), F.lower("text").alias("text"))
    weighed = source.mapInArrow(weigh, source.select("key", "print", F.lit(0.0).alias("log_weight")).schema)
    uniform = (F.xxhash64(F.lit(seed), "key", "print") / F.lit(2.0**64)) + 0.5
    gumbel = -F.log(-F.log(F.greatest(F.least(uniform, F.lit(1 - 1e-12)), F.lit(1e-12))))
    weighed = materialize(weighed.withColumn("sample_key", F.col("log_weight") + gumbel))
    if size < 1:
        weighed = weighed.limit(0)
    elif weighed.count() > size:
        weighed = weighed.where(F.col("sample_key") >= _kth_largest(weighed, "sample_key", size))
    return weighed.withColumnRenamed("key", key)


def good_documents(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Resample ``documents`` towards those that the folder's labels call good.

    The sample is as large a share of the documents as the good ones are of the labelled ones; without labels, all stay.
    """
    labels = read_table(spark, folder, "labels")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    good = labelled_sample(documents, labels, F.col("quality") == 1, "quality", FIT_DOCUMENTS)
    return resample(documents, good, round(documents.count() * (1.0 if share is None else share)))


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for their quality, with their importance weights."""
    return good_documents(spark, folder, read_table(spark, folder, "documents")).drop("print")
