"""Finding toxic passages by their words' log-odds.

Words and word beginnings that toxic documents use more often than others
get a log-odds weight, shrunk by a Dirichlet prior taken from their overall
use. Every other word weighs slightly less than nothing. One scan over a text
finds all its maximal-scoring segments. How high a segment may score by
chance grows with the length of the text; extreme-value statistics turn the
best segment's score into a probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.llm.language import in_fold
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

# Most labelled documents that the weights are learned from.
FIT_DOCUMENTS = 12_000
# Word beginnings of these many bytes are features beside the whole word, so that inflected forms are known.
STEM_BYTES = (4, 5, 6, 8)
# A feature needs this many standard errors of evidence; at most MAX_FEATURES are kept, the surest first.
MIN_Z = 4.0
MAX_FEATURES = 20_000
PRIOR_DOCUMENTS = 20.0
THRESHOLD = 0.7


class Model(NamedTuple):
    """Sorted feature hashes with their weights, the weight of other words, the chance rate of segments
    and the share of toxic texts."""

    features: np.ndarray
    weights: np.ndarray
    other: float
    chance: float
    toxic_share: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of every word, one row per word: the word itself, then its beginnings (0 if it is shorter)."""
    data, first = words.text_bytes(texts)
    starts, ends, rows = words.word_spans(data, first)
    columns = [words.span_hashes(data, starts, ends)]
    for size in STEM_BYTES:
        stem = words.span_hashes(data, starts, np.minimum(starts + size, ends)) + np.uint64(size)
        columns.append(np.where(ends - starts >= size, stem, np.uint64(0)))
    return np.stack(columns, axis=1), rows


def _document_counts(labelled: DataFrame) -> DataFrame:
    """For each feature, the toxic and the other documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
                found, rows = _features(part.column("text"))
                each = [np.unique(found[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                if not sum(map(len, each)):
                    continue
                names, at = np.unique(np.concatenate(each), return_inverse=True)
                label = np.repeat(toxic, [len(e) for e in each])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(np.bincount(at, label, len(names))), pa.array(np.bincount(at, ~label, len(names)))],
                    names=["feature", "toxic", "clean"],
                )

    counts = labelled.select("text", "toxic").mapInArrow(count, "feature long, toxic double, clean double")
    return counts.where("feature <> 0").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(df: DataFrame, label: str = "toxic", text: str = "text", seed: int = 0) -> Model:
    """Learn a model from labelled texts (1: toxic, 0: not); rows without a label or text are skipped.

    Four fifths of the texts give the weights and the rest the rate at which
    clean texts hold a high-scoring segment by chance. Without both labels
    the model has no features and scores every text 0.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(words.word_text(F.col(text)).alias("text"), (F.col(label) == 1).alias("toxic"))
    rows = materialize(rows.withColumn("fit", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(5)) > 0))
    fit = rows.where("fit")
    n = {r.toxic: r["count"] for r in fit.groupBy("toxic").count().collect()}
    empty = Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, 0.0)
    if len(n) < 2:
        return empty
    n_toxic, n_clean = float(n[True]), float(n[False])
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    prior = share * PRIOR_DOCUMENTS
    odds = lambda found, total: F.log((found + prior) / (total + PRIOR_DOCUMENTS - found - prior))
    scored = (
        _document_counts(fit)
        .where(F.col("toxic") > 1)
        .withColumn("weight", odds(F.col("toxic"), n_toxic) - odds(F.col("clean"), n_clean))
        .withColumn("error", F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
        .withColumn("z", F.col("weight") / F.col("error"))
        .where(F.col("z") > MIN_Z)
        # The weight that the evidence supports with some confidence.
        .withColumn("weight", F.col("weight") - 2 * F.col("error"))
        .orderBy(F.desc("z"), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    if not scored:
        return empty
    features = np.array([r.feature for r in scored], np.int64).view(np.uint64)
    order = np.argsort(features)
    model = Model(features[order], np.array([r.weight for r in scored])[order], -0.05, 0.0,
                  n_toxic / (n_toxic + n_clean))
    # Expected segments of score s or more in n clean words: chance * n * exp(-s).
    held = segments(rows.where("NOT fit AND NOT toxic"), model).agg(
        F.sum("n_words").alias("n"), F.sum(F.exp(F.least(F.col("best"), F.lit(3.0))) * (F.col("best") > 0).cast("int")).alias("high")
    ).first()
    return model._replace(chance=((held.high or 0.0) + 1.0) / ((held.n or 0) + 1.0))


def maximal_segments(at: np.ndarray, weights: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text as (first word, end, score), in one pass from left to right.

    ``at`` and ``weights`` name the words that score above zero; all others
    score ``other``, below zero. No segment can be made to score higher by
    growing or shrinking it, and none overlaps another.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before it, total after it
    before, previous = 0.0, 0
    for position, weight in zip(at.tolist(), weights.tolist()):
        before += (position - previous) * other
        start, end, low, high = position, position + 1, before, before + weight
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                found.append((start, end, low, high))
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        before, previous = before + weight, position + 1
    return [(start, end, high - low) for start, end, low, high in found]


def segments(df: DataFrame, model: Model, max_expected: float = 0.3) -> DataFrame:
    """Replace normalised ``text`` by ``n_words``, ``best``, ``score`` and the significant ``passages``.

    A passage is significant if fewer than ``max_expected`` of its score
    would be found by chance in clean text of the same length.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [c for c in df.columns if c != "text"]
    spans = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, other, chance, share = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[features & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            for part in words.slices(batch, "text"):
                found, rows = _features(part.column("text"))
                weight = np.zeros(len(found))
                for column in found.T:
                    hits = np.flatnonzero(maybe[column & np.uint64((1 << 20) - 1)])
                    place = np.minimum(np.searchsorted(features, column[hits]), max(len(features) - 1, 0))
                    hits, place = (x[features[place] == column[hits]] for x in (hits, place))
                    weight[hits] = np.maximum(weight[hits], weights[place])
                n_words, best = np.diff(rows), np.zeros(part.num_rows)
                score, passages = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
                high = np.flatnonzero(weight)
                limits = np.searchsorted(high, rows)
                for i in np.flatnonzero(np.diff(limits)):
                    at = high[limits[i] : limits[i + 1]]
                    runs = maximal_segments(at - rows[i], weight[at], other)
                    best[i] = max(s for _, _, s in runs)
                    expected = lambda s: chance * n_words[i] * np.exp(-s)
                    score[i] = share / (share - (1 - share) * np.expm1(-expected(best[i])))
                    passages[i] = [{"first_word": a, "end_word": b, "score": s} for a, b, s in runs if expected(s) < max_expected]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in others], pa.array(n_words), pa.array(best), pa.array(score), pa.array(passages, spans)],
                    names=[*others, "n_words", "best", "score", "passages"],
                )

    kind = "array<struct<first_word:int,end_word:int,score:double>>"
    added = [F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("best"), F.lit(0.0).alias("score"), F.array().cast(kind).alias("passages")]
    return df.mapInArrow(scan, df.select(*others, *added).schema)


def score_texts(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1), ``predicted`` (1 from 0.7 up) and its toxic ``passages``.

    The score is the probability that the best segment marks a toxic text
    rather than a clean one of the same length in which a segment scores as
    high by chance. Passages count words as runs of
    letters and digits. A null or empty text, or one without any known toxic
    word, scores 0. Columns of ``df`` with the added names are replaced.
    """
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c not in (text, "score", "predicted", "passages")]
    rows = df.select(F.struct(*[F.col(c) for c in others]).alias("row"), words.word_text(F.col(text)).alias("text"))
    return segments(rows, model).select(
        *[F.col("row")[c].alias(c) for c in others], "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, allowed: Column, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (those whose ids have the smallest hashes) with their label."""
    chosen = labels.where(allowed & F.col(label).isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label)), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    fold = in_fold(F.col("doc_id"), 3, 1)
    model = learn(labelled_sample(documents, read_table(spark, folder, "labels"), ~fold, "toxic", FIT_DOCUMENTS))
    return score_texts(documents.select("doc_id", fold.alias("held_out"), "text"), model)
