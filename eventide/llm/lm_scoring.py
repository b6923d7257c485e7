"""Scoring texts by an n-gram language model kept in a log-frequency Bloom filter.

Counts of words and word pairs are quantised to levels that grow by a fifth
each. An n-gram of level 3 enters the filter as (n-gram, 1), (n-gram, 2) and
(n-gram, 3), so its count is read back by probing for level after level until
one is missing. The filter is broadcast in segments of bounded size that a
task loads one at a time; more n-grams make more segments, not larger ones.

Exact word counts, which the word-frequency baseline needs, come from a
broadcast of the most frequent words and from a join for all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.llm.language import in_fold
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

ORDER = 2
# Weight of the shorter n-gram's probability, in occurrences of the context.
SMOOTHING = 30.0
ADDED = 0.1
# Words whose exact counts are broadcast, at most.
FREQUENT_WORDS = 1 << 20
# The filter is built in pages that hold the n-grams of about this many tokens, and broadcast in segments of pages.
PAGE_TOKENS = 1 << 21
SEGMENT_PAGES = 16
BITS_PER_ENTRY = 12
PROBE_BITS = 5
# Tokens whose n-grams a task adds up before it sends them on.
COMBINED_TOKENS = 1 << 22
_END = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _levels() -> np.ndarray:
    """Smallest count of each level: every whole number up to 5, then growing by a fifth, up to 2**62."""
    least = [1]
    while least[-1] < 1 << 62:
        least.append(max(least[-1] + 1, least[-1] * 6 // 5))
    return np.array(least[:-1], np.int64)


LEVELS = _levels()


def token_text(text: Column) -> Column:
    """A-Z lower-cased, white space turned into spaces; null gives ''."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(text, F.lit("")), upper + "\t\n\x0b\x0c\r", lower + " " * 5)


def token_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each token, by length; where each length exists; where rows start.

    Every row's words are followed by one end token.
    """
    hashes, rows = words.word_hashes(texts)
    tokens = np.insert(hashes, rows[1:], _END)
    first = rows + np.arange(len(rows))
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    grams, exists = [tokens], [np.ones(len(tokens), bool)]
    for n in range(1, order):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = words.mix(grams[-1][:-1] * _ODD + tokens[1:])
        grams.append(longer)
        exists.append(place >= n)
    return grams, exists, first


def different_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different n-gram once, in order; which of them end at each token, shortest first; where rows start."""
    grams, exists, first = token_grams(texts, order)
    different, at = np.unique(np.concatenate([g[e] for g, e in zip(grams, exists)]), return_inverse=True)
    return different, at.astype(np.int32), first


def _page(grams: np.ndarray, pages: int) -> np.ndarray:
    return ((words.mix(grams) >> np.uint64(32)) * np.uint64(pages)) >> np.uint64(32)


def _probes(grams: np.ndarray, level: np.ndarray | int, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Place within a page and bit mask of the entries (n-gram, level); a page has ``sizes`` 64-bit cells."""
    h = words.mix(grams + np.asarray(level, np.uint64) * _ODD)
    mask = np.zeros(len(grams), np.uint64)
    for k in range(PROBE_BITS):
        mask |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.asarray(sizes, np.uint64)) >> np.uint64(32), mask


def count_words(texts: DataFrame) -> DataFrame:
    """Exact number of occurrences ``n`` of every token hash ``word`` in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found, n = np.unique(token_grams(part.column("text"), 1)[0][0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def combined_grams(waiting: list[np.ndarray], pages: int) -> Iterator[pa.RecordBatch]:
    """Every different n-gram once, with its number, as lists by page.

    The n-grams are added up one sixteenth of their range at a time, so that
    sorting needs little memory beside them.
    """
    for part in range(16 if waiting else 0):
        grams, n = np.unique(np.concatenate([g[g >> np.uint64(60) == part] for g in waiting]), return_counts=True)
        page = _page(grams, pages)
        order = np.argsort(page, kind="stable")
        found, starts = np.unique(page[order], return_index=True)
        edges = pa.array(np.append(starts, len(grams)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(v[order])) for v in (grams.view(np.int64), n)]
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *lists], names=["page", "grams", "n"])


def filter_pages(texts: DataFrame, order: int, pages: int) -> DataFrame:
    """The Bloom filter of all n-grams of column ``text``, as ``page, cells``."""
    kinds = "page long, grams array<long>, n array<long>"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in words.slices(batch, "text"):
                grams, exists, _ = token_grams(part.column("text"), order)
                waiting += [g[e] for g, e in zip(grams, exists)]
                size += len(grams[0])
                if size >= COMBINED_TOKENS:
                    yield from combined_grams(waiting, pages)
                    waiting, size = [], 0
        yield from combined_grams(waiting, pages)

    def build(page: pa.Table) -> pa.Table:
        grams = page["grams"].combine_chunks().flatten().to_numpy().view(np.uint64)
        order_ = np.argsort(grams)
        grams, starts = np.unique(grams[order_], return_index=True)
        n = np.add.reduceat(page["n"].combine_chunks().flatten().to_numpy()[order_], starts)
        levels = np.searchsorted(LEVELS, n, side="right")
        cells = np.zeros(max(1, int(levels.sum()) * BITS_PER_ENTRY // 64), np.uint64)
        for level in range(1, int(levels.max()) + 1):
            place, mask = _probes(grams[levels >= level], level, len(cells))
            np.bitwise_or.at(cells, place.astype(np.int64), mask)
        return pa.table({"page": page["page"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})

    return texts.select("text").mapInArrow(combine, kinds).groupBy("page").applyInArrow(build, "page long, cells binary")


class Segment:
    """Consecutive pages of the filter."""

    def __init__(self, first_page: int, pages: dict[int, bytes], count: int):
        parts = [np.frombuffer(pages.get(first_page + k, bytes(8)), np.uint64) for k in range(count)]
        self.first_page = first_page
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.cells = np.concatenate(parts)

    def read(self, grams: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Smallest count of the level that each n-gram reaches; 0 if the filter does not hold it."""
        at = page.astype(np.int64) - self.first_page
        starts, sizes = self.starts[at], self.sizes[at]
        level = np.zeros(len(grams), np.int64)
        there = np.arange(len(grams))
        while len(there):
            place, mask = _probes(grams[there], level[there] + 1, sizes[there])
            there = there[self.cells[starts[there] + place.astype(np.int64)] & mask == mask]
            level[there] += 1
            there = there[level[there] < len(LEVELS)]
        return np.append(0, LEVELS)[level]


def score_texts(df: DataFrame, train: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER,
                smoothing: float = SMOOTHING, frequent_words: int = FREQUENT_WORDS,
                page_tokens: int = PAGE_TOKENS) -> DataFrame:
    """Log10 probabilities of the texts of ``df`` under a model of the texts of ``train`` (column ``text``).

    Tokens are runs of anything but ASCII white space, A-Z lower-cased, and
    one end per text. A token's probability is interpolated: its count after
    the ``order - 1`` tokens before it, plus ``smoothing`` times its
    probability after one token fewer, over the context's count plus
    ``smoothing``. At the bottom stands the word-frequency baseline. Counts
    of n-grams are rounded down to their level, and a false hit of the filter
    (about one probe in a hundred) raises a count by one level.

    Returns, for every row, ``key, n_tokens, n_known`` (tokens that occur in
    ``train``), ``train_tokens, base_score`` (by exact word frequencies) and
    ``score``. Null and empty texts are one end token; null keys and repeated
    rows are kept; other columns take no part. With nothing to learn from,
    every token has probability 1.
    """
    spark = df.sparkSession
    ship_package(spark)
    train = train.select(token_text(F.col("text")).alias("text"))
    counts = materialize(count_words(train))
    # Counts by their number of binary digits: at most 64 rows.
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(r.n for r in sizes), sum(r.words for r in sizes)
    floor, taken = 1 << 62, 0
    for r in sorted(sizes, reverse=True):
        taken += r.words
        if taken > frequent_words:
            break
        floor = 1 << (r.digits - 1)
    known = counts.where(F.col("n") >= floor).orderBy("word").toArrow()  # ``frequent_words`` rows at most
    frequent = spark.sparkContext.broadcast((known["word"].to_numpy(), known["n"].to_numpy()))

    pages = max(1, math.ceil(total / page_tokens))
    built = materialize(filter_pages(train, order, pages))
    segments = []
    for start in range(0, pages, SEGMENT_PAGES):
        count = min(SEGMENT_PAGES, pages - start)
        rows = built.where(F.col("page").between(start, start + count - 1)).collect()  # one segment at a time
        segments.append(spark.sparkContext.broadcast(Segment(start, {r.page: bytes(r.cells) for r in rows}, count)))
    room = total + ADDED * (distinct + 1)

    def filter_counts(slices: list[np.ndarray]) -> list[np.ndarray]:
        """What the filter knows of the n-grams of some slices, which share the loading of its segments."""
        homes = [(_page(grams, pages) // np.uint64(SEGMENT_PAGES)).astype(np.int32) for grams in slices]
        counts = [np.zeros(len(grams), np.int64) for grams in slices]
        for k, segment in enumerate(segments):
            for grams, home, n in zip(slices, homes, counts):
                here = np.flatnonzero(home == k)
                n[here] = segment.value.read(grams[here], _page(grams[here], pages))
            if len(segments) > 1:
                del segment._value  # so that a worker never holds more than one segment
        return counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_n = frequent.value
        for batch in batches:
            for run in words.slices(batch, "text", words.SLICE_BYTES * min(len(segments), 8)):
                parts = list(words.slices(run, "text"))
                # Between the look-up and the scoring, a slice is held as its different n-grams.
                held = [different_grams(part.column("text"), order) for part in parts]
                counts = filter_counts([different for different, _, _ in held])
                for part, grams, found in zip(parts, held, counts):
                    yield score_part(part, *grams, found, common, common_n)

    def score_part(part: pa.RecordBatch, different: np.ndarray, at: np.ndarray, first: np.ndarray, found: np.ndarray,
                   common: np.ndarray, common_n: np.ndarray) -> pa.RecordBatch:
        row = np.repeat(np.arange(part.num_rows), np.diff(first))
        token = at[: len(row)]
        position = np.arange(len(row)) - first[row]
        place = np.minimum(np.searchsorted(common, different.view(np.int64)), max(len(common) - 1, 0))
        exact = common[place] == different.view(np.int64) if len(common) else np.zeros(len(different), bool)
        found[exact] = common_n[place[exact]]
        exists = [position >= k for k in range(order)]
        n, begin = [], 0
        for e in exists:
            n.append(np.zeros(len(e), np.int64))
            n[-1][e] = found[at[begin : begin + e.sum()]]
            begin += e.sum()
        p = base = (n[0] + ADDED) / room
        for k in range(1, order):
            context = np.append(0, n[k - 1][:-1])
            # A count and its context are rounded apart; the context is never the smaller one.
            longer = (n[k] + smoothing * p) / (np.maximum(context, n[k]) + smoothing)
            p = np.where(exists[k], longer, p)
        sure = exact[token]
        sums = lambda values: np.bincount(row, values, part.num_rows)
        # Words without a broadcast count travel on, once per row with their number.
        rare = np.flatnonzero(~sure)
        rare = rare[np.lexsort((token[rare], row[rare]))]
        fresh = np.ones(len(rare), bool)
        fresh[1:] = (row[rare][1:] != row[rare][:-1]) | (token[rare][1:] != token[rare][:-1])
        starts = np.flatnonzero(fresh)
        pairs = pa.StructArray.from_arrays(
            [pa.array(different[token[rare][starts]].view(np.int64)), pa.array(np.diff(np.append(starts, len(rare))))], names=["word", "n"]
        )
        edges = pa.array(np.searchsorted(row[rare][starts], np.arange(part.num_rows + 1)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [part.column("key"), pa.array(np.diff(first)), pa.array(sums(sure).astype(np.int64)), pa.array(sums(np.where(sure, np.log10(base), 0))),
             pa.array(sums(np.log10(p))), pa.ListArray.from_arrays(edges, pairs)],
            names=["key", "n_tokens", "n_known", "base_score", "score", "rare"],
        )

    rows = df.select(F.col(key).alias("key"), token_text(F.col(text)).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, n: long>>"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    others = scored.select("row", F.inline("rare")).join(counts.select("word", F.col("n").alias("c")), "word", "left")
    others = others.groupBy("row").agg(
        F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + ADDED) / room)).alias("more_base"),
    )
    return scored.join(others, "row", "left").select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of the nine tenths that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = lambda key: in_fold(key, 10, 0)
    scores = score_texts(documents, documents.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
