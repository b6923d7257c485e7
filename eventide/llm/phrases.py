"""Mining phrases whose words occur together more often than apart.

Texts are cut by prefix-free parsing: wherever the hash of a few successive
words hits a trigger value, one chunk ends and the next begins, both holding
these words. Equal passages are thus cut alike, wherever they stand, and
become one entry of a dictionary with its frequency. Phrases are counted in
the distinct chunks only, weighted by that frequency. Two chunks overlap by
one word less than the longest phrase, and a phrase belongs to the chunk in
which it starts before the overlap, so each occurrence counts once.

Longer phrases are counted after shorter ones. A phrase cannot be frequent
unless the two phrases one word shorter inside it are, which a bitmap of
fixed size tells without ever missing a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
# One window of words in this many triggers a cut.
TRIGGER_PERIOD = 64
BITMAP_BITS = 1 << 26
_ODD = np.uint64(0x9E3779B97F4A7C15)

# Bytes between words are 1, bytes between pieces 2, all others 0.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans one after another, and where each begins (one entry more than spans)."""
    edges = np.concatenate(([0], np.cumsum(ends - starts)))
    return data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], ends - starts)], edges


def _strings(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` successive words from each word on; the last few, which have fewer, give no use."""
    total = hashes
    for k in range(1, size):
        total = words.mix(total * _ODD + np.concatenate((hashes[k:], np.zeros(min(k, len(hashes)), np.uint64))))
    return total


def cut_chunks(texts: pa.Array, overlap: int, period: int = TRIGGER_PERIOD) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunks of the texts (words separated by single spaces), whether each ends its piece, and its row."""
    raw, first = words.text_bytes(texts)
    data, kind = _LOWER[raw], _KIND[raw]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] == 0) != (kind[:-1] == 0)
    edge[first] = True
    bounds = np.flatnonzero(edge)
    word = kind[bounds[:-1]] == 0
    starts, ends = bounds[:-1][word], bounds[1:][word]
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, bool), np.zeros(0, np.int64)
    row = np.searchsorted(first, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
    piece_starts = np.flatnonzero(opens)
    piece_end = np.repeat(np.append(piece_starts[1:], len(starts)), np.diff(np.append(piece_starts, len(starts))))
    trigger = _runs(words.span_hashes(data, starts, ends), overlap) % np.uint64(period) == 0
    begins = np.flatnonzero(opens | trigger & (np.arange(len(starts)) + overlap <= piece_end))
    following = np.append(begins[1:], len(starts))
    last = following >= piece_end[begins]
    stops = np.where(last, piece_end[begins], following + overlap)
    # Each chunk's words with one space after each; the space after the last one is cut off again.
    count = stops - begins
    at = np.arange(count.sum()) + np.repeat(begins - (np.cumsum(count) - count), count)
    spelled, edges = _gather(np.append(data, np.uint8(32)), starts[at], ends[at] + 1)
    spelled[edges[1:] - 1] = 32
    chunk_edges = edges[np.append(0, np.cumsum(count))]
    keep = np.ones(len(spelled), bool)
    keep[chunk_edges[1:] - 1] = False
    return _strings(spelled[keep], chunk_edges - np.arange(len(chunk_edges))), last, row[begins]


def chunk_dictionary(texts: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks of ``lang, text`` as ``lang, chunk, last, n``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                chunks, last, row = cut_chunks(part.column("text"), overlap)
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(row)), chunks, pa.array(last)], names=["lang", "chunk", "last"])

    return texts.mapInArrow(cut, "lang string, chunk string, last boolean").groupBy("lang", "chunk", "last").agg(F.count("*").alias("n"))


def _phrase_keys(hashes: np.ndarray, size: int, lang: np.ndarray) -> np.ndarray:
    return words.mix(_runs(hashes, size) + lang.view(np.uint64))


def _marked(phrases: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the phrases (``lang, phrase``) of ``size`` words; other phrases may share their bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = words.word_hashes(batch.column("phrase"))
            lang = np.repeat(batch.column("lang_hash").to_numpy(), np.diff(rows))
            bit = _phrase_keys(hashes, size, lang)[rows[:-1]] % np.uint64(BITMAP_BITS)
            mask = np.uint64(1) << (bit & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int64)), pa.array(mask.view(np.int64))], names=["cell", "mask"])

    found = phrases.select(F.xxhash64("lang").alias("lang_hash"), "phrase").mapInArrow(mark, "cell long, mask long")
    found = found.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()  # BITMAP_BITS / 64 rows at most
    cells = np.zeros(BITMAP_BITS // 64, np.uint64)
    cells[found["cell"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return cells


def count_phrases(chunks: DataFrame, size: int, overlap: int, shorter: np.ndarray | None) -> DataFrame:
    """Occurrences ``n`` of every phrase of ``size`` words in the dictionary, as ``lang, phrase, n``.

    Phrases with a part one word shorter that is not in the bitmap ``shorter`` are left out.
    """
    marked = None if shorter is None else chunks.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "chunk"):
                yield count_part(part)

    def count_part(part: pa.RecordBatch) -> pa.RecordBatch:
        data, first = words.text_bytes(part.column("chunk"))
        starts, ends, rows = words.word_spans(data, first)
        hashes, length = words.span_hashes(data, starts, ends), np.diff(rows)
        at = np.arange(len(hashes))
        row = np.repeat(np.arange(part.num_rows), length)
        lang = part.column("lang_hash").to_numpy()[row]
        owned = rows[1:] - np.where(part.column("last").to_numpy(zero_copy_only=False), 0, overlap)
        keep = (at < owned[row]) & (at + size <= rows[1:][row])
        if marked is not None:
            bit = _phrase_keys(hashes, size - 1, lang) % np.uint64(BITMAP_BITS)
            there = marked.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
            keep[:-1] &= there[:-1] & there[1:]
        at = at[keep]
        _, one, which = np.unique(_phrase_keys(hashes, size, lang)[at], return_index=True, return_inverse=True)
        n = np.zeros(len(one), np.int64)
        np.add.at(n, which, part.column("n").to_numpy()[row[at]])
        one = at[one]
        return pa.RecordBatch.from_arrays(
            [part.column("lang").take(pa.array(row[one])), _strings(*_gather(data, starts[one], ends[one + size - 1])), pa.array(n)],
            names=["lang", "phrase", "n"],
        )

    rows = chunks.select("lang", F.xxhash64("lang").alias("lang_hash"), "chunk", "last", "n")
    return rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(df: DataFrame, lang: str = "lang", text: str = "text", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language, by how much more often their words occur together than apart.

    Words are separated by spaces and tabs, A-Z lower-cased; phrases do not
    cross line ends or ``. , ; : ! ?``. A phrase of ``a`` occurrences is cut in
    two parts that occur ``l`` and ``r`` times; with ``n`` words in the
    language its score is floor(1000 * a * n / (l * r)), at the cut that gives
    the lowest score (of equal ones, the first). Phrases below ``min_count``
    are left out, and so are those that never occur outside one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``; equal scores are ranked
    by ``a``, then by phrase. A null language is ``und``; null and empty texts
    hold nothing; repeated rows count each time; other columns take no part.
    """
    spark, overlap = df.sparkSession, max_words - 1
    ship_package(spark)
    texts = df.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chunks = materialize(chunk_dictionary(texts, overlap))
    single = materialize(count_phrases(chunks, 1, overlap, None))
    totals = single.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [single.where(F.col("n") >= min_count)]
    for size in range(2, max_words + 1):
        counted = count_phrases(chunks, size, overlap, _marked(levels[-1], size - 1))
        levels.append(materialize(counted.where(F.col("n") >= min_count)))

    frequent = levels[0].withColumn("size", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        frequent = frequent.unionByName(level.withColumn("size", F.lit(size)))
    frequent = materialize(frequent)
    # If a longer phrase is as frequent, so is one that is longer by one word.
    longer = frequent.where("size > 2").selectExpr(
        "lang", "n AS around",
        "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase",
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    candidates = frequent.where("size > 1").join(longer, ["lang", "phrase"], "left").where("around IS NULL OR around < n")
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (
        candidates.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    )
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumns({"together": 1000 * wide("a") * wide("total"), "apart": wide("l") * wide("r")})
    scored = cuts.withColumn("score", F.expr("together div apart")).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
