"""Self-join of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

Texts with the same words are folded into one representative first. MinHash
bands propose candidates among the representatives. Their MinHash values are
then compared a few at a time, and a pair is dropped as soon as the posterior
probability of reaching the threshold is negligible. Pairs that last are
verified on their whole shingle sets.

Links inside a large group of near copies grow with the square of its size,
so they are counted where they are found and never become rows: each step
returns rows per document. Large groups are split into blocks, and every
pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.operators.graph import connected_components
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

THRESHOLD = 0.8
# 20 bands of 4 values: a pair at the threshold misses all bands with a probability of 0.00003.
BANDS, BAND_VALUES = 20, 4
HASHES = BANDS * BAND_VALUES
# Values compared between two looks at the posterior.
STEP = 16
TOLERANCE = 1e-4
# Bounds of one block: rows, and words in all its texts.
BLOCK_ROWS, BLOCK_WORDS = 1024, 1_000_000
_PAIRS_AT_ONCE = 1 << 18
# Rows taken from a batch at a time; a unit that is larger is still handled whole.
UNIT_ROWS = 1000

_SEEDS = words.mix(np.arange(2 * HASHES, dtype=np.uint64) + np.uint64(99))
_FACTORS, _OFFSETS = (_SEEDS[:HASHES] | np.uint64(1)).astype(np.uint32), _SEEDS[HASHES:].astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """For each look: values compared so far, and the fewest matches that keep a pair.

    With no prior knowledge of the similarity, the chance that it reaches the
    threshold after m matches in n values is that of at most m successes in
    n + 1 trials that each succeed with the threshold's probability.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def minhashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of every row that has shingles, ``HASHES`` each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), HASHES), np.uint32)
    for k in range(HASHES if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _OFFSETS[k], starts)
    return out


def _signed(rows: DataFrame) -> DataFrame:
    """Add ``signature`` and ``n_words`` to rows with normalised ``text``, and drop the text."""
    others = [c for c in rows.columns if c != "text"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                hashes, at = words.word_hashes(part.column("text"))
                values = iter(minhashes(*words.shingle_hashes(hashes, at)))
                n = np.diff(at)
                signatures = [next(values).tobytes() if k else None for k in n]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in others], pa.array(signatures, pa.binary()), pa.array(n)], names=[*others, "signature", "n_words"]
                )

    return rows.mapInArrow(sign, rows.select(*others, F.unhex(F.lit("")).alias("signature"), F.lit(0).cast("long").alias("n_words")).schema)


def _in_block_pairs(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Split each group into ``blocks`` parts and repeat its rows so that any two parts meet in one ``unit``."""
    rows = members.withColumn("parts", blocks.cast("int")).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    unit = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    # In a unit of two parts, rows of the first meet rows of the second; in a unit of one, all rows meet.
    rows = rows.withColumns({"unit": unit, "crossed": F.col("part") != F.col("other"), "second": F.col("part") > F.col("other")})
    return rows.drop("parts", "part", "other").repartition("unit").sortWithinPartitions("unit", "second", "id")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that hold whole units; a row repeated within a unit stays once."""
    waiting: list[pa.RecordBatch] = []
    for batch in (b.slice(k, UNIT_ROWS) for b in batches for k in range(0, b.num_rows, UNIT_ROWS)):
        unit = batch.column("unit").to_numpy()
        opens = not waiting or waiting[-1].column("unit")[-1].as_py() != unit[0]
        starts = np.flatnonzero(np.concatenate(([opens], unit[1:] != unit[:-1])))
        if not len(starts):
            waiting.append(batch)
            continue
        if waiting or starts[-1]:
            yield _once(pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])]))
        waiting = [batch.slice(starts[-1])]
    if waiting:
        yield _once(pa.Table.from_batches(waiting))


def _once(table: pa.Table) -> pa.Table:
    unit, ids = table["unit"].to_numpy(), table["id"].to_numpy()
    again = (unit[1:] == unit[:-1]) & (ids[1:] == ids[:-1])
    return (table.filter(pa.array(np.concatenate(([True], ~again)))) if again.any() else table).combine_chunks()


def _likely_pairs(table: pa.Table, looks: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs within units whose MinHash values leave the threshold within reach."""
    unit = table["unit"].to_numpy()
    crossed, second = (table[c].to_numpy(zero_copy_only=False) for c in ("crossed", "second"))
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
    at = np.arange(len(unit))
    ends = np.flatnonzero(np.concatenate((unit[1:] != unit[:-1], [True]))) + 1
    end = ends[np.searchsorted(ends, at, side="right")]
    seconds = np.concatenate(([0], np.cumsum(second)))
    begin = np.where(second, end, np.where(crossed, end - (seconds[end] - seconds[at]), at + 1))
    count = end - begin
    done = np.concatenate(([0], np.cumsum(count)))
    row = 0
    while row < len(unit):
        stop = max(row + 1, int(np.searchsorted(done, done[row] + _PAIRS_AT_ONCE, side="right")) - 1)
        n = count[row:stop]
        i = np.repeat(at[row:stop], n)
        j = np.arange(len(i)) - np.repeat(done[row:stop] - done[row], n) + np.repeat(begin[row:stop], n)
        same, seen = np.zeros(len(i), np.int32), 0
        for upto, least in looks:
            same += (values[i, seen:upto] == values[j, seen:upto]).sum(axis=1, dtype=np.int32)
            keep = same >= least
            i, j, same, seen = i[keep], j[keep], same[keep], upto
        yield i, j
        row = stop


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each row is linked with, directly or through others."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _candidate_edges(members: DataFrame, looks: list[tuple[int, int]]) -> DataFrame:
    """Edges that connect all likely pairs of each unit, at most one per row."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _units(batches):
            ids = table["id"].to_numpy()
            pairs = list(_likely_pairs(table, looks))
            root = _roots(len(ids), *(np.concatenate(x) for x in zip(*pairs)))
            linked = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return members.mapInArrow(connect, "a long, b long")


def _verified(members: DataFrame, looks: list[tuple[int, int]], threshold: float) -> DataFrame:
    """Per row with a link: the documents it links to, and the smallest row of its unit it hangs together with."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _units(batches):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            hashes, at = words.word_hashes(table["text"])
            shingles, first = words.shingle_hashes(hashes, at)
            names, codes = np.unique(shingles, return_inverse=True)
            sets = [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:])]
            sizes = np.array([len(s) for s in sets])
            marked, links, found = np.zeros(len(names), bool), np.zeros(len(ids), np.int64), []
            for i, j in _likely_pairs(table, looks):
                bounds = np.flatnonzero(np.concatenate(([True], i[1:] != i[:-1], [True]))) if len(i) else [0]
                for a, b in zip(bounds[:-1], bounds[1:]):
                    marked[sets[i[a]]] = True
                    shared = np.array([np.count_nonzero(marked[sets[k]]) for k in j[a:b]])
                    marked[sets[i[a]]] = False
                    near = j[a:b][shared >= threshold * (sizes[i[a]] + sizes[j[a:b]] - shared)]
                    links[i[a]] += copies[near].sum()
                    links[near] += copies[i[a]]
                    found.append((np.full(len(near), i[a]), near))
            root = _roots(len(ids), *(np.concatenate(x) for x in zip(*found))) if found else np.arange(len(ids))
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], names=["id", "links", "root"]
            )

    return members.mapInArrow(verify, "id long, links long, root long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """One row ``(key, class_id, n_links)`` per row of ``df`` with a key.

    ``n_links`` counts the other rows whose sets of five-word shingles have a
    Jaccard similarity of ``threshold`` or more with this one's, copies
    included; ``class_id`` is the smallest key among all rows linked directly
    or through others. Words are lower-cased runs of letters, marks and digits.
    A text of one to four words is one shingle. Null texts and texts without
    words link with nothing. Rows without a key are left out; repeated rows
    are copies of each other. Keys are whole numbers.
    """
    ship_package(df.sparkSession)
    looks = least_matches(threshold, tolerance)
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), words.word_text(F.col(text)).alias("text"))
    rows = rows.withColumn("copy", F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")))
    signed = materialize(_signed(rows))
    single = materialize(
        signed.where(F.col("signature").isNotNull()).groupBy("copy")
        .agg(F.min("doc").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("n_words").alias("n_words"))
    )

    width = 4 * BAND_VALUES
    band = lambda k: F.xxhash64(k, F.substring(F.col("signature"), k * width + 1, F.lit(width)))
    bands = single.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = bands.join(shared, "band").join(single.select("id", "signature"), "id")
    near = _in_block_pairs(buckets, "band", F.ceil(F.col("size") / BLOCK_ROWS))
    clusters = connected_components(_candidate_edges(near.select("unit", "crossed", "second", "id", "signature"), looks))

    members = clusters.join(single, "id")
    load = members.groupBy("component").agg(F.greatest(F.sum("n_words") / BLOCK_WORDS, F.count("*") / BLOCK_ROWS).alias("load"))
    texts = rows.select(F.col("doc").alias("id"), "copy", "text")
    members = members.join(load, "component").join(texts, ["id", "copy"])
    units = _in_block_pairs(members, "component", F.ceil("load"))
    links = materialize(_verified(units.select("unit", "crossed", "second", "id", "copies", "signature", "text"), looks, threshold))

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = single.join(totals, "id", "left").join(groups, "id", "left").select(
        "copy", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    has_words = F.col("signature").isNotNull()
    return signed.join(classes, "copy", "left").select(
        F.col("doc").alias(key), F.when(has_words, F.col("class_id")).otherwise(F.col("doc")).alias("class_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
