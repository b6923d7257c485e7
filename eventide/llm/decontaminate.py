"""Finding benchmark items inside documents.

Each item is compared with windows of its own length. Windows and items are
reduced to 64-bit SimHash fingerprints of their word shingles. The
fingerprints are cut into four blocks, and two fingerprints within the search
radius must nearly agree in at least one of them; looking up every near value
of each block finds all such items. The similarity of the shingles
themselves, weighted by how often they occur, then decides. It depends on the
two texts alone, so a passage scores the same whatever else is searched for.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

THRESHOLD = 0.8
# Shingle sets with a similarity of 0.8 differ in about 10 of 64 bits, and in more than 19 once in thousands.
RADIUS = 19
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# If all blocks differed in more bits than this, the whole would differ in more than the radius.
_VALUES = np.arange(1 << BLOCK_BITS)
_NEAR = _VALUES[np.bitwise_count(_VALUES) <= RADIUS // BLOCKS]
# Characters of benchmark text that a task holds at once; a larger benchmark is searched part by part.
PART_CHARS = 4_000_000
_RESULT = "item_id long, first_word long, n_words long, similarity double"


class _Items:
    """Benchmark items with their shingles, fingerprints and the block index."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes, rows = words.word_hashes(pa.array([text for _, text in items], pa.string()))
        lengths = np.diff(rows)
        shingles, first = words.shingle_hashes(hashes, rows)
        self.ids = [item for item, _ in items]
        self.kept = np.flatnonzero(lengths >= words.SHINGLE_WORDS)
        self.shingles = [shingles[first[k] : first[k + 1]] for k in self.kept.tolist()]
        self.known = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.prints = np.array([fingerprint(s) for s in self.shingles], np.uint64)
        self.blocks = []
        for block in range(BLOCKS):
            values = _block(self.prints, block)
            order = np.argsort(values, kind="stable")
            self.blocks.append((order, np.searchsorted(values[order], np.arange(len(_VALUES) + 1))))
        # Offsets of each shingle, over all items together with their lengths and in each item.
        self.places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.offsets: list[dict[int, list[int]]] = []
        for s in self.shingles:
            self.offsets.append(defaultdict(list))
            for offset, shingle in enumerate(s.tolist()):
                self.places[shingle].add((offset, len(s)))
                self.offsets[-1][shingle].append(offset)
        # Items below one shingle's length, by number of words and hash of them all.
        self.short: dict[int, dict[int, list[int]]] = {}
        for size in range(1, words.SHINGLE_WORDS):
            runs, first = words.shingle_hashes(hashes, rows, size)
            for k in np.flatnonzero(lengths == size).tolist():
                self.short.setdefault(size, {}).setdefault(int(runs[first[k]]), []).append(k)

    def within_radius(self, print_: int) -> np.ndarray:
        """Numbers of all items whose fingerprints differ from ``print_`` in at most ``RADIUS`` bits."""
        found = []
        for block, (order, first) in enumerate(self.blocks):
            values = int(_block(np.uint64(print_), block)) ^ _NEAR
            start, n = first[values], first[values + 1] - first[values]
            start, n = start[n > 0], n[n > 0]
            near = order[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())]
            found.append(near[np.bitwise_count(self.prints[near] ^ np.uint64(print_)) <= RADIUS])
        return np.unique(np.concatenate(found))

    def matches(self, shingles: np.ndarray, window: tuple[int, int], text: tuple[int, int], threshold: float) -> Iterator[tuple[int, float]]:
        """Items within the radius of a window whose weighted Jaccard similarity reaches the threshold.

        Only items that line up with the window themselves count, so that no item's result depends on the others.
        """
        inside = shingles[slice(*window)]
        values, counts = (part.tolist() for part in np.unique(inside, return_counts=True))
        for k in self.within_radius(fingerprint(inside)).tolist():
            offsets, size = self.offsets[k], len(self.shingles[k])
            both = sum(min(n, len(offsets.get(value, ()))) for value, n in zip(values, counts))
            similarity = both / (len(inside) + size - both)
            if similarity >= threshold and any(
                item_window(at, offset, size, text) == window
                for at, value in enumerate(inside.tolist(), window[0]) for offset in offsets.get(value, ())
            ):
                yield int(self.kept[k]), similarity

    def short_matches(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, first word and length of every short item's first whole occurrence in each row."""
        for size, items in self.short.items():
            runs, first = words.shingle_hashes(hashes, rows, size)
            seen = set()
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                row = int(np.searchsorted(first, at, side="right")) - 1
                if (row, runs[at]) not in seen:
                    seen.add((row, runs[at]))
                    yield from ((row, item, at - int(first[row]), size) for item in items[int(runs[at])])


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(block * BLOCK_BITS) & np.uint64(len(_VALUES) - 1)).astype(np.int64)


def item_window(at: int, offset: int, size: int, text: tuple[int, int]) -> tuple[int, int]:
    """Where an item of ``size`` shingles lies in a text whose shingle ``at`` is the item's shingle ``offset``."""
    return max(at - offset, text[0]), min(at - offset + size, text[1])


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash: each bit is the majority vote of that bit over all shingles, repeats included."""
    bits = (shingles[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    return int((2 * bits.sum(axis=0) > len(shingles)) @ (np.uint64(1) << np.arange(64, dtype=np.uint64)))


def _search(documents: DataFrame, items: list[tuple[int, str]], threshold: float) -> DataFrame:
    """Best window of each item in each document; ``documents`` has ``key`` and normalised ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Items(shared.value)
        maybe = np.zeros(1 << 20, bool)
        maybe[index.known & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            for part in words.slices(batch, "text"):
                hashes, rows = words.word_hashes(part.column("text"))
                shingles, first = words.shingle_hashes(hashes, rows)
                # A window without any benchmark shingle has similarity 0 with every item, so only
                # windows that line up with an item at a shingle they share need a fingerprint.
                hits = np.flatnonzero(maybe[shingles & np.uint64((1 << 20) - 1)])
                windows = set()
                texts = list(zip(first[:-1].tolist(), first[1:].tolist()))
                for at, row in zip(hits.tolist(), (np.searchsorted(first, hits, side="right") - 1).tolist()):
                    for offset, size in index.places.get(int(shingles[at]), ()):
                        windows.add((row, item_window(at, offset, size, texts[row])))
                best = {(row, item): (1.0, at, size) for row, item, at, size in index.short_matches(hashes, rows)}
                for row, window in sorted(windows):
                    for item, similarity in index.matches(shingles, window, texts[row], threshold):
                        found = (similarity, window[0] - texts[row][0], window[1] - window[0] + words.SHINGLE_WORDS - 1)
                        best[row, item] = max(best.get((row, item), found), found, key=lambda f: (f[0], -f[1]))
                if best:
                    at = pa.array([row for row, _ in best])
                    columns = [pa.array([index.ids[item] for _, item in best], pa.int64())]
                    columns += [pa.array([found[c] for found in best.values()], kind) for c, kind in ((1, pa.int64()), (2, pa.int64()), (0, pa.float64()))]
                    yield pa.RecordBatch.from_arrays([part.column("key").take(at), *columns], names=["key", "item_id", "first_word", "n_words", "similarity"])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "text").mapInArrow(search, f"key {kind}, {_RESULT}")


def benchmark_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       threshold: float = THRESHOLD, part_chars: int = PART_CHARS) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in the texts of ``df``.

    Returns ``key, item_id, first_word, n_words, similarity``: for each row
    and item the best window whose five-word shingles reach the weighted
    Jaccard similarity ``threshold``. Words are lower-cased runs of letters,
    marks and digits. An item of fewer than five words is found where all of
    its words stand in a row, with similarity 1. Items without words are not
    searched for, and texts without words hold nothing. Items with equal
    texts are all reported, and so is every repeated row. ``part_chars``
    bounds the benchmark text that a task holds; it doesn't change the result.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), words.word_text(F.col(text)).alias("text"))
    items, size, found = [], 0, None

    def add(found: DataFrame | None, items: list[tuple[int, str]], last: bool) -> DataFrame:
        part = _search(rows, items, threshold)
        part = part if last and found is None else materialize(part)
        return part if found is None else found.unionByName(part)

    for item in benchmark.select("item_id", words.word_text(F.col("text")).alias("text")).toLocalIterator():
        if items and size + len(item.text) > part_chars:
            found, items, size = add(found, items, False), [], 0
        items.append((item.item_id, item.text))
        size += len(item.text)
    return add(found, items, True).withColumnRenamed("key", key)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
