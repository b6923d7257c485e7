"""Words and word shingles as hashes, computed for whole Arrow batches at once.

Spark normalises the text natively (``word_text``); the functions here then
turn a string column into arrays of 64-bit word hashes without a Python loop
over words or rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Bytes hashed in one go; bounds the memory of the 8-byte-per-byte work arrays.
PIECE_BYTES = 1 << 21
# Bytes of text per slice of a batch.
SLICE_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = 32


def word_text(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits, separated by single spaces; null gives ''."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row starts in them (one entry more than rows)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    first = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    first = first.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[first[0] : first[-1]], first - first[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of ``column`` each; a longer row stands alone."""
    _, first = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(first, first[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``; both arrays rise, and spans are not empty."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + PIECE_BYTES - (1 << 16))))
        piece = data[base : ends[j - 1]]
        powers, inverses = _powers(max(len(piece), PIECE_BYTES))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * inverses[s])
        i = j
    return out


def word_spans(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every space-separated word, and the index of each row's first word."""
    space = data == _SPACE
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[first] = True  # a row's first byte follows no space
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[first] = True
    after = np.flatnonzero(edge[1:] & ~space) + 1
    return starts, after, np.searchsorted(starts, first)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every space-separated word, and the index of each row's first word (one entry more than rows)."""
    data, first = text_bytes(texts)
    starts, ends, rows = word_spans(data, first)
    return span_hashes(data, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` successive words of a row, in order, and the index of each row's first.

    A row with some words but fewer than ``size`` gives one shingle of all of
    them; a row without words gives none.
    """
    counts = np.diff(rows)
    row_end = np.repeat(rows[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        here = np.minimum(at + k, len(words) - 1)
        total = total * np.uint64(_BASE) + np.where(at + k < row_end, words[here], np.uint64(0))
    first_of_row = np.zeros(len(words), bool)
    first_of_row[rows[:-1][counts > 0]] = True
    keep = (at + size <= row_end) | first_of_row
    kept = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(total[keep]), np.concatenate(([0], np.cumsum(kept)))
