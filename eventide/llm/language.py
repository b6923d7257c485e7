"""Language identification by cross-parsing.

A suffix automaton of sample text per language finds the longest match of a
text's next characters anywhere in that sample. Reading a text as a chain of
such matches (phrases) needs few phrases where the languages agree. The
phrase count times the bits that name a place in the sample estimates the
cross-entropy; the language with the lowest estimate wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import words
from eventide.session import ship_package
from eventide.sources.tables import read_table

UNKNOWN = "und"
# Sample per language: this many whole documents, of up to so many characters if there are enough.
SAMPLE_DOCUMENTS = 32
SAMPLE_CHARS = 2000
# Texts are parsed in lanes of this many bytes, all lanes of a batch at once.
LANE = 4096
_DEAD, _ROOT = 0, 1


def suffix_automaton(codes: list[int], n_codes: int) -> np.ndarray:
    """Transition table ``[state, code] -> state`` accepting every substring of ``codes``; 0 means no match."""
    moves, link, longest = [{}, {}], [0, 0], [0, 0]
    last = _ROOT
    for c in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(_ROOT)
        at = last
        while at and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at:
            after = moves[at][c]
            if longest[after] == longest[at] + 1:
                link[new] = after
            else:
                copy = len(moves)
                moves.append(dict(moves[after]))
                longest.append(longest[at] + 1)
                link.append(link[after])
                while at and moves[at].get(c) == after:
                    moves[at][c] = copy
                    at = link[at]
                link[after] = link[new] = copy
        last = new
    table = np.zeros((len(moves), n_codes), np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


@functools.lru_cache(maxsize=2)
def _models(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, np.ndarray, np.ndarray, float]]:
    """Per language: its name, codes of the bytes it uses, its automaton, and the bits that name a place in its sample.

    Working on UTF-8 bytes, an automaton needs few codes in any script. Each
    language has its own, so none takes room from another.
    """
    models = []
    for lang, text in samples:
        data = np.frombuffer(text.encode(), np.uint8)
        used = np.unique(data)
        code_of = np.zeros(256, np.int32)  # 0: a byte that the sample does not hold
        code_of[used] = np.arange(1, len(used) + 1)
        table = suffix_automaton(code_of[data].tolist(), len(used) + 1)
        models.append((lang, code_of, table, float(np.log2(len(data) + 2))))
    return models


def _phrases(codes: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each row of ``codes`` needs; ``first`` has where rows start, one entry more than rows."""
    lengths = np.diff(first)
    lanes = -(-lengths // LANE)
    row = np.repeat(np.arange(len(lengths)), lanes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    starts = first[:-1][row] + step * LANE
    size = np.minimum(LANE, first[1:][row] - starts)
    order = np.argsort(-size, kind="stable")
    row, starts, size = row[order], starts[order], size[order]
    width, moves = table.shape[1], table.ravel()
    restart = np.where(table[_ROOT] == _DEAD, _ROOT, table[_ROOT])
    state = np.full(len(row), _ROOT, np.int64)
    count = np.ones(len(row), np.int64)
    active = np.searchsorted(-size, -np.arange(LANE), side="left")  # lanes longer than t come first
    for t in range(int(size[0]) if len(size) else 0):
        n = active[t]
        c = codes[starts[:n] + t]
        after = moves[state[:n] * width + c]
        dead = after == _DEAD
        count[:n] += dead
        state[:n] = np.where(dead, restart[c], after)
    return np.bincount(row, count, len(lengths))


def sample_texts(df: DataFrame, lang: str, text: str, documents: int, chars: int) -> list[tuple[str, str]]:
    """Sample text of every language: ``documents`` distinct whole texts, chosen by their hashes.

    Texts longer than ``chars`` are taken only where a language has too few others, the shortest first.
    """
    rows = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.greatest(F.length(text), F.lit(chars)).alias("size"), F.xxhash64(text).alias("print"), F.col(text).alias("text")
    )
    smallest = Window.partitionBy("lang").orderBy("size", "print")
    chosen = rows.select("lang", "size", "print").distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= documents)
    # ``chosen`` has at most ``documents`` rows per language.
    taken = rows.join(F.broadcast(chosen), ["lang", "size", "print"]).groupBy("lang", "print").agg(F.min(words.word_text(F.col("text"))).alias("text"))
    texts: dict[str, list[str]] = {}
    for r in taken.orderBy("lang", "print").collect():
        texts.setdefault(r.lang, []).append(r.text)
    return [(name, " ".join(parts)) for name, parts in texts.items()]


def identify(df: DataFrame, samples: list[tuple[str, str]], text: str = "text", out: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Replace ``text`` by the predicted language and how clearly it won (0: not at all, towards 1: no other comes close).

    Whole texts are parsed, letters, marks and digits only. A null text, one
    without letters, or an empty list of samples gives ``und`` and score 0;
    equal estimates go to the first language by name. Columns of ``df`` with
    the added names are replaced.
    """
    ship_package(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(tuple(sorted(samples)))
    others = [c for c in df.columns if c not in (text, out, score)]
    has_letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = df.select(
        F.struct(*[F.col(c) for c in others]).alias("row"),
        F.when(has_letters, words.word_text(F.col(text))).alias("text"),
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _models(model.value)
        names = [name for name, *_ in models]
        for batch in batches:
            for part in words.slices(batch, "text"):
                data, first = words.text_bytes(part.column("text"))
                known = part.column("text").is_valid().to_numpy(zero_copy_only=False)
                langs, margin = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if names:
                    rates = np.stack([_phrases(code_of[data], first, table) * bits for _, code_of, table, bits in models], axis=1)
                    langs = [names[b] if k else UNKNOWN for b, k in zip(rates.argmin(axis=1), known)]
                    # With one language there is no rival, and it wins outright.
                    ranked = np.sort(np.column_stack([rates, np.full(len(rates), np.inf)]), axis=1)
                    margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(langs, pa.string()), pa.array(np.where(known, margin, 0.0))], names=["row", out, score]
                )

    schema = rows.select("row", F.lit("").cast("string").alias(out), F.lit(0.0).alias(score)).schema
    return rows.select("row", "text").mapInArrow(predict, schema).select(*[F.col("row")[c].alias(c) for c in others], out, score)


def in_fold(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from: crc32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    fold = in_fold(F.col("doc_id"), 4, 2)
    samples = sample_texts(documents.where(~fold), "lang", "text", SAMPLE_DOCUMENTS, SAMPLE_CHARS)
    return identify(documents.select("doc_id", fold.alias("held_out"), "text"), samples)
