import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import lm_scoring, words

TEXTS = [
    (1, "The cat sat on the mat."), (2, "the CAT sat on\tthe\n\nmat. the cat"), (3, "the dog sat"), (3, "the dog sat"),
    (4, None), (5, ""), (6, " \t\r\n"), (7, "ünïcode Ünïcode   漢字"), (None, "the cat"), (8, "word " * 30_000),
]


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def level(count):
    """The count as the filter keeps it."""
    return max([0, *(int(v) for v in lm_scoring.LEVELS if v <= count)])


def expected(train, text, order, exact):
    """Baseline and model score by plain counting; ``exact`` n-grams are not rounded to levels."""
    grams = Counter()
    for t in map(tokens, train):
        for size in range(1, order + 1):
            grams.update(tuple(t[i : i + size]) for i in range(len(t) - size + 1))
    words = {g: c for g, c in grams.items() if len(g) == 1}
    room = sum(words.values()) + 0.1 * (len(words) + 1)
    kept = lambda g: grams[g] if exact(g) else level(grams[g])
    base = score = 0.0
    t = tokens(text)
    for i, w in enumerate(t):
        base += math.log10((grams[(w,)] + 0.1) / room)
        p = (kept((w,)) + 0.1) / room
        for size in range(2, min(order, i + 1) + 1):
            gram = tuple(t[i - size + 1 : i + 1])
            p = (kept(gram) + lm_scoring.SMOOTHING * p) / (max(kept(gram[:-1]), kept(gram)) + lm_scoring.SMOOTHING)
        score += math.log10(p)
    return len(t), sum((w,) in words for w in t), base, score


@pytest.mark.parametrize("order,frequent_words,page_tokens", [(2, 1 << 20, 1 << 21), (3, 1 << 20, 1 << 21), (2, 2, 1000), (2, 0, 1 << 21)])
def test_matches_plain_counting(spark, monkeypatch, order, frequent_words, page_tokens):
    # Many bits per entry, so that no probe of these few n-grams hits by chance.
    monkeypatch.setattr(lm_scoring, "BITS_PER_ENTRY", 512)
    df = spark.createDataFrame([(*r, "x", 1) for r in TEXTS], "id long, text string, score string, row int")
    train = df.where("id != 3")
    got = lm_scoring.score_texts(df, train, "id", order=order, frequent_words=frequent_words, page_tokens=page_tokens).collect()
    assert len(got) == len(TEXTS)
    learned = [t for i, t in TEXTS if i not in (3, None)]
    wide = Counter(w for t in learned for w in tokens(t))
    digits = Counter(n.bit_length() for n in wide.values())
    floor = min([1 << 62, *(1 << d - 1 for d in digits if sum(v for e, v in digits.items() if e >= d) <= frequent_words)])
    exact = lambda g: len(g) == 1 and wide[g[0]] >= floor
    by_text = lambda r: (r[0] or 0, r[1])
    wanted = [(i, *expected(learned, t, order, exact)) for i, t in TEXTS]
    for r, w in zip(sorted(got, key=by_text), sorted(wanted, key=by_text)):
        assert (r.id, r.n_tokens, r.n_known, r.train_tokens) == (w[0], w[1], w[2], sum(wide.values()))
        assert r.base_score == pytest.approx(w[3], rel=1e-9) and r.score == pytest.approx(w[4], rel=1e-9)


def test_false_hits_are_rare():
    grams = np.random.default_rng(1).integers(0, 2**63, 400_000).astype(np.uint64)
    cells = np.zeros(200_000 * lm_scoring.BITS_PER_ENTRY // 64, np.uint64)
    place, mask = lm_scoring._probes(grams[:200_000], 1, len(cells))
    np.bitwise_or.at(cells, place.astype(np.int64), mask)
    segment = lm_scoring.Segment(0, {0: cells.tobytes()}, 1)
    read = segment.read(grams, np.zeros(len(grams), np.uint64))
    assert (read[:200_000] >= 1).all() and (read[200_000:] > 0).mean() < 0.02


def test_beats_word_frequencies_on_held_out_texts(spark, sf_small):
    got = lm_scoring.document_scores(spark, sf_small)
    assert got.count() == spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    held = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.9 * held[1]


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame(TEXTS, "doc_id long, text string")
    got = lm_scoring.score_texts(df, df.limit(0)).collect()
    assert len(got) == len(TEXTS) and all(r.score == r.base_score == r.n_known == r.train_tokens == 0 for r in got)
    assert lm_scoring.score_texts(df.limit(0), df).count() == 0


def test_adding_up_grams_takes_little_memory_beside_them():
    rng = np.random.default_rng(5)
    waiting = [words.mix(rng.integers(0, 1 << 18, 100_000).astype(np.uint64)) for _ in range(10)]
    tracemalloc.start()
    found = Counter()
    for batch in lm_scoring.combined_grams(waiting, 7):
        found["grams"] += len(batch["grams"].flatten())
        found["n"] += batch["n"].flatten().to_numpy().sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {"grams": len(np.unique(np.concatenate(waiting))), "n": 1_000_000}
    assert peak < sum(w.nbytes for w in waiting) / 2


def test_waiting_for_the_filter_takes_little_memory():
    rng = np.random.default_rng(6)
    texts = pa.array([" ".join(map(str, rng.integers(0, 50_000, 350))) for _ in range(8_000)])  # made-up words
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])

    def peak(slice_bytes):
        tracemalloc.start()
        held = [lm_scoring.different_grams(part.column("text"), 2) for part in words.slices(batch, "text", slice_bytes)]
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most, len(held)

    (small, many), (large, one) = peak(1 << 21), peak(1 << 30)
    assert many > 4 and one == 1 and small < large / 1.5
