import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import quality


def test_keeps_good_and_rejects_bad_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    chosen = quality.document_sample(spark, folder).select("doc_id", F.lit(1).alias("kept"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).join(chosen, "doc_id", "left")
    share = {r.quality: r.kept / r.n for r in labels.groupBy("quality").agg(F.count("kept").alias("kept"), F.count("*").alias("n")).collect()}
    assert share[1] > 0.99 and share[0] < 0.05


def test_odd_rows_and_reruns(spark):
    pick = random.Random(3)
    good = [" ".join(pick.choice(["sun", "moon", "star", "sky"]) for _ in range(50)) for _ in range(300)]
    bad = [" ".join(pick.choice(["buy", "now", "!!!"]) for _ in range(50)) for _ in range(60)]
    rows = [*enumerate(good + bad), (900, None), (901, ""), (None, good[0]), (902, "sun " * 100_000), (0, good[0])]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, log_weight double")
    target = spark.createDataFrame([(t,) for t in good], "text string")
    kept = sorted(str(r.doc_id) for r in quality.resample(df, target, 304).collect())
    assert kept == sorted(str(r.doc_id) for r in quality.resample(df.repartition(7), target, 304).collect())
    assert kept.count("0") == 2 and {"None", "900", "901"} <= set(kept)
    assert sum(300 <= int(k) < 360 for k in kept if k != "None") <= 3 and len(kept) > 295
    assert quality.resample(df.limit(0), target, 304).count() == 0
    assert quality.resample(df, target.limit(0), len(rows)).count() == len(rows)
    assert quality.resample(df, target, 0).count() == 0


def test_weights_match_plain_counts(spark):
    pick = random.Random(4)
    text = lambda vocabulary: " ".join(pick.choice(vocabulary) for _ in range(pick.randrange(1, 40)))
    good = [text(["Red", "green", "blue.", "a-b"]) for _ in range(30)]
    docs = good + [text(["green", "grey", "grey", "!!", "a-b"]) for _ in range(30)]

    def ngrams(t):
        tokens = re.findall(r"[a-z]+|[^a-z\s]+", t.lower())
        return tokens + list(zip(tokens, tokens[1:]))

    whole, chosen = (Counter(g for t in texts for g in ngrams(t)) for texts in (docs, good))
    scale = chosen.total() / whole.total()
    expected = {g: n * scale for g, n in whole.items()}
    shape = sum(e * e for e in expected.values()) / sum((chosen[g] - e) ** 2 - e for g, e in expected.items())
    assert shape > 0
    want = {i: sum(math.log((chosen[g] + shape) / (expected[g] + shape)) for g in ngrams(t)) for i, t in enumerate(docs)}
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = quality.resample(df, spark.createDataFrame([(t,) for t in good], "text string"), len(docs)).collect()
    assert {r.doc_id: r.log_weight for r in got} == pytest.approx(want)


def test_draws_in_proportion_to_the_weights(spark):
    """A small sample from two kinds of text holds them in the ratio of their weights, and other seeds draw other rows."""
    df = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "calm").otherwise("loud").alias("text"))
    good = spark.createDataFrame([("calm",)] * 300 + [("loud",)] * 100, "text string")
    draws = [quality.resample(df, good, 400, seed=seed).collect() for seed in (1, 2)]
    for rows in draws:
        assert len(rows) == 400
        assert 0.68 < sum(r.doc_id % 2 == 0 for r in rows) / 400 < 0.81
    assert len({r.doc_id for r in draws[0]} & {r.doc_id for r in draws[1]}) < 100


def test_kth_largest(spark):
    values = [float(i % 977) / 7 for i in range(5000)] + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranked = sorted(values, reverse=True)
    assert all(quality._kth_largest(df, "x", k, few=20) == ranked[k - 1] for k in (1, 2, 700, 5002))
