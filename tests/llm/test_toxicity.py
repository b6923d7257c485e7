import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.llm import toxicity


def by_definition(scores):
    """Maximal segments: take the best-scoring segment (shortest, then first), then do the same on both sides."""
    best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    a = -a
    return by_definition(scores[:a]) + [(a, b, total)] + [(x + b, y + b, s) for x, y, s in by_definition(scores[b:])]


@given(st.lists(st.sampled_from([0, 0, 0, 1.0, 2.25, 3.5]), max_size=14))
def test_segments_match_their_definition(weights):
    scores = [w or -0.625 for w in weights]
    at = np.flatnonzero(np.array(weights, float))
    got = toxicity.maximal_segments(at, np.array(weights, float)[at], -0.625)
    want = by_definition(scores)
    assert [round(s, 6) for _, _, s in got] == [round(s, 6) for _, _, s in want]


def test_held_out_labels(spark, data_root):
    """The words of the larger table's labels separate its held-out documents."""
    folder = os.path.join(data_root, "sf0.1")
    got = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = got.where("held_out").join(labels, "doc_id")
    share = {r.toxic: r.share for r in held.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.85 and share[0] < 0.02


def test_odd_rows(spark):
    """Made-up texts in which one invented word marks the toxic ones."""
    pick = random.Random(5)
    plain = lambda n: [pick.choice(["tree", "house", "river", "cloud", "stone", "field"]) for _ in range(n)]
    rows = []
    for i in range(400):
        text = plain(30)
        if i % 4 == 0:
            text[pick.randrange(30)] = "grubblefex"
        rows.append((" ".join(text), int(i % 4 == 0)))
    rows += [(None, 1), ("unlabelled", None)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(1, None), (2, ""), (3, "a tree"), (4, "You GRUBBLEFEXES!"), (5, "house " * 90_000 + "grubblefex grubblefex grubblefex"), (5, "!?"), (None, "grubblefex")]
    df = spark.createDataFrame([(*t, 9) for t in tests], "doc_id long, text string, score int")
    got = toxicity.score_texts(df, model).collect()
    assert [r.predicted for r in got] == [0, 0, 0, 1, 1, 0, 1]
    assert got[4].passages[0].first_word == 90_000 and got[4].passages[0].end_word == 90_003
    assert all(0 <= r.score <= 1 for r in got)
    one_label = toxicity.learn(spark.createDataFrame(rows[:1], "text string, toxic int"))
    assert [r.score for r in toxicity.score_texts(df, one_label).collect()] == [0.0] * len(tests)
    assert toxicity.score_texts(df.limit(0), model).count() == 0
