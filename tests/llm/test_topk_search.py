import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.llm import topk_search


def brute_force(rows, every, k, scale=64):
    """(query, rank, vector, score) by scoring all pairs with Python integers."""
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(scale * x) for x in v]
    out = []
    for q in usable:
        if q % every:
            continue
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


ODD = (
    [(i, [((i * 37 + d * 11) % 19 - 9) / 9 for d in range(5)]) for i in range(60)]
    + [(i, [0.5, 0.5, -0.5, 0.25, 1.0]) for i in range(100, 140)]  # many equal vectors, so ties at the cutoff
    + [(200, None), (201, [0.1, None, 0.2, 0.3, 0.4]), (202, [float("nan")] * 5), (204, [float("inf")] * 5), (None, [1.0] * 5)]
    + [(300, [1.0, 2.0]), (301, [3.0, -4.0]), (308, []), (312, [1e6] * 5), (316, [-3e5, 2.0, 1e6, 0.0, 0.1])]
)


@pytest.mark.parametrize("vector_block,query_block,k", [(4096, 2048, 7), (16, 8, 7), (16, 8, 200)])
def test_matches_brute_force_on_odd_rows(spark, vector_block, query_block, k):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in ODD], "vec_id long, embedding array<double>, score int, v string")
    got = topk_search.top_k(df, F.col("vec_id") % 4 == 0, k, vector_block=vector_block, query_block=query_block)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(ODD, 4, k)


def test_matches_brute_force_on_embeddings(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).collect()]
    got = sorted(tuple(r) for r in topk_search.nearest_embeddings(spark, sf_small).collect())
    assert got == brute_force(rows, 20, 20)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.top_k(df, F.col("vec_id") % 20 == 0, 20).count() == 0
