"""Caller-supplied functions run through the custom hooks."""

import math

from eventide.operators.custom import Aggregate, window_aggregate
from eventide.plans import payments as P


def test_ordered_aggregate_gives_one_list_under_any_partitioning(spark):
    append = Aggregate(create=list, add=lambda a, r: [*a, r["i"]], merge=lambda a, b: a + b, result=lambda a: (a,))
    df = spark.range(3000).selectExpr("id AS i", "IF(id % 10 = 0, 1, 0) AS w", "pmod(hash(id), 977) AS mixed")
    for parts in (1, 7):
        got = window_aggregate(df.repartition(parts, "mixed"), "w", append, "all array<long>", order=["i"]).collect()
        assert {r.w: list(r.all) for r in got} == {0: [i for i in range(3000) if i % 10], 1: list(range(0, 3000, 10))}
