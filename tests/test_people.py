"""Product recommendations on small made-up purchases."""

import math
from collections import Counter, defaultdict
from itertools import product

from eventide.plans import people


def test_recommendations_rank_where_scores_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(people, "LISTED_TOGETHER", 2)
    monkeypatch.setattr(people, "ENTRIES_PER_TASK", 5)
    bought = {(p, (p * k) % 11) for p in range(1, 13) for k in range(1, 4)}
    rows = [*bought, (1, 1), (None, 3), (2, None)]
    names = {i: f"product {i}" for i in range(1, 11)}  # product 0 is not listed
    got = people.recommendations(
        spark.createDataFrame(rows, "person_id long, product_id long"),
        spark.createDataFrame([*names.items()], "product_id long, product_name string"), top=3,
    )
    assert "hashpartitioning(person_id" in (plan := got._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(person_id" in line and "product_id" in line]

    baskets = defaultdict(set)
    for person, item in bought:
        baskets[person].add(item)
    buyers = Counter(item for _, item in bought)
    both = Counter(pair for basket in baskets.values() for pair in product(basket, basket))
    want = []
    for person, basket in baskets.items():
        scores = {i: round(sum(both[i, j] / math.sqrt(buyers[i] * buyers[j]) for j in basket), 6)
                  for i in names if i not in basket and any(both[i, j] for j in basket)}
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]
        want += [(person, rank, item, names[item], score) for rank, (item, score) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
