"""Shape-rule pairing against a sequential model of per-key buffers."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.plans import shapes as H

ITEMS = "seq long, color string, shape string"
RULES = "rule_id long, first_shape string, second_shape string, effective_seq long"


def model(items, rules, dynamic=True):
    """Buffers per (colour, rule): a 'b' item pairs with every buffered item, then 'a' items are buffered."""
    out = []
    for rule_id, a, b, eff in rules:
        buffers = {}
        for seq, color, shape in sorted(items):
            if dynamic and seq <= eff:
                continue
            buf = buffers.setdefault(color, [])
            if shape == b:
                out.extend((rule_id, color, first, seq) for first in buf)
                buf.clear()
            if shape == a:
                buf.append(seq)
    return sorted(out)


def test_sample_rule_rectangle_then_triangle(spark):
    items = [(1, "green", "rectangle"), (2, "blue", "circle"), (3, "red", "triangle"), (4, "blue", "square"),
             (5, "green", "circle"), (6, "red", "circle"), (7, "green", "rectangle"), (8, "green", "circle"),
             (9, "green", "triangle"), (10, "green", "triangle")]
    df = spark.createDataFrame(items, ITEMS)
    static = spark.createDataFrame([(0, "rectangle", "triangle", 0)], RULES)
    late = spark.createDataFrame([(0, "rectangle", "triangle", 4)], RULES)
    assert sorted((r.first_seq, r.second_seq) for r in H.dynamic_pairs(df, static).collect()) == [(1, 9), (7, 9)]
    assert sorted((r.first_seq, r.second_seq) for r in H.dynamic_pairs(df, late).collect()) == [(7, 9)]
    lines = [r.line for r in H.pairs_with_lines(df, late).orderBy("first_seq").collect()]
    assert lines[0] == "MATCH: Item(shape=rectangle, color=green, seq=1) - Item(shape=triangle, color=green, seq=9)"


def test_same_shape_rule_chains(spark):
    df = spark.createDataFrame([(1, "c", "circle"), (2, "c", "circle"), (3, "c", "circle")], ITEMS)
    rules = spark.createDataFrame([(1, "circle", "circle", 0)], RULES)
    assert sorted((r.first_seq, r.second_seq) for r in H.dynamic_pairs(df, rules).collect()) == [(1, 2), (2, 3)]


shape = st.sampled_from(["circle", "square", "triangle", "rectangle"])
color = st.sampled_from(["green", "green", "green", "red", "blue"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(color, shape), min_size=1, max_size=80), st.integers(0, 40))
def test_matches_sequential_model(spark, drawn, eff):
    items = [(i + 1, c, s) for i, (c, s) in enumerate(drawn)]
    rules = [(1, "circle", "square", 0), (2, "square", "square", eff), (3, "triangle", "circle", eff // 2),
             (4, "triangle", "circle", 0)]
    df, rdf = spark.createDataFrame(items, ITEMS), spark.createDataFrame(rules, RULES)
    got = sorted(tuple(r) for r in H.dynamic_pairs(df, rdf).collect())
    assert got == model(items, rules)
    counts = {(r.rule_id, r.color): r.matches for r in H.match_counts(H.dynamic_pairs(df, rdf)).collect()}
    expect = {}
    for rule_id, c, _, _ in model(items, rules):
        expect[(rule_id, c)] = expect.get((rule_id, c), 0) + 1
    assert counts == expect


def test_many_buckets_hot_colour(spark):
    rng = random.Random(11)
    items = [(i, "green" if rng.random() < 0.6 else "red", rng.choice(["circle", "square"])) for i in range(1, 3001)]
    rules = [(1, "circle", "square", 0), (2, "square", "square", 100)]
    df, rdf = spark.createDataFrame(items, ITEMS), spark.createDataFrame(rules, RULES)
    from eventide.operators.patterns import rule_pairs

    got = sorted((r.rule_id, r.color, r.first_seq, r.second_seq) for r in rule_pairs(df, rdf, bucket_width=50).collect())
    assert got == model(items, rules)
