import os
import random
import re

import pytest

from eventide.llm import jaccard_join
from eventide.operators import graph


def brute_force(rows):
    """(id, class, links) by comparing all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    links, root = [0] * len(rows), list(range(len(rows)))
    holders = {}
    for k, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(k)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, s in enumerate(sets):
        for j in {k for x in s for k in holders[x] if k > i}:
            if 5 * len(s & sets[j]) >= 4 * len(s | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(j)] = find(i)
    smallest = {}
    for k, (i, _) in enumerate(rows):
        smallest[find(k)] = min(i, smallest.get(find(k), i))
    return sorted((i, smallest[find(k)], links[k]) for k, (i, _) in enumerate(rows))


def test_matches_brute_force_on_documents(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    want = brute_force(rows)
    assert sorted(tuple(r) for r in jaccard_join.document_classes(spark, sf_small).collect()) == want
    assert sum(n > 0 for _, _, n in want) > 50


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_odd_rows_and_large_groups(spark, monkeypatch, block_rows):
    """One large group of near copies, whole and split into blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    pick = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(10, 110):
        text = list(base)
        for _ in range(i % 4):
            text[pick.randrange(120)] = f"edit{i}"
        rows.append((i, " ".join(text)))
    rows += [(1, None), (2, ""), (3, "!?"), (4, "two words"), (5, "Two, words!"), (6, "one"), (7, " ".join(base)), (7, " ".join(base))]
    rows += [(200, "long text " * 60_000), (201, "long text " * 60_000 + "end")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_links int")
    assert sorted(tuple(r) for r in jaccard_join.near_duplicates(df).collect()) == brute_force(rows)


def test_empty_table_and_null_keys(spark):
    df = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert jaccard_join.near_duplicates(df).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(30, 29), (7, 7), (50, 50)]
    got = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 5 for i in range(5, 31)}
