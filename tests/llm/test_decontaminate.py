import os
import random
import re
from collections import Counter

import numpy as np

from eventide.llm import decontaminate


def test_finds_every_whole_passage(spark, sf_small):
    """Documents that contain the words of an item in a row, found by searching for them as text."""
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", (t or "").lower())) + " "
    read = lambda name: spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).collect()
    items = [(r.item_id, plain(r.text)) for r in read("benchmark")]
    want = {(d.doc_id, i) for d in read("documents") for i, t in items if t in plain(d.text)}
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(spark, sf_small).collect()}
    assert want and got == want


def test_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word1 ", "changed ")
    other = " ".join(f"else{i}" for i in range(300))
    rows = [(1, f"{other} {item} {other}"), (2, edited.upper().replace(" ", ", ")), (3, None), (4, ""), (5, item[:100]), (6, other),
            (7, f"{other} " * 300 + item), (1, f"{other} {item} {other}"), (None, item)]
    df = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item), (5, "a b c d e f g"), (6, "Else7, else8!"), (7, "...")], "item_id long, text string")
    for part_chars in (4_000_000, 100):
        got = decontaminate.benchmark_passages(df, benchmark, part_chars=part_chars).collect()
        found = sorted((str(r.doc_id), r.item_id, r.first_word, r.n_words) for r in got)
        want = [(d, i, at, 40) for d, at in (("1", 300), ("1", 300), ("2", 0), ("7", 90_000), ("None", 0)) for i in (1, 4)]
        want += [(d, 6, 7, 2) for d in ("1", "1", "6", "7")]
        assert found == sorted(want)
    assert decontaminate.benchmark_passages(df, benchmark.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(df.limit(0), benchmark).count() == 0


def edited(pick, text, edits):
    """The words with some replaced, dropped or added."""
    out = list(text)
    for _ in range(edits):
        at = pick.randrange(len(out))
        out[at : at + pick.choice([1, 1, 0])] = pick.choice([[], [f"new{pick.randrange(99)}"]])
    return out


def test_edited_passages_match_brute_force(spark):
    """Every window of every item's length, compared shingle by shingle."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    items = [text(pick.randrange(30, 90)) for _ in range(60)]
    docs = [text(pick.randrange(0, 60)) + edited(pick, pick.choice(items), pick.randrange(0, 4)) + text(pick.randrange(0, 60)) for _ in range(300)]
    grams = lambda t: [tuple(t[i : i + 5]) for i in range(len(t) - 4)]
    want = {}
    for d, doc in enumerate(docs):
        whole = grams(doc)
        for i, item in enumerate(items):
            own = grams(item)
            # A window may reach over either end of the document.
            if set(own) & set(whole):
                for start in range(-len(own) + 1, len(whole)):
                    window = whole[max(start, 0) : start + len(own)]
                    both = (Counter(own) & Counter(window)).total()
                    want[d, i] = max(want.get((d, i), 0), both / (len(own) + len(window) - both))
    want = {pair: s for pair, s in want.items() if s >= 0.8}
    df = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = [{(r.doc_id, r.item_id): r.similarity for r in decontaminate.benchmark_passages(df, benchmark, part_chars=size).collect()}
             for size in (4_000_000, 5_000)]
    assert found[0] == found[1]
    assert len(want) > 80 and set(found[0]) <= set(want) and len(found[0]) >= 0.98 * len(want)
    # The best window of all may lie between two that line up with the item at a shared shingle.
    assert all(want[pair] - 0.05 < found[0][pair] < want[pair] + 1e-9 for pair in found[0])


def test_blocks_find_everything_within_the_radius():
    pick = random.Random(6)
    index = decontaminate._Items([(k, " ".join(f"x{pick.randrange(10**6)}" for _ in range(20))) for k in range(3000)])
    for _ in range(200):
        near = int(pick.choice(index.prints))
        for bit in pick.sample(range(64), decontaminate.RADIUS):
            near ^= 1 << bit
        want = np.flatnonzero(np.bitwise_count(index.prints ^ np.uint64(near)) <= decontaminate.RADIUS)
        assert len(want) and index.within_radius(near).tolist() == want.tolist()
