import hashlib
import os
from collections import defaultdict

from eventide.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(documents):
    """doc_id -> (lines, dropped lines, text left), by comparing every line of every document."""
    keys = {d: [x.strip(BLANKS).translate(UPPER) for x in (t or "").split("\n")] for d, t in documents}
    holders = defaultdict(set)
    for d, found in keys.items():
        for k in found:
            if len(k) >= 20:
                holders[k].add(d)
    out = {}
    for d, t in documents:
        lines = (t or "").split("\n")
        keep = [x for x, k in zip(lines, keys[d]) if len(holders[k]) < 3 or max(holders[k]) == d]
        out[d] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return out


LONG = "This line is long enough to count"
ODD = [
    (1, f"{LONG}\nown text\n{LONG}\n"),
    (2, f"\t {LONG.upper()} \r\nshort\nshort"),
    (3, f"{LONG}\n{LONG}"),
    (4, None),
    (5, ""),
    (6, "short\n\n\n"),
    (7, "short\nÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ"),
    (8, "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ"),
    (9, "éééééééééééééééééééé\n" + "x" * 300_000),
    (10, "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ "),
]


def test_matches_brute_force_on_odd_rows(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == brute_force(ODD)
    assert got[3][1] == 0 and got[1][1] == 2


def test_matches_brute_force_on_documents(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    want = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in brute_force(rows).items()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.kept_line_digests(spark, sf_small).collect()}
    assert got == want
    assert sum(k for _, k, _ in got.values()) > 0


def test_repeated_rows_are_one_document_and_other_columns_stay(spark):
    rows = [(1, LONG, "a", 7), (1, LONG, "b", 7), (2, LONG, None, 7), (None, LONG, "c", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int")
    got = line_dedup.drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.text, str(r.line), r.n_dropped) for r in got.collect()) == [
        ("1", LONG, "a", 0), ("1", LONG, "b", 0), ("2", LONG, "None", 0), ("None", LONG, "c", 0)
    ]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_in_the_plan(spark, sf_small):
    plan = line_dedup.kept_line_digests(spark, sf_small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
