import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf_small):
    encoded = corpus_pipeline.run(spark, sf_small)
    documents = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    kept = {r.doc_id for r in encoded.select("doc_id").collect()}
    assert encoded.columns == ["doc_id", "ids"] and len(kept) == encoded.count() < documents.count()
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert len(kept & good) > 0.8 * len(good) and len(kept & bad) < 0.1 * len(bad)


def test_stages_on_odd_rows(spark, tmp_path):
    """Nulls, empty and repeated rows, missing ids, and columns named like those that the stages use inside."""
    pick = random.Random(8)
    prose = lambda n: " ".join(pick.choice(["sun", "moon", "star", "sky", "rain", "wind", "sea"]) + str(pick.randrange(30)) for _ in range(n))
    item, line = prose(30), "this very line stands in many texts"
    texts = {i: prose(60) for i in range(1, 40)}
    texts |= {40: None, 41: "", 42: texts[1] + " end", 43: f"{prose(20)} {item}", 44: f"{line}\n{prose(50)}", 45: f"{line}\n{prose(50)}",
              46: f"{prose(50)}\n{line}", 47: "buy now !!! " * 900}
    rows = [*texts.items(), (5, texts[5]), (None, texts[6]), (None, item), (None, None)]
    docs = spark.createDataFrame(
        [(i, t, "x", 1, 2, "k", "r", 3) for i, t in rows],
        "doc_id long, text string, id string, print int, n_lines int, key string, row string, n_chars long",
    )
    spark.createDataFrame([(1, item), (2, "sun1")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(1, 40)] + [(47, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def after(stage, rows=docs):
        out = stage(spark, rows, str(tmp_path))
        assert out.columns == docs.columns
        found = out.collect()
        assert all((r.id, r.print, r.n_lines, r.key, r.row) == ("x", 1, 2, "k", "r") for r in found)
        return sorted(((r.doc_id or 0, r.text) for r in found), key=str)

    every = sorted(((i or 0, t) for i, t in rows), key=str)
    good = after(corpus_pipeline.choose_good)
    assert set(good) < set(every) and 47 not in {i for i, _ in good} and good.count((5, texts[5])) == 2
    whole = after(corpus_pipeline.drop_repeated_lines)
    assert [i for i, t in whole if line in t] == [46] and len(whole) == len(rows) and (40, "") in whole
    single = after(corpus_pipeline.drop_near_copies)
    assert single == sorted({(i or 0, t) for i, t in rows if i != 42}, key=str)
    clean = after(corpus_pipeline.drop_leaks)
    assert clean == [(i, t) for i, t in every if item not in (t or "")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
