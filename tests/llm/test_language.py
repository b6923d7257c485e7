import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.llm import language


def phrases(text, sample):
    """Greedy parse into longest pieces found in the sample, lane by lane."""
    count = 0
    for start in range(0, len(text), language.LANE):
        lane, at = text[start : start + language.LANE], 0
        while at < len(lane):
            size = 1
            while at + size < len(lane) and lane[at : at + size] in sample and lane[at : at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
    return count


@given(st.text("abc", min_size=1, max_size=60), st.lists(st.text("abc", max_size=700), min_size=1, max_size=4))
def test_phrases_are_longest_matches(sample, texts):
    sample = "abc" + sample
    table = language.suffix_automaton([ord(c) - 96 for c in sample], 4)
    codes = np.array([ord(c) - 96 for c in "".join(texts)], np.int32)
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    assert language._phrases(codes, first, table).tolist() == [phrases(t, sample) for t in texts]


def test_held_out_documents_are_recognised(spark, sf_small):
    got = language.document_languages(spark, sf_small)
    documents = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang", "n_chars")
    assert got.count() == documents.count()
    held = got.where("held_out").join(documents, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert got.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_six_scripts(spark):
    rng = random.Random(8)
    # Made-up words from the letters of six scripts, with sample texts of very different lengths.
    scripts = {"la": ("a", 24), "el": ("α", 24), "ru": ("а", 30), "ka": ("ა", 30), "ko": ("가", 400), "zh": ("一", 2000)}

    def text(first, letters, n):
        return " ".join("".join(chr(ord(first) + int(letters * rng.random() ** 2)) for _ in range(rng.randint(2, 7))) for _ in range(n))

    rows = [(f"{lang}{i}", lang, text(*letters, rng.choice([3, 40, 400]))) for lang, letters in scripts.items() for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id string, lang string, text string")
    learned = F.col("doc_id").rlike("[0-4]$")
    samples = language.sample_texts(df.where(learned), "lang", "text", 20, 1000)
    right = language.identify(df.where(~learned), samples).groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"))
    assert {r.lang for r in right.collect() if r.share >= 0.95} == set(scripts)


def test_odd_rows(spark):
    samples = [("en", "the cat sat on the mat and the dog ran to the house"), ("de", "der hund lief in das haus und die katze sitzt")]
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "漢字"), (5, "the dog and the cat"), (6, "die katze und der hund " * 9000), (6, "das haus"), (None, "the")]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred) for r in language.identify(df, samples).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "en"), (6, "de"), (6, "de"), (None, "en")]
    assert {r.lang_pred for r in language.identify(df, []).collect()} == {"und"}
    assert language.identify(df.limit(0), samples).count() == 0
