"""Number ranges and feedback loops."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.relational import iterate_until, iterate_values, sequence


def test_sequence_includes_both_ends(spark):
    assert [r.value for r in sequence(spark, 3, 6).orderBy("value").collect()] == [3, 4, 5, 6]


def test_iterate_until_runs_the_step_at_least_once(spark):
    out = iterate_until(
        sequence(spark, 0, 10),
        step=lambda df: df.withColumn("value", F.col("value") - 1),
        keep_going=lambda df: F.col("value") > 0,
        checkpoint_every=3,
    )
    assert sorted(r.value for r in out.collect()) == [-1] + [0] * 10


def test_iterate_until_gives_up(spark):
    with pytest.raises(RuntimeError):
        iterate_until(sequence(spark, 5, 5), step=lambda df: df, keep_going=lambda df: F.lit(True), max_iterations=3)


def test_both_loops_equal_a_python_loop(spark):
    starts = [0, 1, 7, 27, 27, -4, 250]

    def collatz(value):
        steps = 0
        while True:
            value, steps = (value // 2 if value % 2 == 0 else 3 * value + 1), steps + 1
            if value <= 1:
                return steps, value

    values = spark.createDataFrame([(v,) for v in starts] + [(None,)], "value long")
    step = "IF(value % 2 = 0, value div 2, 3 * value + 1)"
    got = iterate_values(values, step, "value <= 1").collect()
    assert {r.start_value: (r.steps, r.result) for r in got} == {v: collatz(v) for v in starts} and len(got) == len(set(starts))
    looped = iterate_until(
        values.dropna().selectExpr("value AS start", "0L AS steps", "value"),
        step=lambda df: df.selectExpr("start", "steps + 1 AS steps", f"{step} AS value"), keep_going=lambda df: F.col("value") > 1,
    )
    assert sorted(tuple(r) for r in looped.collect()) == sorted((v, *collatz(v)) for v in starts)
    with pytest.raises(Exception, match="(?i)recursion"):
        iterate_values(values, "value", "value < 0", max_steps=5).collect()
