"""Relational building blocks: number ranges and feedback loops."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Longs from ``start`` to ``end``, both included, in column ``value``; generated in parallel."""
    return spark.range(start, end + 1, numPartitions=num_partitions).withColumnRenamed("id", "value")


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    keep_going: Callable[[DataFrame], Column],
    max_iterations: int | None = None,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Apply ``step`` at least once, then again to the rows where ``keep_going`` holds.

    Rows whose condition fails after a step leave the loop; the result is the
    union of all rows that left. Each round is checkpointed to the shared
    checkpoint folder, so plans stay small, whatever the step does, and a lost
    executor recomputes one round only. Every ``checkpoint_every`` rounds the
    rows that have left are gathered in one checkpoint. With
    ``max_iterations``, raises when rows are still looping after so many rounds.
    """
    from eventide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    looping = df
    done: DataFrame | None = None
    i = 0
    while max_iterations is None or i < max_iterations:
        i += 1
        stepped = step(looping).checkpoint(eager=True)
        goes_on = F.coalesce(keep_going(stepped), F.lit(False))
        left, looping = stepped.where(~goes_on), stepped.where(goes_on)
        done = left if done is None else done.unionByName(left)
        if i % checkpoint_every == 0:
            done = done.checkpoint(eager=True)
        if looping.isEmpty():
            return done
    raise RuntimeError(f"rows still looping after {max_iterations} rounds")


def iterate_values(values: DataFrame, step: str, stop: str, max_steps: int = 10_000) -> DataFrame:
    """Apply ``step`` to every distinct ``value`` again and again until ``stop`` holds, as one recursive query.

    Both are SQL expressions over ``value``; the step comes before the test, so
    every value takes at least one. A null result stops too. Equal values take
    the same way, so each is followed once. Returns ``start_value, steps,
    result``; fails when a value is still looping after ``max_steps``. For
    steps that SQL cannot express, see ``iterate_until``.
    """
    spark, view = values.sparkSession, f"values_{uuid.uuid4().hex}"
    values.where("value IS NOT NULL").select("value").distinct().createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH RECURSIVE loop(start_value, steps, value) MAX RECURSION LEVEL {int(max_steps)} AS (
            SELECT value, 1L, {step} FROM {view}
            UNION ALL
            SELECT start_value, steps + 1, {step} FROM loop WHERE NOT coalesce({stop}, true))
        SELECT start_value, steps, value AS result FROM loop WHERE coalesce({stop}, true)
    """)
