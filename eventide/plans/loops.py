"""Jobs that feed results back into their own step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.relational import iterate_values
from eventide.sources.tables import read_table


def repeat_on_part_sizes(parts: DataFrame, step: str = "value - 1", stop: str = "value <= 0") -> DataFrame:
    """Repeat ``step`` on the size of each part until it passes ``stop``; parts without a size have no row."""
    sizes = parts.select("p_partkey", F.col("p_size").cast("long").alias("start_value"))
    left = iterate_values(sizes.select(F.col("start_value").alias("value")), step, stop)
    return sizes.join(left, "start_value").select("p_partkey", "start_value", "steps", "result")


def iterate_until_done(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_on_part_sizes(read_table(spark, folder, "part"))


# DuckDB statement stating what the job returns.

ITERATE_SQL = """
WITH RECURSIVE loop AS (
  SELECT p_partkey, CAST(p_size AS BIGINT) AS start_value, CAST(1 AS BIGINT) AS steps, CAST(p_size - 1 AS BIGINT) AS result
  FROM part WHERE p_size IS NOT NULL
  UNION ALL
  SELECT p_partkey, start_value, steps + 1, result - 1 FROM loop WHERE result > 0)
SELECT * FROM loop WHERE result <= 0
"""
