"""Jobs that pair shape items by rules, keyed by colour.

Items arrive in ``seq`` order. For a rule ``(a, b)`` each ``a`` item pairs
with the first ``b`` item after it of the same colour (see
``eventide.operators.patterns.rule_pairs``). The rules table is small and
reaches every colour through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import match_line, rule_pairs
from eventide.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "shape_items"), read_table(spark, folder, "pair_rules")


def pairs_with_lines(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Matches under every rule from the first item, each with its ``MATCH:`` line."""
    p = rule_pairs(items, rules, respect_effective_seq=False)
    line = match_line(F.col("first_shape"), F.col("second_shape"), F.col("color"), F.col("first_seq"), F.col("second_seq"))
    return p.select("rule_id", "color", "first_seq", "second_seq", line.alias("line"))


def dynamic_pairs(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Matches where each rule sees only items after its ``effective_seq``."""
    return rule_pairs(items, rules, respect_effective_seq=True).select("rule_id", "color", "first_seq", "second_seq")


def match_counts(pairs: DataFrame) -> DataFrame:
    """Matches per rule and colour."""
    return pairs.groupBy("rule_id", "color").agg(F.count(F.lit(1)).alias("matches"))


# Jobs: (spark, folder) -> DataFrame.

def shape_rule_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs_with_lines(*_inputs(spark, folder))


def shape_rule_pairs_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    return dynamic_pairs(*_inputs(spark, folder))


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return match_counts(dynamic_pairs(*_inputs(spark, folder)))


# DuckDB statements stating what the jobs return.

DYNAMIC_PAIRS_SQL = """
WITH r AS (
  SELECT rule_id, effective_seq, first_shape AS shape, true AS is_first, first_shape = second_shape AS is_second FROM pair_rules
  UNION ALL
  SELECT rule_id, effective_seq, second_shape, false, true FROM pair_rules WHERE first_shape <> second_shape),
t AS (SELECT i.color, i.seq, r.* FROM shape_items i JOIN r ON i.shape = r.shape WHERE i.seq > r.effective_seq),
n AS (SELECT *, min(CASE WHEN is_second THEN seq END) OVER (
        PARTITION BY color, rule_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt FROM t)
SELECT rule_id, color, seq AS first_seq, nxt AS second_seq FROM n WHERE is_first AND nxt IS NOT NULL
"""

PAIRS_WITH_LINES_SQL = """
WITH r AS (
  SELECT rule_id, first_shape AS shape, true AS is_first, first_shape = second_shape AS is_second FROM pair_rules
  UNION ALL
  SELECT rule_id, second_shape, false, true FROM pair_rules WHERE first_shape <> second_shape),
t AS (SELECT i.color, i.seq, r.* FROM shape_items i JOIN r ON i.shape = r.shape),
n AS (SELECT *, min(CASE WHEN is_second THEN seq END) OVER (
        PARTITION BY color, rule_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt FROM t),
p AS (SELECT n.rule_id, n.color, n.seq AS first_seq, n.nxt AS second_seq FROM n WHERE is_first AND nxt IS NOT NULL)
SELECT p.rule_id, p.color, p.first_seq, p.second_seq,
       printf('MATCH: Item(shape=%s, color=%s, seq=%d) - Item(shape=%s, color=%s, seq=%d)',
              q.first_shape, p.color, p.first_seq, q.second_shape, p.color, p.second_seq) AS line
FROM p JOIN pair_rules q USING (rule_id)
"""

MATCH_COUNTS_SQL = f"""
SELECT rule_id, color, count(*) AS matches FROM ({DYNAMIC_PAIRS_SQL}) GROUP BY ALL
"""
