"""Joins: whole-record pairs, interval joins and left-join change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Inner equi-join returning both whole records, as two struct columns.

    Null keys match nothing; repeated rows on either side give repeated pairs.
    """
    lt, rt = left.alias("_l"), right.alias("_r")
    joined = lt.join(rt, F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}"), "inner")
    return joined.select(
        F.struct(*[F.col(f"_l.{c}") for c in left.columns]).alias(left_name),
        F.struct(*[F.col(f"_r.{c}") for c in right.columns]).alias(right_name),
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Inner equi-join keeping pairs with
    ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms`` (both ends count).

    Column names of the two sides must not clash. The time bounds are plain
    predicates on the join, so in the streaming form Spark evicts state once
    both sides carry watermarks.
    """
    lo = F.col(left_ts) + F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS")
    hi = F.col(left_ts) + F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS")
    cond = (F.col(left_key) == F.col(right_key)) & (F.col(right_ts) >= lo) & (F.col(right_ts) <= hi)
    return left.join(right, cond, "inner")


def changelog_pairs(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    fact_ts: str,
    dim_ts: str,
    fact_cols: Sequence[str],
    dim_cols: Sequence[str],
) -> DataFrame:
    """The joined pairs of a left join's change log, each added at the later of its two arrivals."""
    joined = facts.alias("f").join(dims.alias("d"), F.col(f"f.{key}") == F.col(f"d.{key}"), "inner")
    return joined.select(
        F.lit(True).alias("is_add"),
        F.greatest(F.col(f"f.{fact_ts}"), F.col(f"d.{dim_ts}")).alias("change_ts"),
        *[F.col(f"f.{c}").alias(c) for c in fact_cols],
        *[F.col(f"d.{c}").alias(c) for c in dim_cols],
    )


def left_join_changelog(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    fact_ts: str,
    dim_ts: str,
    fact_cols: Sequence[str],
    dim_cols: Sequence[str],
) -> DataFrame:
    """A left join of two streams written as a change log.

    Both inputs arrive over time; a dimension row arriving at the same instant
    as a fact counts as earlier. For a fact row on key ``k``, let ``f`` be the
    first arrival among dimension rows of ``k``:

    * each dimension row adds the pair at the later of the two arrivals;
    * if no dimension row of ``k`` arrives at or before the fact, the fact is
      added padded with nulls at its own arrival and, when ``f`` exists,
      withdrawn at ``f``.

    Additions minus withdrawals equal the plain left join. Output:
    ``is_add, change_ts`` then the fact and dimension columns.
    """
    first = dims.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(dim_ts).alias("_first_ts"))
    f_sel = [F.col(c) for c in fact_cols]
    pairs = changelog_pairs(facts, dims, key, fact_ts, dim_ts, fact_cols, dim_cols)
    dim_types = dict(dims.dtypes)
    nulls = [F.lit(None).cast(dim_types[c]).alias(c) for c in dim_cols]
    with_first = facts.join(first, key, "left")
    padded = with_first.where(F.col("_first_ts").isNull() | (F.col("_first_ts") > F.col(fact_ts)))
    added = padded.select(F.lit(True).alias("is_add"), F.col(fact_ts).alias("change_ts"), *f_sel, *nulls)
    withdrawn = padded.where(F.col("_first_ts").isNotNull()).select(
        F.lit(False).alias("is_add"), F.col("_first_ts").alias("change_ts"), *f_sel, *nulls
    )
    return pairs.unionByName(added).unionByName(withdrawn)
