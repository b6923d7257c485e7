"""Per-key sequence patterns: fraud rules and shape-pair matching.

Both read records per key in order and look at neighbours: the directly
preceding transaction of an account, or the next item of a shape after an
item. They are written as ordered scans (``eventide.operators.ordered``) so a
hot account or colour is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered

# Thresholds of the small-then-large fraud rule, in account currency.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
# A small amount's flag expires after this long on the arrival clock.
FLAG_TIMEOUT_MS = 60_000


def is_small(amount: Column, limit: float = SMALL_AMOUNT) -> Column:
    """Strictly below ``limit``; null and NaN are never small."""
    return F.coalesce((amount < limit) & ~F.isnan(amount), F.lit(False))


def is_large(amount: Column, limit: float = LARGE_AMOUNT) -> Column:
    """Strictly above ``limit``; null and NaN are never large (Spark sorts NaN above all numbers)."""
    return F.coalesce((amount > limit) & ~F.isnan(amount), F.lit(False))


def small_then_large(
    txns: DataFrame,
    key: str = "account_id",
    order: tuple[str, ...] = ("arrival_ts", "txn_id"),
    clock: str = "arrival_ts",
    amount: str = "amount",
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout_ms: int | None = None,
) -> DataFrame:
    """Transactions that are large while the key's directly preceding one was small.

    Any record in between resets the flag. With ``timeout_ms`` the flag also
    expires once ``timeout_ms`` have passed on ``clock`` (a gap of exactly the
    timeout has expired). Returns the input rows that raise an alert.
    """
    bucket = ordered.load_time_bucket(txns, key, clock)
    with_prev = ordered.previous_values(txns, [key], list(order), bucket, [amount, clock])
    hit = is_large(F.col(amount), large) & is_small(F.col(f"prev_{amount}"), small)
    if timeout_ms is not None:
        gap = F.unix_micros(F.col(clock)) - F.unix_micros(F.col(f"prev_{clock}"))
        hit = hit & (gap < F.lit(int(timeout_ms) * 1000))
    return with_prev.where(hit).drop(f"prev_{amount}", f"prev_{clock}")


def explode_rules(rules: DataFrame) -> DataFrame:
    """One row per (rule, shape) with the roles the shape plays in the rule."""
    first = rules.select(
        "rule_id", "effective_seq", F.col("first_shape").alias("shape"),
        F.lit(True).alias("is_first"), (F.col("first_shape") == F.col("second_shape")).alias("is_second"),
    )
    second = rules.where(F.col("first_shape") != F.col("second_shape")).select(
        "rule_id", "effective_seq", F.col("second_shape").alias("shape"),
        F.lit(False).alias("is_first"), F.lit(True).alias("is_second"),
    )
    return first.unionByName(second)


def rule_pairs(
    items: DataFrame,
    rules: DataFrame,
    key: str = "color",
    seq: str = "seq",
    shape: str = "shape",
    respect_effective_seq: bool = True,
    bucket_width: int = 100_000,
) -> DataFrame:
    """Pairs of items matched by shape rules, per key.

    For each key and rule ``(a, b)`` a buffer starts empty. An item of shape
    ``b`` pairs with every buffered item and empties the buffer; then, if its
    shape is ``a``, it is buffered. So each ``a`` item pairs with the first
    ``b`` item after it, and with ``a = b`` successive items chain. With
    ``respect_effective_seq`` a rule sees only items with ``seq`` above its
    ``effective_seq``.

    Rules reach every key through a join, which Spark broadcasts when they are few. Output:
    rule_id, key, first_seq, second_seq, first_shape, second_shape.
    """
    by_shape = explode_rules(rules)
    tagged = items.select(F.col(key), F.col(seq), F.col(shape)).join(by_shape, shape, "inner")
    if respect_effective_seq:
        tagged = tagged.where(F.col(seq) > F.col("effective_seq"))
    scanned = ordered.next_value(
        tagged,
        [key, "rule_id"],
        [seq],
        ordered.value_bucket(seq, bucket_width),
        F.when(F.col("is_second"), F.col(seq)),
        "second_seq",
    )
    firsts = scanned.where(F.col("is_first") & F.col("second_seq").isNotNull())
    shapes = rules.select("rule_id", "first_shape", "second_shape")
    return firsts.join(shapes, "rule_id").select(
        "rule_id", F.col(key), F.col(seq).alias("first_seq"), "second_seq", "first_shape", "second_shape"
    )


def match_line(first_shape: Column, second_shape: Column, key: Column, first_seq: Column, second_seq: Column) -> Column:
    """``MATCH: Item(shape=S, color=C, seq=N) - Item(shape=S, color=C, seq=N)``."""
    return F.format_string(
        "MATCH: Item(shape=%s, color=%s, seq=%d) - Item(shape=%s, color=%s, seq=%d)",
        first_shape, key, first_seq, second_shape, key, second_seq,
    )
