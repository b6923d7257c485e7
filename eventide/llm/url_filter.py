"""Judging URLs by allow and block rules, and by gradient-boosted trees where no rule fits.

Rules label part of the URLs. Trees learn from those labels how blocked URLs
look (length, depth, digit ratio, entropy, parameter count, suffix) and
judge the rest. Everything runs in Spark's own expressions and ML library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize
from eventide.sources.tables import read_table

# (host/path prefix, verdict); a rule covers its host and all subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# Most rule-labelled URLs that the trees are fitted on.
FIT_ROWS = 20_000
FEATURES = ["length", "depth", "labels", "digit_ratio", "entropy", "parameters", "suffix_share"]


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty where there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """The part after ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(
        F.regexp_extract(_rest(url), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(f"/{rule_path}"), found))
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, nothing)


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url)
    # Shannon entropy of the characters, in bits.
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")),
        F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            -((length - F.length(F.replace(url, c, F.lit("")))) / F.length(c) / length)
            * F.log2((length - F.length(F.replace(url, c, F.lit("")))) / F.length(c) / length)
        ),
    )
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "length": length.cast("double"),
        "depth": count(path, "/"),
        "labels": count(host, r"\."),
        "digit_ratio": count(url, "[0-9]") / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "="),
    }


def judge_urls(df: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES, fit_rows: int = FIT_ROWS,
               seed: int = 7) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest fitting rule decides; elsewhere the trees do, fitted on at
    most ``fit_rows`` distinct URLs that rules label (those with the smallest
    hashes). If these carry one verdict only, there is nothing to tell apart
    and it holds for all; without any, the verdict is ``allow``. A null URL or
    one without ``://`` has an empty host and path and is judged like any
    other. Columns of ``df`` with the added names are replaced; repeated rows
    get the same verdict.
    """
    keep = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    address = F.coalesce(F.col(url), F.lit(""))
    rows = df.select(F.struct(*[F.col(c) for c in keep]).alias("row"), address.alias("address"))
    rows = rows.withColumns({"host": host(F.col("address")), "path": path(F.col("address"))})
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))

    lexical = _lexical(F.col("address"), F.col("host"), F.col("path"))
    labelled = (
        rows.where(F.col("found").isNotNull())
        .select("address", "host", "path", "suffix", (F.col("found.verdict") == "block").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("address"), "address")
        .limit(fit_rows)
        .withColumns(lexical)
    )
    labelled = materialize(labelled)
    classes = [r.label for r in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        judged = rows.withColumn("blocked", F.lit(bool(classes and classes[0])))
    else:
        # The blocked share of each suffix, leaning towards that of all; at most fit_rows rows.
        overall = labelled.agg(F.avg("label")).first()[0]
        shares = labelled.groupBy("suffix").agg(((F.sum("label") + 2 * overall) / (F.count("label") + 2)).alias("suffix_share"))
        with_share = lambda part: part.join(F.broadcast(shares), "suffix", "left").fillna(overall, ["suffix_share"])
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed, predictionCol="predicted")
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(with_share(labelled))
        judged = model.transform(with_share(rows.withColumns(lexical))).withColumn("blocked", F.col("predicted") == 1)
    return judged.select(
        *[F.col("row")[c].alias(c) for c in keep], "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
