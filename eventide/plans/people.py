"""Relational jobs over people, products and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import record_pairs
from eventide.session import materialize
from eventide.sources.tables import read_table

# Price below which a purchase counts as cheap.
CHEAP_PRICE = 40.0
# Products in one list of those like another, at most.
LISTED_TOGETHER = 4096
# Entries of such lists that one task adds up, about.
ENTRIES_PER_TASK = 4_000_000


def register(tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def cheap_purchases(spark: SparkSession, people: DataFrame, purchases: DataFrame, products: DataFrame,
                    threshold: float = CHEAP_PRICE) -> DataFrame:
    """Last name, product name and price of each purchase priced below ``threshold``.

    The three inputs are registered as views and joined in SQL; the price
    filter is pushed below the join into the products scan.
    """
    register({"people": people, "purchases": purchases, "products": products})
    return spark.sql(
        f"""
        SELECT pe.last_name, pr.product_name, pr.price
        FROM purchases pu
        JOIN people pe ON pu.person_id = pe.person_id
        JOIN products pr ON pu.product_id = pr.product_id
        WHERE pr.price < {float(threshold)!r}
        """
    )


def purchase_pairs(purchases: DataFrame, people: DataFrame) -> DataFrame:
    """Each purchase with its buyer, both as whole records."""
    return record_pairs(purchases, people, "person_id", "person_id", "purchase", "person")


def revenue_by_country(people: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases and revenue per buyer country; purchases without a price are left out."""
    priced = products.where(F.col("price").isNotNull()).select("product_id", "price")
    joined = purchases.join(people.select("person_id", "country"), "person_id").join(priced, "product_id")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast("double")).alias("revenue")
    )


def count_by_country(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """People (non-null ids) per country, over ``people`` registered as a view."""
    people.createOrReplaceTempView(view)
    return spark.table(view).groupBy("country").agg(F.count("person_id").alias("people"))


def count_by_country_gender(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """People per country and gender, as a SQL query over a registered view."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT country, gender, count(person_id) AS people FROM {view} GROUP BY country, gender")


def project_fields(people: DataFrame) -> DataFrame:
    """``id`` and ``name`` of each person."""
    return people.select(F.col("person_id").alias("id"), F.col("last_name").alias("name"))


def sorted_within_partitions(people: DataFrame, by: str = "person_id") -> DataFrame:
    """People sorted ascending by ``by`` inside each partition; no shuffle."""
    return people.sortWithinPartitions(by)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "people"), read_table(spark, folder, "purchases"),
            read_table(spark, folder, "products"))


def bought_together(purchases: DataFrame) -> DataFrame:
    """For each pair of products, the people who bought both, and the buyers of each.

    A person counts once per product. Purchases without a person or product
    are skipped. The pairs of one person are at most those of the result.
    """
    bought = purchases.select("person_id", "product_id").dropna().distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    first = bought.withColumnRenamed("product_id", "product_a")
    second = bought.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "person_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("buyers_both")
    )
    of = lambda side: buyers.toDF(f"product_{side}", f"buyers_{side}")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b"
    )


def recommendations(purchases: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Per buyer, the ``top`` listed products not yet bought that are most like those bought.

    Two products are alike by the number of people who bought both, over the
    square root of the product of their numbers of buyers. A product's score is
    the sum of its likeness to everything the person bought, to six decimals;
    ties go to the smaller ``product_id``. Buying again changes nothing.

    Each bought product sends its buyers the products like it as packed lists,
    and the scores of a person are added up and ranked where the lists arrive.
    """
    bought = materialize(purchases.select("person_id", "product_id").dropna().distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    counted = bought.join(buyers, "product_id").select("person_id", "product_id", "buyers")
    listed = counted.join(products, "product_id", "left_semi")
    pairs = listed.join(counted.toDF("person_id", "other_id", "other_buyers"), "person_id")
    both = pairs.groupBy("product_id", "buyers", "other_id", "other_buyers").agg(F.count("*").alias("both"))
    likeness = F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))
    part = F.floor(F.col("product_id") / LISTED_TOGETHER)
    lists = both.groupBy("other_id", part.alias("part")).agg(F.collect_list(F.struct("product_id", likeness.alias("likeness"))).alias("alike"))
    lists = materialize(lists.select("other_id", F.col("alike.product_id").alias("ids"), F.col("alike.likeness").alias("likeness")))
    sizes = lists.groupBy("other_id").agg(F.sum(F.size("ids")).alias("products"))
    entries = buyers.join(sizes, F.col("product_id") == F.col("other_id")).agg(F.sum(F.col("buyers") * F.col("products"))).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, entries // ENTRIES_PER_TASK)
    sent = bought.withColumnRenamed("product_id", "other_id").join(lists, "other_id").repartition(tasks, "person_id")
    scores = sent.select("person_id", "other_id", F.inline(F.arrays_zip("ids", "likeness")).alias("product_id", "likeness"))
    # A product is like itself, too, which shows that the person has it.
    scores = scores.groupBy("person_id", "product_id").agg(
        F.round(F.sum("likeness"), 6).alias("score"), F.bool_or(F.col("product_id") == F.col("other_id")).alias("has")
    )
    rank = F.row_number().over(Window.partitionBy("person_id").orderBy(F.desc("score"), "product_id"))
    best = scores.where("NOT has").withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")
    # Ranked again with the names, since a product may be listed more than once.
    named = best.join(products.select("product_id", "product_name"), "product_id").withColumn("rank", rank).where(F.col("rank") <= top)
    return named.select("person_id", "rank", "product_id", "product_name", "score")


# Jobs: (spark, folder) -> DataFrame.

def cheap_purchases_join(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_purchases(spark, *_tables(spark, folder))


def purchase_person_pairs(spark: SparkSession, folder: str) -> DataFrame:
    people, purchases, _ = _tables(spark, folder)
    return purchase_pairs(purchases, people)


def revenue_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country(*_tables(spark, folder))


def people_count_by_country_gender(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_country_gender(spark, read_table(spark, folder, "people"))


def project_people_fields(spark: SparkSession, folder: str) -> DataFrame:
    return project_fields(read_table(spark, folder, "people"))


def sort_people_within_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_within_partitions(read_table(spark, folder, "people"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(read_table(spark, folder, "purchases"))


def purchase_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations(read_table(spark, folder, "purchases"), read_table(spark, folder, "products"))


# DuckDB statements stating what the jobs return.

CHEAP_PURCHASES_SQL = """
SELECT pe.last_name, pr.product_name, pr.price FROM purchases pu
JOIN people pe ON pu.person_id = pe.person_id JOIN products pr ON pu.product_id = pr.product_id
WHERE pr.price < 40
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT pe.country, count(*) AS purchases, sum(CAST(pr.price AS DOUBLE)) AS revenue FROM purchases pu
JOIN people pe ON pu.person_id = pe.person_id JOIN products pr ON pu.product_id = pr.product_id
WHERE pr.price IS NOT NULL GROUP BY pe.country
"""

COUNT_BY_COUNTRY_SQL = "SELECT country, count(person_id) AS people FROM people GROUP BY country"

COUNT_BY_COUNTRY_GENDER_SQL = (
    "SELECT country, gender, count(person_id) AS people FROM people GROUP BY country, gender"
)

PROJECT_FIELDS_SQL = "SELECT person_id AS id, last_name AS name FROM people"

SORT_WITHIN_PARTITIONS_SQL = "SELECT * FROM people"

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT person_id, product_id FROM purchases WHERE person_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers_both
      FROM b x JOIN b y ON x.person_id = y.person_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, buyers_both, i.buyers AS buyers_a, j.buyers AS buyers_b
FROM p JOIN n i ON i.product_id = product_a JOIN n j ON j.product_id = product_b
"""

RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT person_id, product_id FROM purchases WHERE person_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS n FROM b x JOIN b y USING (person_id) WHERE x.product_id <> y.product_id GROUP BY ALL),
l AS (SELECT p.product_id, p.other_id, p.n / sqrt(c.n * d.n) AS v FROM p JOIN c USING (product_id) JOIN c d ON d.product_id = p.other_id),
s AS (SELECT b.person_id, l.product_id, round(sum(l.v), 6) AS score FROM b JOIN l ON l.other_id = b.product_id GROUP BY ALL)
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY score DESC, product_id) AS rank, product_id, product_name, score
FROM s JOIN products USING (product_id) ANTI JOIN b USING (person_id, product_id) QUALIFY rank <= 10
"""
