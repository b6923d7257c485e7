"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's score is the sum of two local scores, one per half of its
dimensions. Phase one takes the best entries of each local list and scores
them in full: the k-th best of these scores is a cutoff that the true top k
cannot fall below. Phase two sends every query its cutoff and collects all
vectors with a local score of at least half of it; any vector that reaches
the cutoff must be among them, since two smaller halves cannot add up to it.
Phase three scores the collected vectors exactly and keeps the best k.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a
group of its own, so no task holds more than one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize, ship_package
from eventide.sources.tables import read_table

VECTOR_BLOCK = 4096
QUERY_BLOCK = 2048
_ENTRY = "query_id long, vec_id long, score long"


def integer_vectors(df: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """One row ``(vec_id, values)`` per id with every component turned into floor(scale * x).

    Rows with a null id or vector, or with a null or non-finite component,
    are left out, and so are vectors too long for their scores to fit a long.
    Of rows that share an id, the smallest vector counts.
    """
    x = F.transform(F.col(vector), lambda v: F.lit(float(scale)) * v.cast("double"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(1 << 62))
    rows = df.select(F.col(key).cast("long").alias("vec_id"), x.alias("x"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & F.forall("x", finite))
    square = F.aggregate("x", F.lit(0.0), lambda total, v: total + F.floor(v).cast("double") * F.floor(v))
    rows = rows.where(square < float(1 << 62)).select("vec_id", F.transform("x", lambda v: F.floor(v)).alias("values"))
    return rows.groupBy("vec_id").agg(F.min("values").alias("values"))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("values").combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _half_scores(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products over the first and the second half of the dimensions, exact."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    middle = q.shape[1] // 2
    return q[:, :middle] @ v[:, :middle].T, q[:, middle:] @ v[:, middle:].T


def _entries(query_ids: np.ndarray, vec_ids: np.ndarray, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray,
             k: int) -> pa.Table:
    """The best ``k`` of the given entries per query, ties to the smaller vector id; a vector never finds itself."""
    other = query_ids[rows] != vec_ids[cols]
    rows, cols, scores = rows[other], cols[other], scores[other].astype(np.int64)
    order = np.lexsort((vec_ids[cols], -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = place < k
    return pa.table({"query_id": query_ids[rows[best]], "vec_id": vec_ids[cols[best]], "score": scores[best]})


def _in_blocks(vectors: DataFrame, queries: DataFrame, n_vector_blocks: int, n_query_blocks: int, visit) -> DataFrame:
    """Call ``visit(vectors, queries)`` on every pair of blocks whose vectors have equal dimensions."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "v", "q"]
    # New names for the same columns keep the two sides apart when one derives from the other.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    left = vectors.withColumns({"dims": F.size("values"), "v": block(n_vector_blocks), "q": every(n_query_blocks)})
    right = queries.withColumns({"dims": F.size("values"), "v": every(n_vector_blocks), "q": block(n_query_blocks)})
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    def meet(v: pa.Table, q: pa.Table) -> pa.Table:
        return visit(v, q) if v.num_rows and q.num_rows else empty

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, _ENTRY)


def top_k(df: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0,
          vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner products with each query vector.

    Components count as floor(scale * x). ``is_query`` is a condition on the
    id column, here named ``vec_id``, that picks the queries. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, a vector
    is never its own result, and a query with fewer than ``k`` candidates of
    its dimension gets them all. See ``integer_vectors`` for rows left out.
    """
    ship_package(df.sparkSession)
    vectors = materialize(integer_vectors(df, key, vector, scale))
    queries = vectors.where(is_query)
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks = max(1, math.ceil(n_vectors / vector_block)), max(1, math.ceil(n_queries / query_block))

    def local_lists(v: pa.Table, q: pa.Table) -> pa.Table:
        first, second = _half_scores(_matrix(q), _matrix(v))
        total = []
        # One more than k, as a query may meet itself.
        take = min(k + 1, v.num_rows)
        for local in (first, second):
            total.append(np.argpartition(local, v.num_rows - take, axis=1)[:, v.num_rows - take :])
        cols = np.sort(np.concatenate(total, axis=1), axis=1)
        fresh = np.ones(cols.shape, bool)
        fresh[:, 1:] = cols[:, 1:] != cols[:, :-1]
        rows, at = np.nonzero(fresh)
        cols = cols[rows, at]
        return _entries(q["vec_id"].to_numpy(), v["vec_id"].to_numpy(), rows, cols, first[rows, cols] + second[rows, cols], k)

    def above_cutoff(v: pa.Table, q: pa.Table) -> pa.Table:
        first, second = _half_scores(_matrix(q), _matrix(v))
        cutoff = q["cutoff"].to_numpy().astype(first.dtype)[:, None]
        half = cutoff / 2 if first.dtype != np.int64 else -(-cutoff // 2)
        rows, cols = np.nonzero((first >= half) | (second >= half) | np.isnan(q["known"].to_numpy())[:, None])
        scores = first[rows, cols] + second[rows, cols]
        enough = (scores >= cutoff[rows, 0]) | np.isnan(q["known"].to_numpy())[rows]
        return _entries(q["vec_id"].to_numpy(), v["vec_id"].to_numpy(), rows[enough], cols[enough], scores[enough], k)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda entries: entries.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    gathered = _in_blocks(vectors, queries, *blocks, local_lists)
    cutoffs = ranked(gathered).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    # A query with fewer than k entries so far has no cutoff: NaN in ``known`` lets every vector through.
    with_cutoff = queries.join(cutoffs, "vec_id", "left").withColumn(
        "known", F.when(F.col("cutoff").isNull(), F.lit(float("nan"))).otherwise(0.0)
    ).fillna(0, ["cutoff"])
    collected = _in_blocks(vectors, with_cutoff, *blocks, above_cutoff)
    return ranked(collected).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0, k=20)
