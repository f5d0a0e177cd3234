"""Exact nearest neighbours by inner product, with a vector-approximation file.

Each component is also kept as the number of its cell among a few.  A scan of the
cells gives, for a query and a vector, the highest inner product they can have.  Exact
vectors are then read from the best bound down, until the bound of the next one is
below the k-th result found.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 32
K = 5
VECTOR_BLOCK = 8192  # vectors compared in one task
QUERY_BLOCK = 1024  # queries compared in one task
READ = 64  # exact vectors read at a time


def block_top_k(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Rows (query index, vector index, score) of the ``k`` best in this block for each query.

    ``own`` holds each query's id, which is no candidate for it.  Ties go to smaller ids.
    Components are whole numbers, so sums below 2**53 are exact in floating point.
    """
    order = np.argsort(ids, kind="stable")
    vectors = vectors[order].astype(np.float64)
    low, high = vectors.min(), vectors.max()
    step = max(1.0, np.ceil((high - low + 1) / CELLS))
    cells = ((vectors - low) // step).astype(np.uint8)
    floor = cells * step + low
    queries = queries.astype(np.float64)
    bounds = queries @ floor.T + np.maximum(queries, 0).sum(axis=1)[:, None] * (step - 1)
    found: tuple[list, list, list] = ([], [], [])
    for q in range(len(queries)):
        bound = bounds[q]
        bound[ids[order] == own[q]] = -np.inf
        best_at = np.empty(0, dtype=np.int64)
        best = np.empty(0)
        left, read = bound, READ
        while True:
            # The next vectors by bound: a partial sort is enough.
            take = np.argpartition(-left, min(read, len(left) - 1))[:read] if read < len(left) else np.arange(len(left))
            take = take[left[take] > -np.inf]
            if not len(take):
                break
            best_at = np.concatenate([best_at, take])
            best = np.concatenate([best, vectors[take] @ queries[q]])
            keep = np.lexsort((best_at, -best))[:k]
            best_at, best = best_at[keep], best[keep]
            left[take] = -np.inf
            if len(best) == k and left.max() < best[-1]:
                break
            read *= 4
        found[0].append(np.full(len(best), q))
        found[1].append(order[best_at])
        found[2].append(best.astype(np.int64))
    return tuple(np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in found)


def top_k(vectors: DataFrame, is_query: Column, k: int = K, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks.

    ``vector_col`` holds arrays of whole numbers.  A query is no result of its own; rows
    that share its id count as the query.  Vectors that are NULL, empty, hold a NULL or
    differ in length from the query take no part.  Queries and vectors meet in blocks of
    bounded size.  Returns (query_id, rank, vec_id, score), ranks from 1, ties by id.
    """
    usable = F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda x: x.isNull())
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Only the k + 1 smallest ids of equal vectors can be results.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.dropDuplicates(["id", "vector"]).withColumn("nth", first).where(F.col("nth") <= k + 1)
    left = candidates.select("id", "vector", "length", block(blocks).alias("v"), every(query_blocks).alias("q"))
    right = rows.where("query").select("id", "vector", "length", block(query_blocks).alias("q"), every(blocks).alias("v"))

    def compared(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, own = found["id"].to_numpy(), asked["id"].to_numpy()
        q, v, score = block_top_k(np.stack(asked["vector"]), np.stack(found["vector"]), own, ids, k)
        return pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "score": score})

    keys: Sequence[str] = ["v", "q", "length"]
    best = (
        left.groupBy(*keys).cogroup(right.groupBy(*keys))
        .applyInPandas(compared, "query_id long, vec_id long, score long")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th, on components scaled to whole numbers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 256)))
    return top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
