"""Deduplication and ordering operators.

Every "keep one row" rule here has a total order, so the survivor does not
depend on partitioning or on the order rows arrive in.  The keep-first form,
``row_number() == 1`` over the key, lets Spark put a partial group limit before
the shuffle: each map task forwards at most one row per key, so a key holding a
large share of the rows does not flood a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import ascending

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key group (NULL keys form one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def completeness(required: Sequence[str]) -> Column:
    """0 for a row with every required column present, 1 otherwise (sorts first)."""
    if not required:
        return F.lit(0)
    present = None
    for c in required:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    return F.when(present, F.lit(0)).otherwise(F.lit(1))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    prefer_complete: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key as stored.

    The survivor is a row with every ``prefer_complete`` column non-NULL if the
    key has one, then the first by ``order_by`` (default: every non-key column
    in schema order) ascending, NULLs last.
    """
    if order_by is None:
        order_by = [c for c in df.columns if c not in set(keys)]
    order = [completeness(prefer_complete).asc()] + ascending(order_by)
    return keep_first(df, keys, order)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], last_by: str, tie_order: Sequence[str] | None = None
) -> DataFrame:
    """Keep the row with the highest ``last_by`` per key; ties go to ``tie_order``."""
    if tie_order is None:
        tie_order = [c for c in df.columns if c not in set(keys) and c != last_by]
    order = [F.col(last_by).desc_nulls_last()] + ascending(tie_order)
    return keep_first(df, keys, order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) become one."""
    return df.distinct()


def sort_by_key(df: DataFrame, keys: Sequence[str], then_by: Sequence[str] | None = None,
                seed: int = 17) -> DataFrame:
    """Global sort by key ascending with NULL keys last, ties by the other columns.

    Rows equal in every column are interchangeable, so a seeded random number
    breaks their ties: range partitioning can then split a large group of
    identical rows over several tasks instead of sorting it in one.
    """
    if then_by is None:
        then_by = [c for c in df.columns if c not in set(keys)]
    return df.orderBy(*ascending(list(keys) + list(then_by)), F.rand(seed))


def number_rows(sorted_df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1, 2, ... in its order.

    The sorted rows are first fixed with a reliable checkpoint (in the
    session's shared checkpoint folder), so partitions and the order inside
    them stay the same for every later job and after a lost executor.  Each
    row's position is then the number of rows in earlier partitions (one small
    count per partition) plus its index inside its own partition; no task sees
    more than its own partition and no row passes through Python.
    """
    spark = sorted_df.sparkSession
    cols = sorted_df.columns
    fixed = sorted_df.checkpoint(eager=True)
    tagged = fixed.select(
        F.spark_partition_id().alias("__p"), F.monotonically_increasing_id().alias("__m"), *cols
    )
    sizes = sorted((r[0], r[1]) for r in tagged.groupBy("__p").count().collect())
    offsets, seen = [], 0
    for part, n in sizes:
        offsets.append((part, seen))
        seen += n
    # One row per partition of the sorted data.
    off = F.broadcast(spark.createDataFrame(offsets, "__p int, __off long"))
    local = F.col("__m") - F.shiftleft(F.col("__p").cast("long"), 33)
    return tagged.join(off, "__p").select((F.col("__off") + local + 1).alias(pos_col), *cols)
