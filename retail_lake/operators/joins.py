"""Join helpers: unique parents and size-checked broadcasts.

Dimension tables (stores, articles) do not grow with sales, so joining them to
a fact table is cheapest as a broadcast hash join, which also sidesteps skew on
a hot key such as one article on a tenth of all lines.  A broadcast is only
requested after measuring the dimension against a row bound and a byte bound
(article names can run to thousands of characters); above either bound the
join falls back to a shuffle join, which adaptive execution can still split
on skew or convert at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.text import ascending, strip_spaces
from retail_lake.operators.dedup import keep_first

# Upper bounds on a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _fixed_size(dt: T.DataType) -> int:
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    return 16


def row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of one row: text by its UTF-8 length, other types by their size."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(_fixed_size(f.dataType)))
    total = F.lit(16)
    for p in parts:
        total = total + p
    return total.cast("long")


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``.

    One aggregating pass measures both, in parallel over the side's partitions.
    """
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def unique_parent(
    df: DataFrame, key: str | Column, key_name: str, order: Sequence[str]
) -> DataFrame:
    """One row per (derived) key: the first by ``order`` ascending, NULLs last.

    Used before joining to a parent table whose key may repeat, so a join can
    never fan a child row out.
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn(key_name, k)
    return keep_first(keyed, [key_name], ascending(order))


def stores_by_key(clean_stores: DataFrame) -> DataFrame:
    """Clean stores unique on the stripped key ``store_key``, first by raw t_id, nom, ubic."""
    return unique_parent(clean_stores, strip_spaces("t_id"), "store_key", ["t_id", "nom", "ubic"])


def articles_by_key(clean_articles: DataFrame) -> DataFrame:
    """Clean articles unique on the stripped key ``article_key``, first by every raw column."""
    return unique_parent(
        clean_articles,
        strip_spaces("art_id"),
        "article_key",
        ["art_id", "nom", "cat", "prec", "stock", "fcre", "fmod"],
    )


def sales_by_key(clean_sales: DataFrame, colocated: bool = False) -> DataFrame:
    """Clean sales unique on v_id, first by t_id, fecha, total.

    The rows are grouped by a hash of the key as well.  A join on v_id then gets a
    shuffle of its own, and only such a join is split by Spark when one key is hot.
    ``colocated`` leaves the hash out: tables bucketed on v_id join without a shuffle.
    """
    order = ascending(["t_id", "fecha", "total"])
    keys = ["v_id"] if colocated else [F.xxhash64("v_id"), "v_id"]
    return keep_first(clean_sales, keys, order)


def sale_keys(clean_sales: DataFrame, name: str) -> DataFrame:
    """Every v_id of the clean sales once, as ``name``; grouped as in :func:`sales_by_key`."""
    keys = clean_sales.select(F.col("v_id").alias(name)).where(F.col(name).isNotNull())
    return keys.groupBy(F.xxhash64(name).alias("h"), name).agg(F.count(F.lit(1)).alias("n")).select(name)


def split_receipts(sales_by_month: DataFrame) -> DataFrame:
    """Receipt keys with clean sales in several months: (v_id, sale_month).

    ``sale_month`` is the month of the key's unique sale.  With this short list, a
    report on one month needs no other month's sales to choose unique ones.
    """
    number = F.replace("month", F.lit("-"), F.lit("")).cast("int")
    several = (
        sales_by_month.where("v_id IS NOT NULL").groupBy("v_id")
        .agg(F.min(number).alias("low"), F.max(number).alias("high"))
        .where("low != high")
        .select("v_id")
    )
    chosen = sales_by_key(sales_by_month.join(several, "v_id", "left_semi"))
    return chosen.select("v_id", F.col("month").alias("sale_month"))
