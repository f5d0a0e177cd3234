"""Search for benchmark items inside training documents.

Benchmark items are short and documents may be long, so the measure is containment:
the share of an item's word shingles that a document holds.  Items are partitioned
by size.  Each keeps as its MinHash sketch the smallest of its shingle hashes, so
many that a document holding enough of the item must hold one of them.  Documents
look up only their hashes below the largest one in a sketch, and exact shingle
containment verifies each pair found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.groups import fixed
from retail_lake.llm.text import SHINGLE_WORDS, shingles

CONTAINMENT = 0.8
BROADCAST_ROWS = 1_000_000  # sketch rows of 16 bytes that every executor may hold


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Sketch hashes of each size partition: (size_class, hash, item_key, n).

    Of n shingles, a document with the share wanted lacks at most (1 - share) * n, so
    one more than that, the smallest by hash, always leaves a common one.
    """
    n = F.size("grams")
    kept = F.floor((1 - containment) * n + F.lit(1e-9)).cast("int") + 1
    return items.select(
        F.floor(F.log2(n)).cast("int").alias("size_class"),
        F.explode(F.slice(F.array_sort("grams"), F.lit(1), kept)).alias("hash"),
        "item_key",
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
    size: int = SHINGLE_WORDS,
) -> DataFrame:
    """The items that each document contains: (id, version, items, share).

    ``items`` lists the ids of all items with at least ``containment`` of their
    distinct shingles in the document, and ``share`` is the largest such share.
    ``version`` is the hash of the text.  Documents without a find have no row.
    Items with fewer words than a shingle, NULL or empty ones prove nothing and are
    not searched; items with equal texts are all reported.
    """
    tests = fixed(
        items.select(
            F.col(item_col).alias("item_id"), F.array_distinct(shingles(F.col(item_text_col), size)).alias("grams")
        )
        .where(F.size("grams") > 0)
        .groupBy("grams")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select("item_ids", "grams", F.xxhash64("grams").alias("item_key")),
        "benchmark_items",
    )
    sketch = fixed(sketches(tests, containment), "benchmark_sketches")
    rows, bound = sketch.agg(F.count(F.lit(1)), F.max("hash")).first()
    looked_up = sketch.groupBy("hash").agg(F.collect_set("item_key").alias("item_keys"))
    if rows <= BROADCAST_ROWS:
        looked_up = F.broadcast(looked_up)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    low = F.filter(shingles(F.col("text"), size), lambda h: h <= F.lit(bound if bound is not None else -(1 << 63)))
    pairs = (
        texts.select(F.col("id").alias("of_id"), F.col("version").alias("of_version"), F.explode(low).alias("hash"))
        .join(looked_up, "hash")
        .select("of_id", "of_version", F.explode("item_keys").alias("item_key"))
        .groupBy("of_id", "of_version")
        .agg(F.collect_set("item_key").alias("item_keys"))
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    found = (
        texts.join(pairs.hint("shuffle_hash"), same)
        .select("id", "version", F.array_distinct(shingles(F.col("text"), size)).alias("held"), "item_keys")
        .select("id", "version", "held", F.explode("item_keys").alias("item_key"))
        .join(F.broadcast(tests) if rows <= BROADCAST_ROWS else tests, "item_key")
        .select(
            "id", "version", "item_ids",
            (F.size(F.array_intersect("grams", "held")) / F.size("grams")).alias("share"),
        )
        .where(F.col("share") >= containment)
    )
    return found.groupBy("id", "version").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items"),
        F.max("share").alias("share"),
    )


def with_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` with ``leaked_items`` (empty where clean) and ``leaked_share`` (0 where clean)."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    found = contained_items(docs, items, **options).select(
        F.col("id").alias("__id"), F.col("version").alias("__version"),
        F.col("items").alias("__items"), F.col("share").alias("__share"),
    )
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__version"))
    none = F.array().cast(found.schema["__items"].dataType)
    return (
        docs.join(found.hint("shuffle_hash"), same, "left")
        .withColumns({
            "leaked_items": F.coalesce("__items", none),
            "leaked_share": F.coalesce("__share", F.lit(0.0)),
        })
        .drop("__id", "__version", "__items", "__share")
    )


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_contamination(docs, items).select(
        "doc_id", (F.size("leaked_items") > 0).alias("contaminated"), "leaked_items", "leaked_share"
    )
