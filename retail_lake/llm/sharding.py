"""Splitting a collection into shards of nearly equal size.

Equal texts have equal keys and stay in one shard.  A sample of keys, drawn in
proportion to text size, gives splitters that cut the key space into ranges of
about equal size.  Ranges that turn out overfull are cut again, down to a single
key, and whole ranges are then dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 32  # keys drawn for each range
PARTS = 32  # parts of a range that are numbered apart, so that no task holds a hot key alone
_TOP = (1 << 63) - 1


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key: first among every 32nd, then between two of these."""
    step = 32
    blocks = [splitters[i : i + step] for i in range(0, len(splitters), step)] or [[]]
    heads = F.array(*[F.lit(b[0]).cast("long") for b in blocks[1:]]).cast("array<bigint>")
    rows = F.array(*[F.array(*[F.lit(x).cast("long") for x in b]).cast("array<bigint>") for b in blocks])
    at = F.size(F.filter(heads, lambda x: x <= key))
    return at * step + F.size(F.filter(rows[at], lambda x: x <= key))


def _sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys at equal steps of a sample in which a row's chance is proportional to its size."""
    draws = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("id", "key", F.lit(ranges)), F.lit(1 << 30)) / float(1 << 30)
    share = F.col("size") * F.lit(draws / max(1, total))
    # A row larger than a step counts several times.
    drawn = rows.where(chance < share).select("key", F.greatest(F.lit(1), F.floor(share)).alias("times"))
    keys = [r["key"] for r in drawn.orderBy("key").collect() for _ in range(min(r["times"], 2 * SAMPLES_PER_RANGE))]
    picked = keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    # A key that fills a whole step gets a range of its own.
    hot = {a for a, b in zip(picked, picked[1:]) if a == b}
    return sorted({*picked, *(k + 1 for k in hot if k < _TOP)})


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one; NULL and empty texts have size 1.
    Equal texts share a shard, and the shards' total sizes are as near to equal as
    that allows.  ``slot`` numbers the rows of a shard from 0 without gaps.  Columns
    of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({
        "size": (F.octet_length(text) + 1).cast("long"),
        "__key": F.xxhash64(text),
    })
    keyed = rows.select(F.col(id_col).alias("id"), F.col("size"), F.col("__key").alias("key"))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    splitters = _sampled_splitters(keyed, total, ranges)

    part = lambda ident, key: F.pmod(F.xxhash64(ident, key, F.lit("part")), F.lit(PARTS)).cast("int")
    while True:
        tally = (
            keyed.groupBy(_range_of(F.col("key"), splitters).alias("range"), part("id", "key").alias("part"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
            .collect()
        )
        sizes: dict[int, int] = {}
        low: dict[int, int] = {}
        high: dict[int, int] = {}
        for t in tally:
            r = t["range"]
            sizes[r] = sizes.get(r, 0) + t["size"]
            low[r], high[r] = min(low.get(r, _TOP), t["a"]), max(high.get(r, -_TOP - 1), t["b"])
        overfull = [r for r, s in sizes.items() if s > 4 * total / ranges and low[r] < high[r]]
        if not overfull:
            break
        # Halving the span of keys in use always ends, at a single key at the latest.
        splitters = sorted({*splitters, *((low[r] + high[r]) // 2 + 1 for r in overfull)})

    heap = [(0, s) for s in range(shards)]
    shard_of = {}
    for r in sorted(sizes, key=lambda r: (-sizes[r], r)):
        filled, s = heapq.heappop(heap)
        shard_of[r] = s
        heapq.heappush(heap, (filled + sizes[r], s))
    offsets, next_slot = [], [0] * shards
    for t in sorted(tally, key=lambda t: (t["range"], t["part"])):
        s = shard_of[t["range"]]
        offsets.append((t["range"], t["part"], s, next_slot[s]))
        next_slot[s] += t["n"]
    # At most a few hundred ranges times PARTS rows, whatever the input's size.
    places = docs.sparkSession.createDataFrame(offsets, "__range int, __part int, shard int, __first long")

    order = Window.partitionBy("__range", "__part").orderBy("__key", id_col)
    return (
        rows.drop("shard", "slot")
        .withColumns({"__range": _range_of(F.col("__key"), splitters), "__part": part(id_col, "__key")})
        .withColumn("__row", F.row_number().over(order))
        .join(F.broadcast(places), ["__range", "__part"])
        .withColumn("slot", F.col("__first") + F.col("__row") - 1)
        .drop("__range", "__part", "__key", "__row", "__first")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
