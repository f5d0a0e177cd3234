"""Packing of documents into training sequences of a fixed length.

Best fit under conflicts: a document goes to the fullest sequence that has room for
it and holds no document of its source or of its duplicate cluster.  Documents are
dealt at random into parts of bounded size, and each part is packed by itself, so
that work and memory of a task do not grow with the input.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.text import words

CAPACITY = 2048  # words of a sequence
PART_ROWS = 4000  # pieces packed together


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; large pieces are placed first.

    Bins are sorted by the room left.  Each carries the sources and the clusters it
    holds as bitmaps, and the search moves on to the next larger room until both allow
    the piece.  Bins with equal room and equal sources are interchangeable for the
    source test, so they are kept together and skipped together.
    """
    rooms: list[tuple[int, int]] = []  # (room, source bitmap), sorted
    bins: dict[tuple[int, int], list[int]] = {}
    held: list[int] = []  # cluster bitmap of each bin
    placed = [(0, 0)] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source = sizes[at], 1 << sources[at]
        cluster = 1 << clusters[at] if clusters[at] >= 0 else 0
        found = None
        for i in range(bisect_left(rooms, (size, 0)), len(rooms)):
            if rooms[i][1] & source:
                continue
            same = bins[rooms[i]]
            fits = next((k for k, b in enumerate(same) if not held[b] & cluster), None)
            if fits is not None:
                found = same.pop(fits)
                room, mask = rooms[i]
                if not same:
                    del bins[rooms.pop(i)]
                break
        if found is None:
            found, room, mask = len(held), capacity, 0
            held.append(0)
        placed[at] = (found, capacity - room)
        held[found] |= cluster
        if room > size:
            key = (room - size, mask | source)
            if key not in bins:
                insort(rooms, key)
                bins[key] = []
            bins[key].append(found)
    return placed


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Places every word of every document in a sequence.

    Documents longer than ``capacity`` words are cut into pieces.  Full pieces fill a
    sequence of their own; the rest are packed.  No sequence holds two pieces of one
    source or of one duplicate cluster.  Clusters are ``cluster_col`` or, without it,
    documents with the same words.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``first_word``,
    ``n_words``, ``sequence`` and ``position``, the piece's place in its sequence.
    NULL and wordless texts have nothing to place and no row.  A NULL source counts as
    a source.  Words are normalised words.
    """
    text_words = words(F.col(text_col))
    cluster = F.xxhash64(text_words) if cluster_col is None else F.xxhash64(cluster_col)
    sized = docs.select(
        F.col(id_col).alias("id"), F.size(text_words).alias("n"), F.xxhash64(source_col).alias("source"),
        cluster.alias("cluster"),
    ).where("n > 0")
    starts = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / capacity).cast("int"))
    pieces = sized.select("*", F.explode(starts).alias("piece")).select(
        "id", "piece", "source", "cluster",
        (F.col("piece") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("n") - F.col("piece") * capacity).alias("n_words"),
    )
    parts = max(1, -(-docs.count() // PART_ROWS))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", F.rand(11)), F.lit(parts)).cast("int"))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["n_words", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        repeated = part["cluster"].duplicated(keep=False)
        clusters = pd.factorize(part["cluster"].where(repeated))[0]
        sources = pd.factorize(part["source"])[0]
        placed = best_fit(part["n_words"].tolist(), sources.tolist(), clusters.tolist(), capacity)
        part["bin"] = [b for b, _ in placed]
        part["position"] = [p for _, p in placed]
        return part[["id", "piece", "first_word", "n_words", "part", "bin", "position"]]

    id_type = sized.schema["id"].dataType.simpleString()
    return (
        dealt.groupBy("part")
        .applyInPandas(
            packed, f"id {id_type}, piece int, first_word int, n_words int, part int, bin int, position int"
        )
        .select(
            F.col("id").alias(id_col), "piece", "first_word", "n_words",
            (F.col("part").cast("long") * (1 << 32) + F.col("bin")).alias("sequence"), "position",
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and position of every piece of every document."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
