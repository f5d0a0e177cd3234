"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash banding: the number of bands and of rows in a band follow from the
similarity sought and the recall wanted.  Documents that agree in a band meet in
a shuffle on the band's hash, and every link is verified on the full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.groups import CROWD, fixed, linked_groups, shared_blocks
from retail_lake.llm.text import SHINGLE_WORDS, mixed, normal_word_hashes, run_hashes

SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
# Texts of a crowded block are compared in parts of about this many.
CROWD_PART = 500


def bands_for(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: as many rows as ``max_hashes`` allows at the recall wanted.

    Two documents of similarity s agree in a band of r rows with probability s**r,
    and in one of b bands at least with probability 1 - (1 - s**r)**b.
    """
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity**rows, 1 - 1e-12))))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct n-grams of a text; a shorter text is one n-gram of all its words."""
    codes = normal_word_hashes(text)
    return np.unique(run_hashes(codes, min(size, len(codes)))) if len(codes) else codes


def _band_hashes(size: int, bands: int, rows: int):
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(grams: np.ndarray) -> np.ndarray:
        low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for start in range(0, len(grams), 4096):
            part = grams[start : start + 4096]
            low = np.minimum(low, (part[None, :] * factors[:, None]).min(axis=1))
        band = np.arange(1, bands + 1, dtype=np.uint64)
        for column in low.reshape(bands, rows).T:
            band = mixed(band ^ column) * np.uint64(0x9E3779B97F4A7C15)
        return band

    @F.pandas_udf("array<bigint>")
    def band_hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for text in batch:
                grams = _shingle_set(text, size)
                found.append(signature(grams).view(np.int64) if len(grams) else np.empty(0, dtype=np.int64))
            yield pd.Series(found, dtype=object)

    return band_hashes


def _jaccard(size: int):
    @F.pandas_udf("double")
    def jaccard(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            sets = {text: _shingle_set(text, size) for text in {*left, *right}}
            scores = []
            for a, b in zip(left, right):
                a, b = sets[a], sets[b]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                scores.append(shared / max(1, len(a) + len(b) - shared))
            yield pd.Series(scores, dtype="float64")

    return jaccard


def _similar(texts: pd.Series, size: int, similarity: float) -> np.ndarray:
    """Which of the texts are similar to which, from counts of shared n-grams."""
    sets = [_shingle_set(text, size) for text in texts]
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen > 1
    column = np.cumsum(common) - 1
    keep = common[gram]
    owner, gram = owner[keep], column[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(gram, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[a:b], gram[a:b] - start] = 1
        shared += has @ has.T
    return shared >= similarity * (lengths[:, None] + lengths[None, :] - shared) - 1e-3


def _crowd_links(size: int, similarity: float):
    """Links between the groups of up to two parts of a block."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("item", ignore_index=True)
        root = pd.factorize(part["root"])[0]
        similar = _similar(part["text"], size, similarity)
        i, j = np.nonzero(np.triu(similar & (root[:, None] != root[None, :]), 1))
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        _, first = np.unique(low.astype(np.int64) * len(part) + high, return_index=True)
        a, b = part["item"].to_numpy()[i[first]], part["item"].to_numpy()[j[first]]
        return pd.DataFrame({"a": np.where(a < b, a, b), "b": np.where(a < b, b, a)}, dtype=object)

    return links


def _crowd_partners(size: int, similarity: float):
    """How many similar texts each text has in one part of a block, or in the other of two parts.

    A pair that shares several blocks counts in the one with the smallest hash.
    """

    def partners(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("item", ignore_index=True)
        counted = _similar(part["text"], size, similarity)
        np.fill_diagonal(counted, False)
        if part["p"][0] != part["q"][0]:
            own = part["own"].to_numpy()
            counted &= own[:, None] != own[None, :]
        for band in np.stack(part["bands"].to_numpy()).T:
            counted &= ~((band[:, None] == band[None, :]) & (band < part["block"][0])[:, None])
        return pd.DataFrame({"item": part["item"], "links": counted.sum(axis=1)})

    return partners


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    size: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document with its group of near duplicates.

    Equal texts are one item, so copies cost nothing beyond the first.  Two texts
    are linked when the Jaccard similarity of their sets of ``size`` consecutive
    normalised words reaches ``similarity``; links join groups transitively.  Texts
    with fewer words are compared as a whole.

    Returns ``id_col``, ``text_id`` (a digest that equal texts share), ``class_id``
    (the smallest id in the group; the document's own where nothing is similar),
    ``first`` (true for one id and text of each group, the smallest id first, NULL last; rows
    that repeat both share it) and ``n_links``: the other documents
    with the same text plus the other texts that share a band and are similar.  NULL
    and wordless texts are alone in their class and have no links.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "item", F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    )
    bands, per_band = bands_for(similarity, recall)
    keyed = rows.select("item", "id", _band_hashes(size, bands, per_band)("text").alias("bands"))
    # One row for each text; counting before the shuffle keeps copies of a text from meeting in a task.
    texts = fixed(
        keyed.groupBy("item", "bands").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("low_id"))
    )
    blocks = texts.select("item", F.explode("bands").alias("block"))
    blocks = fixed(shared_blocks(blocks))

    wanted = blocks.select("item").distinct()
    compared = fixed(
        rows.select("item", "text").join(wanted, "item").groupBy("item").agg(F.first("text").alias("text")),
        "near_duplicate_texts",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        left = compared.select(F.col("item").alias("a"), F.col("text").alias("a_text"))
        right = compared.select(F.col("item").alias("b"), F.col("text").alias("b_text"))
        return (
            pairs.join(left, "a")
            .join(right, "b")
            .where(_jaccard(size)("a_text", "b_text") >= similarity)
            .select("a", "b")
        )

    def in_parts(rows: DataFrame) -> DataFrame:
        """Rows of blocks of n items, dealt so that any two items of a block meet in one (block, p, q)."""
        parts = F.ceil(F.col("n") / CROWD_PART).cast("int")
        return (
            rows.withColumn("own", F.pmod(F.xxhash64("item"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")})
            .drop("n", "other")
            .join(compared, "item")
        )

    def verified_crowd(rows: DataFrame) -> DataFrame:
        return in_parts(rows).groupBy("block", "p", "q").applyInPandas(_crowd_links(size, similarity), "a binary, b binary")

    roots, _ = linked_groups(blocks, verified, verified_crowd)

    # The search for groups skips pairs that are in one group already, so links are counted by themselves.
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    sized = fixed(blocks.join(sizes, "block").join(texts.select("item", "bands"), "item"))
    few = sized.where(F.col("n") <= CROWD)
    left = few.select("block", F.col("item").alias("a"), F.col("bands").alias("a_bands"))
    right = few.select("block", F.col("item").alias("b"), F.col("bands").alias("b_bands"))
    once = F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("block")
    pairs = verified(left.join(right, "block").where("a < b").where(once).select("a", "b"))
    crowded = (
        in_parts(sized.where(F.col("n") > CROWD))
        .groupBy("block", "p", "q")
        .applyInPandas(_crowd_partners(size, similarity), "item binary, links long")
    )
    degree = (
        pairs.select(F.explode(F.array("a", "b")).alias("item"), F.lit(1).cast("long").alias("links"))
        .union(crowded)
        .groupBy("item")
        .agg(F.sum("links").alias("links"))
    )
    grouped = (
        texts.join(roots, "item", "left")
        .join(degree, "item", "left")
        .select(
            "item", "copies", "low_id", F.size("bands").alias("n_bands"),
            F.coalesce("root", "item").alias("root"), F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    leader = F.min(F.struct(F.col("low_id").isNull(), "low_id", "item"))
    classes = grouped.groupBy("root").agg(leader.alias("leader"))
    named = grouped.join(classes, "root").select(
        "item", "copies", "n_bands", "links", F.col("leader.low_id").alias("class_id"),
        (F.col("item") == F.col("leader.item")).alias("leads"),
    )
    compared_rows = rows.select("id", "item").join(named, "item")
    alone = F.col("n_bands") == 0
    return compared_rows.select(
        F.col("id").alias(id_col),
        F.hex("item").alias("text_id"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        (alone | (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id")))).alias("first"),
        F.when(alone, F.lit(0)).otherwise(F.col("copies") - 1 + F.col("links")).cast("long").alias("n_links"),
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "class_id", "n_links")
