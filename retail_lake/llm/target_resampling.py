"""Draws documents that resemble a target collection, by importance resampling.

Words and word pairs are hashed to buckets.  A bucket's gain is the logarithm of how much
more common it is in the target than in the documents, and a document's weight is the mean
gain of its features.  Gumbel noise from the document's id turns the highest scores into a
random draw without replacement in which the weights are log probabilities.

Weights are summed bit-sliced.  The buckets' counts of a document are written as bit planes,
one bit for each bucket, and so are the gains.  The population count of two planes' common
bits, times the planes' powers of two, adds up to the exact integer sum.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.groups import fixed
from retail_lake.operators.dedup import number_rows

BUCKETS = 10_000
GAIN_SCALE = 1000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

# Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each word and of each pair of neighbours."""
    words = (text or "").encode("utf-8").translate(_WORD_BYTES).split()
    crc = zlib.crc32
    codes = [crc(word) for word in words]
    # The code of a pair goes on from that of its first word.
    codes += [crc(b" " + word, code) for word, code in zip(words[1:], codes)]
    return len(words), np.array(codes, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features all texts have in each bucket; each task sends one row per bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, dtype=np.int64)
    for row in rows.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    in_target, in_source = float(target.sum() + len(target)), float(source.sum() + len(source))
    ratios = ((t + 1.0) * in_source / ((s + 1.0) * in_target) for t, s in zip(target.tolist(), source.tolist()))
    return np.array([math.floor(GAIN_SCALE * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane p holds bit p of every value, packed 64 to a word."""
    n = int(values.max(initial=0)).bit_length()
    padded = np.zeros(-(-len(values) // 64) * 64, dtype=np.int64)
    padded[: len(values)] = values
    bits = (padded[None, :] >> np.arange(n)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64)


class Weigher:
    """Sums the gains of documents' features from bit planes."""

    def __init__(self, gains: np.ndarray):
        self.buckets = len(gains)
        more, less = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.gains = np.concatenate([more, less])
        self.worth = np.concatenate([1 << np.arange(len(more)), -(1 << np.arange(len(less)))]).astype(np.int64)

    def __call__(self, features: np.ndarray) -> int:
        """The exact sum of the features' gains."""
        total = 0
        for p, plane in enumerate(bit_planes(np.bincount(features, minlength=self.buckets))):
            held = np.flatnonzero(plane)  # most words of a short text's planes are empty
            common = np.bitwise_count(plane[held] & self.gains[:, held]).sum(axis=1, dtype=np.int64)
            total += int(common @ self.worth) << p
        return total


def gumbel_noise(key: str, seed: int = SEED) -> int:
    """Thousand times a Gumbel-distributed number that the key and the seed decide, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-GAIN_SCALE * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with its weight, and its rank if it is drawn.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.  Drawn
    are the ``percent`` of all documents with ``min_words`` words or more that score highest;
    ties go to the smaller id, NULL ids last.  ``rank`` is NULL for the others.  Texts that are
    NULL or without words have no features and weigh 0.  Rows with equal ids are separate
    documents with equal noise.  An empty target favours what is rare among the documents.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target, target_text_col), bucket_counts(docs, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(id_col).cast("string").alias("key"))
    kind = rows.schema["id"].dataType.simpleString()

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = Weigher(gains)
        names = ["n_words", "n_features", "weight", "score"]
        for batch in batches:
            found = np.zeros((len(names), batch.num_rows), dtype=np.int64)
            for at, (text, key) in enumerate(zip(batch.column("text").to_pylist(), batch.column("key").to_pylist())):
                n_words, features = feature_buckets(text, len(gains))
                weight = weigh(features) // len(features) if len(features) else 0
                found[:, at] = n_words, len(features), weight, weight + gumbel_noise(key or "", seed)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], names=["id", *names])

    # Written once, as the sort reads its input twice.
    scored = fixed(
        rows.mapInArrow(weighed, f"id {kind}, n_words long, n_features long, weight long, score long"), "weights"
    )
    able = F.col("n_words") >= min_words
    # Equal rows may stand in any order; a random number lets the sort deal them to several tasks.
    order = [able.desc(), F.desc("score"), F.asc_nulls_last("id"), F.rand(seed)]
    ranked = number_rows(scored.orderBy(*order), "rank")
    drawn = ranked.where(able).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank"
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
