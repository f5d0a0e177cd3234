"""Removal of long passages that occur more than once in a collection.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes.  Two filters keep the counted rows few without losing a
repeat.  Each window is represented by its anchor, the shorter run of words with
the smallest hash inside it; equal windows have equal anchors, so windows whose
anchor occurs once are unique.  Only the others are hashed in full and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.text import UNSPACED, run_hashes, word_hashes, word_spans

WINDOW = 35
_CHECK_BASE = 0xD6E8FEB86659FD93


def _codes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace"), UNSPACED)


def _anchor_of_window(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the position of its anchor, and the hashes of all anchor-sized runs."""
    span = window // 2 + 1  # anchor-sized runs in a window
    runs = run_hashes(codes, window - span + 1)
    if len(runs) < span:
        return np.empty(0, dtype=np.int64), runs
    # The order is by hash, then by position: one sortable number holds both.
    bits = np.uint64(max(1, int(len(runs)).bit_length()))
    low = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: -(span - width)], low[span - width :])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), runs


def _anchors(window: int):
    @F.pandas_udf("array<bigint>")
    def anchors(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for text in batch:
                at, runs = _anchor_of_window(_codes(text), window)
                found.append(runs[np.unique(at)].view(np.int64))
            yield pd.Series(found, dtype=object)

    return anchors


def _windows(window: int):
    @F.pandas_udf("struct<start:array<int>,hash:array<bigint>,check:array<int>>")
    def windows(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            found = []
            for text, anchors in zip(texts, repeated):
                codes = _codes(text)
                at, runs = _anchor_of_window(codes, window)
                starts = np.flatnonzero(np.isin(runs[at].view(np.int64), np.asarray(anchors, dtype=np.int64)))
                hashes = run_hashes(codes, window)[starts].view(np.int64)
                checks = (run_hashes(codes, window, _CHECK_BASE)[starts] >> np.uint64(33)).astype(np.int32)
                found.append((starts.astype(np.int32), hashes, checks))
            yield pd.DataFrame(found, columns=["start", "hash", "check"])

    return windows


def _kept(window: int):
    @F.pandas_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            rows = []
            for text, repeated in zip(texts, starts):
                data = (text or "").encode("utf-8", "replace")
                if repeated is None:
                    parts = data.split()
                    rows.append((len(parts), 0, b" ".join(parts).decode("utf-8")))
                    continue
                first, last = word_spans(np.frombuffer(data, dtype=np.uint8), UNSPACED)
                change = np.zeros(len(first) + 1, dtype=np.int64)
                at = np.asarray(repeated, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                text_kept = b" ".join(data[a:b] for a, b in zip(first[stay].tolist(), last[stay].tolist()))
                rows.append((len(first), len(first) - len(stay), text_kept.decode("utf-8")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return kept


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Words are cut at ASCII white space and compared as they are.  A window that
    occurs again anywhere, in the same document or in another, is repeated, and
    every occurrence goes.  Windows are judged on the input texts.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left
    joined by single spaces.  A NULL or empty text has no words and gives an empty
    ``kept``; texts shorter than a window are kept whole; rows with equal or NULL
    ids are separate documents.  Other columns are ignored.
    """
    # Two hashes stand for a row.  They are never NULL, so grouping and joining by them share a shuffle.
    # The texts are shuffled once for both joins, so the hash of the id is taken after the shuffle.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    same = (F.xxhash64("id") == F.col("of_id")) & (F.col("version") == F.col("of_version"))
    of = [F.xxhash64("id").alias("of_id"), F.col("version").alias("of_version")]

    anchors = rows.select(*of, F.explode(_anchors(window)("text")).alias("anchor"))
    again = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    marked = anchors.join(again, "anchor").groupBy("of_id", "of_version").agg(F.collect_set("anchor").alias("anchors"))

    found = rows.join(marked.hint("shuffle_hash"), same).select(
        *of, _windows(window)("text", "anchors").alias("w")
    ).select("of_id", "of_version", F.inline(F.arrays_zip("w.start", "w.hash", "w.check")))
    # Both the count and the join read this one shuffle of the windows.  Spark shares it only if
    # both need every column; so the count also compares where a window's first and last copies are.
    found = found.repartition("hash", "check")
    place = F.struct("of_id", "of_version", "start")
    counted = (
        found.groupBy("hash", "check")
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
        .where("n > 1 OR low != high")
        .select("hash", "check")
    )
    starts = (
        found.join(counted, ["hash", "check"])
        .groupBy("of_id", "of_version")
        .agg(F.collect_set("start").alias("starts"))
    )

    left = rows.join(starts.hint("shuffle_hash"), same, "left")
    return left.select(F.col("id").alias(id_col), _kept(window)("text", "starts").alias("k")).select(id_col, "k.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without its repeated passages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256")
    )
