"""Fingerprints that tell how much of their content two texts share.

A fingerprint remembers a text's most improbable stretches.  Every window of bytes has an
entropy, and the entropies that few windows of the collection have are the improbable ones.
Windows that are the least probable of many of their neighbourhoods are the features.  Their
hashes fill Bloom filters, a new one whenever the last is full.  Two texts are alike as far
as their filters have more bits in common than chance explains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.text import mixed

WINDOW = 32  # bytes
VOTES = 6  # neighbourhoods in which a feature must be the least probable window
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
PART_BYTES = 16 << 20  # text that one sorted range of documents holds, about
_PLACE_BITS = 20
PIECE = (1 << _PLACE_BITS) - WINDOW  # bytes of a text whose windows are ranked together

# Entropy in whole numbers: a byte that occurs c times in a window adds UNITS * c * log2(c).
UNITS = 1 << 16
_counts = np.arange(WINDOW + 1)
_SHARE = np.round(UNITS * _counts * np.log2(np.maximum(_counts, 1))).astype(np.int64)
_GAIN = np.diff(_SHARE, prepend=0)
LEVELS = 512
_LEVEL = int(_SHARE[-1]) // (LEVELS - 1)
# Windows with less than half of the largest entropy, such as ruled lines, say little and rank last.
_PLAIN = LEVELS // 2


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of a text, from 0 (all bytes differ) to ``LEVELS`` - 1 (all are equal)."""
    n = len(data)
    if n < WINDOW:
        return np.empty(0, dtype=np.int64)
    # Sorted by byte, then by place, equal bytes near each other are neighbours.
    order = np.argsort(data, kind="stable").astype(np.int32)
    places = data[order] * np.int32(n + WINDOW) + order
    beyond = np.searchsorted(places, places + np.int32(WINDOW))  # the next equal byte outside the window
    rank = np.arange(n)
    # Equal bytes in the window that starts here, and in the window that ends here.
    after, before = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    after[order] = beyond - rank
    before[order] = rank + 1 - np.cumsum(np.bincount(beyond, minlength=n + 1)[:n])
    sums = np.empty(n - WINDOW + 1, dtype=np.int64)
    sums[0] = _SHARE[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _GAIN[before[WINDOW:]] - _GAIN[after[: n - WINDOW]]
    return np.cumsum(sums) // _LEVEL


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of a long text that overlap so that every window lies in one."""
    for start in range(0, max(1, len(data) - WINDOW + 1), PIECE):
        yield data[start : start + PIECE + WINDOW - 1]


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """The rank of every entropy level, the rarest first, and the bytes of all texts.

    Counts all windows of all texts; each task sends one row per level at most.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                data = _bytes(text)
                total[LEVELS] += len(data)
                for piece in _pieces(data):
                    total[:LEVELS] += np.bincount(entropy_levels(piece), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], names=["level", "n"])

    rows = docs.select(text_col).mapInArrow(counted, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in rows.collect():
        counts[row["level"]] = row["n"]
    levels = np.arange(LEVELS)
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[np.lexsort([levels, counts[:LEVELS], levels >= _PLAIN])] = levels
    return ranks, int(counts[LEVELS])


def _features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the least probable, the leftmost of equals, of many neighbourhoods."""
    levels = entropy_levels(data)
    n = len(levels)
    low = (ranks[levels] << _PLACE_BITS | np.arange(n)).astype(np.int32)
    span, width = min(WINDOW, n), 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: -(span - width)], low[span - width :])
    votes = np.bincount(low & ((1 << _PLACE_BITS) - 1), minlength=n)
    return np.flatnonzero(votes >= min(VOTES, votes.max()))


def digest(text: str | None, ranks: np.ndarray) -> np.ndarray:
    """The Bloom filters of a text, one to a row; none for an empty text.

    A text shorter than a window is one feature.
    """
    data = _bytes(text)
    if not len(data):
        return np.empty((0, FILTER_BITS // 64), dtype=np.uint64)
    if len(data) < WINDOW:
        data = np.pad(data, (0, WINDOW - len(data)))
        found = [np.zeros(1, dtype=np.int64)]
    else:
        found = [at * PIECE + _features(piece, ranks) for at, piece in enumerate(_pieces(data))]
    windows = data[np.concatenate(found)[:, None] + np.arange(WINDOW)]
    codes = np.zeros(len(windows), dtype=np.uint64)
    for word in windows.view(np.uint64).T:
        codes = mixed(codes ^ word) * np.uint64(0x9E3779B97F4A7C15)
    codes = codes[np.sort(np.unique(codes, return_index=True)[1])]  # a repeated stretch counts once
    row = np.arange(len(codes)) // FILTER_FEATURES
    bits = np.zeros((row[-1] + 1, FILTER_BITS), dtype=np.uint8)
    for k in range(HASHES):
        bits[row, (codes >> np.uint64(12 * k)).astype(np.int64) % FILTER_BITS] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of their content two texts share, from 0 to 1, by their filters.

    Each filter is compared with the other text's filter that has most bits in common with
    it, less those that chance explains.  Two empty texts are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    in_a, in_b = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (a, b))
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for i, row in enumerate(a):
        common = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = in_a[i] * in_b / FILTER_BITS
        share = np.maximum(common - chance, 0) / np.maximum(np.minimum(in_a[i], in_b) - chance, 1)
        matched = np.minimum(share, 1) * np.minimum(in_a[i], in_b)
        best_a[i] = matched.max()
        best_b = np.maximum(best_b, matched)
    return float(min(best_a.sum() / in_a.sum(), best_b.sum() / in_b.sum()))


def written(filters: np.ndarray) -> str:
    """A digest as text: the filters in hexadecimal, one after the other."""
    return filters.tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    """The filters of a digest written as text."""
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=np.uint64).reshape(-1, FILTER_BITS // 64)


def with_fingerprint(docs: DataFrame, ranks: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, which replaces a column of that name.

    Fingerprints compare only if made with the same ``ranks`` (see ``entropy_ranks``).
    Equal texts have equal fingerprints; that of a NULL or empty text is empty.
    """

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([written(digest(text, ranks)) for text in texts], dtype=object)

    return docs.withColumn("fingerprint", fingerprint(text_col))


def _beside_next(docs: DataFrame, n_bytes: int) -> DataFrame:
    """Rows (id, text), with those of descending ids one after the other in a partition.

    Ids are cut into ranges.  Each range ends with a copy of the row that follows it, marked
    ``copy``; after the smallest id comes the largest.  Rows with NULL ids follow no order and
    are dealt by their text, in ranges with negative numbers.
    """
    parts = -(-n_bytes // PART_BYTES) or 1
    ids = docs.where("id is not null").select("id").repartitionByRange(parts, "id")
    tops = [r["top"] for r in ids.groupBy(F.spark_partition_id()).agg(F.max("id").alias("top")).collect()]
    tops = np.array(sorted(tops)) if tops else np.array([0])

    @F.pandas_udf("struct<range:int,top:boolean>")
    def placed(ids: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(tops, ids.to_numpy())
        return pd.DataFrame({"range": at.astype(np.int32), "top": tops[np.minimum(at, len(tops) - 1)] == ids})

    place = lambda number, copy: F.struct(number.cast("int").alias("range"), F.lit(copy).alias("copy"))
    own, after = F.col("at.range"), (F.col("at.range") + 1) % len(tops)
    lone = -1 - F.pmod(F.xxhash64("text"), F.lit(parts))
    places = (
        F.when(F.col("id").isNull(), F.array(place(lone, False)))
        .when(F.col("at.top"), F.array(place(own, False), place(after, True)))
        .otherwise(F.array(place(own, False)))
    )
    return (
        docs.withColumn("at", placed(F.coalesce("id", F.lit(tops[0].item()).cast(docs.schema["id"].dataType))))
        .select("id", "text", F.inline(places))
        .repartition(parts, "range")
        .sortWithinPartitions("range", "copy", F.desc("id"), F.xxhash64("text"))
    )


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has the last third of its characters replaced by as many, or all, from
    the start of the next document, the one with the next smaller id; the largest id follows
    the smallest.  Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the edited text) and ``near_next``
    (to the next document).

    NULL texts count as empty.  Rows with equal ids follow each other by a hash of their
    texts.  Rows with a NULL id have no next document: their edited text just ends earlier,
    and ``near_next`` is NULL.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranks, n_bytes = entropy_ranks(rows)
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compared(text: str, own: np.ndarray, following: tuple[str, np.ndarray] | None) -> tuple:
        third = len(text) // 3
        edited = text[: len(text) - third] + (following[0][:third] if following else "")
        changed = digest(edited, ranks)
        return (
            len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), written(own), written(changed),
            likeness(own, changed), likeness(own, following[1]) if following else None,
        )

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row before, whose next document comes now
        for batch in batches:
            ids, found = [], []
            values = (batch.column(c).to_pylist() for c in ("text", "range", "copy"))
            for at, (text, number, copy) in enumerate(zip(*values)):
                text = text or ""
                own = digest(text, ranks)
                if waiting and waiting[3] == number:
                    ids.append(waiting[0])
                    found.append(compared(waiting[1], waiting[2], (text, own)))
                    waiting = None
                if number < 0:
                    ids.append(batch.column("id").slice(at, 1))
                    found.append(compared(text, own, None))
                elif not copy:
                    waiting = batch.column("id").slice(at, 1), text, own, number
            if found:
                columns = [pa.array(list(c), type=t) for c, t in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *columns], names=names)

    schema = (
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _beside_next(rows, n_bytes).mapInArrow(in_order, schema).withColumnRenamed("id", id_col)


def documents_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they and the next document are."""
    return compare_with_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
