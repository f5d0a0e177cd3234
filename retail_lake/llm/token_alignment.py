"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text at byte offsets.  Offsets at which both cut divide it into
groups, and tokens that share a byte are linked.  Most tokens match one to one, so the
alignment keeps an index shift between the two lists of offsets and compares ever longer
stretches at that shift.  Where they part, it walks to the next common offset, and the
shift changes.

How many documents link two tokens says how well one stands for the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.llm.groups import fixed

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BLOCK_PAIRS = 4_000_000  # counted token pairs that an executor holds at a time, 17 bytes each
ROWS = 256  # documents whose groups are handed on together

# The published way to cut texts into words before byte-level merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder runs out of stack on very long white space.
LONG_GAP = re.compile(r"\s{5000}")

Encoder = tuple[Callable[[str], np.ndarray], list[bytes]]


@functools.cache
def byte_encoder(path: str) -> Encoder:
    """Encoder of a byte-level BPE file, for texts with a space before them, and the bytes of each id."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    # Byte-level files write printable bytes as themselves and number the others from 256.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
    }
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    careful = Tokenizer.from_file(path)
    careful.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        if LONG_GAP.search(text):
            return np.array(careful.encode(" " + text, add_special_tokens=False).ids)
        return np.array(fast.encode_ordinary(" " + text), dtype=np.int64)

    return encode, table


@functools.cache
def piece_encoder(path: str) -> Encoder:
    """Encoder of a sentence piece model, which itself puts a space before texts, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        table.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return lambda text: np.array(model.encode(text), dtype=np.int64), table


def part_ways(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """The links of two rising lists of token ends at which only one of the two tokens ends.

    Returns (i, j) of links where token i of ``a`` ends inside token j of ``b``, then (i, j)
    of those where token j ends inside token i.  All other tokens end in pairs, in order.
    Both lists must end alike.
    """
    a_ends, in_b, in_a, b_ends = [], [], [], []
    i = j = 0
    n = len(a)
    while i < n:
        step = 1
        while i < n and a[i : i + step] == b[j : j + step]:
            i += step
            j += step
            step *= 2
        while step > 1:  # the stretch ends within the last step
            step //= 2
            if i < n and a[i : i + step] == b[j : j + step]:
                i += step
                j += step
        if i >= n:
            break
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                a_ends.append(i)
                in_b.append(j)
                i += 1
                x = a[i]
            else:
                in_a.append(i)
                b_ends.append(j)
                j += 1
                y = b[j]
        i += 1
        j += 1
    return a_ends, in_b, in_a, b_ends


class Aligner:
    """Aligns the tokens of texts; ``links`` holds a token of each side in one number."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encode_a, bytes_a = byte_encoder(byte_path)
        self.encode_b, bytes_b = piece_encoder(piece_path)
        self.bytes_a, self.bytes_b = np.array(bytes_a, dtype=object), np.array(bytes_b, dtype=object)
        self.size_a, self.size_b = np.array([len(t) for t in bytes_a]), np.array([len(t) for t in bytes_b])
        # Every id as text, followed by what comes after it within its group and at the group's end.
        written = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"]
        written += [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]
        self.written = np.array(written, dtype=object)

    def __call__(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens and groups, the groups as text, the distinct links and how often each occurs."""
        nothing = (0, 0, 0, "", np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32))
        if not text:
            return nothing
        a, b = self.encode_a(text), self.encode_b(text)
        data = b" " + text.encode("utf-8")
        if any(b"".join(table[ids].tolist()) != data for table, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return nothing
        a_ends, in_b, in_a, b_ends = part_ways(np.cumsum(self.size_a[a]).tolist(), np.cumsum(self.size_b[b]).tolist())
        last_a, last_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
        last_a[a_ends] = False
        last_b[b_ends] = False
        close_a, close_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        links = np.concatenate([a[close_a], a[a_ends], a[in_a]]) << 32
        links |= np.concatenate([b[close_b], b[in_b], b[b_ends]])
        links, times = np.unique(links, return_counts=True)
        # A group's tokens of the first kind come before those of the second.
        before_a = np.concatenate([[0], close_b + 1])[np.cumsum(last_a) - last_a]
        before_b = (close_a + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + before_a] = a * 2 + last_a
        order[np.arange(len(b)) + before_b] = (b + len(self.bytes_a)) * 2 + last_b
        groups = "".join(self.written[order].tolist())[:-1]
        return len(a), len(b), len(close_a), groups, links, times.astype(np.int32)


@functools.cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The tokens of each whole text under two tokenizers, in groups that cover the same bytes.

    Both see the text with a space before it.  Returns ``id_col``, ``n_a``, ``n_b`` (tokens
    of each side), ``n_groups``, ``groups`` (like ``a1,a2|b1;a3|b2,b3``), ``links`` (distinct
    linked tokens, id of a times 2**32 plus id of b) and ``times`` (occurrences of each link).
    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: zeros, empty
    ``groups`` and no links.  Rows with equal or NULL ids are separate documents.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(byte_path, piece_path)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = ["id", "n_a", "n_b", "n_groups", "groups", "links", "times"]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                columns = zip(*[align(text) for text in part.column("text").to_pylist()])
                arrays = [pa.array(list(values), type=kind) for values, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *arrays], names=names)

    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"
    return rows.mapInArrow(aligned, schema).withColumnRenamed("id", id_col)


def _support(links: np.ndarray, documents: np.ndarray, best: np.ndarray, spark: SparkSession):
    """A function that looks up the counts of links; links not in this block count nothing."""
    block = spark.sparkContext.broadcast((links, documents, best))

    @F.pandas_udf("struct<n_best:bigint,count_sum:bigint>")
    def support(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        links, documents, best = block.value
        for held, times in batches:
            sizes = np.array([len(h) for h in held])
            found = np.zeros((len(held), 2), dtype=np.int64)
            if sizes.sum():
                held, times = np.concatenate(held.to_list()), np.concatenate(times.to_list())
                at = np.minimum(np.searchsorted(links, held), len(links) - 1)
                times = np.where(links[at] == held, times, 0)
                for column, values in enumerate((times * best[at], times * documents[at])):
                    sums = np.concatenate([[0], np.cumsum(values)])
                    ends = np.cumsum(sizes)
                    found[:, column] = sums[ends] - sums[ends - sizes]
            yield pd.DataFrame(found, columns=["n_best", "count_sum"])

    return support


def with_link_support(aligned: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``aligned`` with how well all documents support each document's links.

    A link counts as many documents as hold it.  Adds ``n_links`` (link occurrences),
    ``n_best`` (those whose count is the highest that their first token has with any second
    one, ties included) and ``count_sum`` (the sum of their counts), and drops ``links`` and
    ``times``.  The counted pairs are looked up in blocks of about ``block_pairs``, so memory
    stays bounded however many there are.
    """
    spark = aligned.sparkSession
    rows = fixed(aligned, "aligned_tokens")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
    # A first token has at most as many partners as the second vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("link", 32))
    counts = fixed(counts.withColumn("best", F.col("documents") == F.max("documents").over(partners)), "token_links")
    blocks = max(1, -(-counts.count() // block_pairs))
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        part = counts.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == block).toPandas().sort_values("link")
        if part.empty:
            continue
        support = _support(*[part[c].to_numpy() for c in ("link", "documents", "best")], spark)
        rows = rows.withColumn("__found", support("links", "times")).withColumns(
            {c: F.col(c) + F.col(f"__found.{c}") for c in ("n_best", "count_sum")}
        ).drop("__found")
        if block + 1 < blocks:  # one block in memory at a time
            rows = fixed(rows, "token_support")
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_links", n_links).drop("links", "times")


def documents_token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, and a digest of the groups."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_support(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
