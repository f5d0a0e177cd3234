"""A toxicity classifier on parts of words, so that unseen spellings are known too.

Each word is the bag of its character n-grams, hashed to a table of vectors.  A
passage is the average of its words' vectors, and a linear softmax over the two
classes scores it.  Vectors and softmax are trained together, in numpy, on a bounded
sample of labelled documents.

The softmax of an average is linear in the words, so after training each word has one
number: how far it moves a passage.  A document scores as its most toxic passage
does; a few toxic words in a long text are not averaged away.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.text import NORMAL, word_spans

SAMPLE = 1500  # labelled documents of each class that training may use
THRESHOLD = 0.7
BUCKETS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
WORD_BYTES = 64  # longer words, such as text without spaces, are cut into pieces
PASSAGE = 12  # words averaged together
EPOCHS = 12
WARM_EPOCHS = 6  # these take any passages of a document, the others its most toxic one
MIN_DOCUMENTS = 4  # n-grams of fewer training documents say nothing
# Step of the vectors.  It is the same for all, so n-grams that many documents share learn most.
RATE = 60.0


def word_list(text: str | None) -> list[bytes]:
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    raw = data.tobytes()
    first, last = word_spans(data, NORMAL)
    if len(first) and (last - first).max() > WORD_BYTES:
        # Pieces overlap so that every n-gram lies in one.
        step = WORD_BYTES - max(GRAMS) + 1
        return [
            raw[at : min(b, at + WORD_BYTES)]
            for a, b in zip(first.tolist(), last.tolist())
            for at in range(a, max(a + 1, b - max(GRAMS) + 1), step)
        ]
    return [raw[a:b] for a, b in zip(first.tolist(), last.tolist())]


def subwords(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams, with its ends marked."""
    marked = b"<" + word + b">"
    grams = [marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return [zlib.crc32(g) % BUCKETS for g in grams]


def _passages(words: list, size: int) -> list[tuple[int, int]]:
    """Starts and ends of passages that overlap by half."""
    return [(a, min(len(words), a + size)) for a in range(0, max(1, len(words) - size // 2), size // 2)]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs of an array, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def train(texts: list[str], toxic: list[int], seed: int = 7) -> np.ndarray:
    """Fits vectors and softmax; returns what each n-gram bucket adds, and the bias at the end.

    In a toxic document only some passages are toxic.  Each epoch takes the passage
    that scores highest now as the document's example, for either class.
    """
    rng = np.random.default_rng(seed)
    known: dict[bytes, int] = {}
    # One flat array each for the n-grams of all words and for the words of all passages: an array
    # object per word or passage would take several times the memory.
    flat, lengths = array("i"), array("i")
    owner, all_words, sizes = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        ids = array("i")
        for word in word_list(text):
            if word not in known:
                known[word] = len(lengths)
                grams = subwords(word)
                flat.extend(grams)
                lengths.append(len(grams))
            ids.append(known[word])
        for a, b in _passages(ids, PASSAGE):
            if b > a:
                owner.append(doc)
                all_words.extend(ids[a:b])
                sizes.append(b - a)
    del known
    flat, lengths, owner, all_words, sizes = (np.array(x, dtype=np.int32) for x in (flat, lengths, owner, all_words, sizes))
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    firsts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    labels = np.asarray(toxic)

    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    s_seen, b_seen = np.full((DIMENSIONS, 2), 1e-6, dtype=np.float32), np.full(2, 1e-6, dtype=np.float32)

    # N-grams of a few documents would only learn these by heart.
    seen = np.zeros(BUCKETS, dtype=np.int64)
    for doc in np.unique(owner):
        a, b = np.searchsorted(owner, [doc, doc + 1])
        own = np.unique(all_words[firsts[a] : firsts[b]])
        seen[np.unique(flat[_runs(starts[own], lengths[own])])] += 1
    useful = (seen >= MIN_DOCUMENTS).astype(np.float32)[:, None]
    vectors *= useful

    for epoch in range(EPOCHS if len(owner) else 0):
        lean = vectors @ (softmax[:, 1] - softmax[:, 0])
        per_word = np.add.reduceat(lean[flat], starts[:-1]) / lengths
        score = np.add.reduceat(per_word[all_words], firsts[:-1]) / sizes
        order = np.lexsort((-score if epoch >= WARM_EPOCHS else rng.random(len(score)), owner))
        first = np.searchsorted(owner[order], owner[order])  # where the document's passages begin
        top = order[np.arange(len(order)) - first < (1 if epoch >= WARM_EPOCHS else 3)]
        rng.shuffle(top)
        for at in range(0, len(top), 32):
            batch = top[at : at + 32]
            words = all_words[_runs(firsts[batch], sizes[batch])]
            row = np.repeat(np.arange(len(batch)), sizes[batch])
            n = lengths[words]
            bucket = flat[_runs(starts[words], n)]
            weight = np.repeat(1 / (n * sizes[batch][row]), n).astype(np.float32)
            row = np.repeat(row, n)
            mean = np.add.reduceat(vectors[bucket] * weight[:, None], np.searchsorted(row, np.arange(len(batch))))
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(batch)), labels[owner[batch]]] -= 1
            to_mean = p @ softmax.T
            g_soft, g_bias = mean.T @ p, p.sum(axis=0)
            s_seen += g_soft**2
            b_seen += g_bias**2
            softmax -= 0.2 * g_soft / np.sqrt(s_seen)
            bias -= 0.2 * g_bias / np.sqrt(b_seen)
            by_bucket = np.argsort(bucket, kind="stable")
            used, begins = np.unique(bucket[by_bucket], return_index=True)
            step = np.add.reduceat((to_mean[row] * weight[:, None])[by_bucket], begins)
            vectors[used] -= RATE * step * useful[used]
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]).astype(np.float32)


class Scorer:
    """Scores texts with the trained numbers; remembers those of words met before."""

    REMEMBERED = 500_000

    def __init__(self, model: np.ndarray):
        self.lean, self.bias = model[:-1], float(model[-1])
        self.words: dict[bytes, float] = {}

    def word(self, word: bytes) -> float:
        if len(self.words) >= self.REMEMBERED:
            self.words.clear()
        found = self.words[word] = float(self.lean[subwords(word)].mean())
        return found

    def __call__(self, text: str | None) -> float:
        words = word_list(text)
        if not words:
            return 0.0
        known = self.words
        values = np.array([known[w] if w in known else self.word(w) for w in words])
        sums = np.concatenate([[0.0], np.cumsum(values)])
        size = min(PASSAGE, len(words))
        best = float((sums[size:] - sums[:-size]).max()) / size + self.bias
        return float(1 / (1 + np.exp(-np.clip(best, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Trains on at most ``SAMPLE`` labelled documents of each class, chosen by the hash of their id.

    Their texts are read whole.  Documents without text, label or id take no part; with no
    labelled text at all the model scores every text alike.  One task trains on the sample,
    so neither its texts nor what training needs take memory beside the scheduler's.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("__toxic")).where("__toxic in (0, 1)")
    counts = {r["__toxic"]: r["count"] for r in known.groupBy("__toxic").count().collect()}
    chosen = None
    for value in counts:
        # A draw of about the bound, then the bound itself.
        draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int((1 << 20) * min(1.0, 1.2 * SAMPLE / counts[value]))
        part = known.where((F.col("__toxic") == value) & draw).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return np.zeros(BUCKETS + 1, dtype=np.float32)
    rows = (
        docs.select(id_col, text_col).where(F.length(text_col) > 0)
        .join(F.broadcast(chosen), id_col)
        .select("__toxic", F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h"))
    )

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = sorted((r for rows in batches for r in zip(rows["h"], rows["text"], rows["__toxic"])), key=lambda r: r[:2])
        yield pd.DataFrame({"model": [train([r[1] for r in sample], [int(r[2]) for r in sample]).tobytes()]})

    model = rows.repartition(1).mapInPandas(trained, "model binary").collect()[0]["model"]
    return np.frombuffer(model, dtype=np.float32)


def with_toxicity(
    docs: DataFrame, model: np.ndarray, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1, of every whole text; NULL and wordless texts score 0.

    A column of that name is replaced.  Equal texts score alike, whatever their other columns.
    """
    numbers = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(numbers.value)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(text_col))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
