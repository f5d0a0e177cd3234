"""Token alignment, resampling towards a target, and fingerprints against brute force, on made-up documents."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_lake.llm import fingerprints, target_resampling, token_alignment

SCHEMA = "doc_id long, text string, id string, links string, n_words string, rank string, fingerprint string"


def _prose(rng, n):
    words = ["the", "ñandú", "sale", "of", "größer", "walking", "in", "42", "Price", "été", "receipts", "unhappily"]
    return " ".join("".join(rng.choices("abcdefghij", k=5)) if rng.random() < 0.4 else rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_prose(rng, n) for n in (30, 90, 250, 400, 60, 25)]
    odd = [None, "", " ", "x", "\n\n\t x  y ", "a ▁ b", "<|endoftext|> <s> </s>", "日本語テスト 😀😀", "la " * 300,
           "z" * 700, "a\x00b", " " * 6000 + "end", "ab " * 19, "ab " * 20]
    return [*base, *odd, base[1], base[1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With equal ids, NULL ids and columns named like those that the operators use inside."""
    ids = [*range(3, len(texts) + 1), None, 7]
    rows = [(i, t, "v", "v", "v", "v", "v") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _token_spans(text, tokenizers):
    """Ids and byte ranges by both files' own libraries; none if a tokenizer changes the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    data = (" " + text).encode()
    first = Tokenizer.from_file(tokenizers[0])
    first.encode_special_tokens = True
    encoded = first.encode(" " + text, add_special_tokens=False)
    # The offsets are in characters; a character cut into several tokens gives its bytes in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    table = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces_a = [(i, bytes(table[c] for c in first.id_to_token(i))) for i in encoded.ids]
    second = SentencePieceProcessor(model_file=tokenizers[1])
    pieces_b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        pieces_b.append((i, bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()))
    found = []
    for pieces in (pieces_a, pieces_b):
        if b"".join(p for _, p in pieces) != data:
            return [], []
        spans, at = [], 0
        for i, piece in pieces:
            spans.append((i, at, at + len(piece)))
            at += len(piece)
        found.append(spans)
    return found


@pytest.mark.parametrize("block_pairs", [token_alignment.BLOCK_PAIRS, 60])
def test_tokens_are_aligned(docs, texts, tokenizers, block_pairs):
    expected, holders = [], Counter()
    for text in texts:
        a, b = _token_spans(text, tokenizers) if text else ([], [])
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        links = Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f))
        holders.update(links.keys())
        expected.append((len(a), len(b), len(ends), ";".join(groups), links))
    top = Counter()
    for (i, _), n in holders.items():
        top[i] = max(top[i], n)
    expected = Counter(
        (*counts, sum(links.values()), sum(n for (i, j), n in links.items() if holders[i, j] == top[i]),
         sum(n * holders[link] for link, n in links.items()))
        for *counts, links in expected
    )
    aligned = token_alignment.with_link_support(token_alignment.align_tokens(docs, *tokenizers), block_pairs)
    rows = aligned.select("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert Counter(map(tuple, rows)) == expected
    assert sum(r.n_groups == 0 for r in rows) >= 2


def test_stretches_of_equal_shift_are_jumped():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 60)
        a, b = ([x for x in range(1, n) if rng.random() < 0.7] + [n] for _ in range(2))
        a_ends, in_b, in_a, b_ends = token_alignment.part_ways(a, b)
        assert [a[i] for i in a_ends] == sorted(set(a) - set(b))
        assert [b[j] for j in b_ends] == sorted(set(b) - set(a))
        assert all(([0] + b)[j] < a[i] < b[j] for i, j in zip(a_ends, in_b))
        assert all(([0] + a)[i] < b[j] < a[i] for i, j in zip(in_a, b_ends))


def _features(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def test_documents_like_the_target_are_drawn(spark, docs, texts):
    target = ["The sale of receipts, in 42 walking", "price OF the sale", None]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    s, t = (Counter(bucket(f) for text in side for f in _features(text)[1]) for side in (texts, target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    expected = []
    for doc_id, text in zip([*range(3, len(texts) + 1), None, 7], texts):
        words, features = _features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(words), len(features), weight, score))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[: len(able) * 25 // 100]
    found = target_resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    assert len(drawn) >= 2
    assert [tuple(r)[:5] for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(2)
    gains = rng.integers(-9000, 9000, 1000)
    weigh = target_resampling.Weigher(gains)
    for n in (0, 1, 70, 5000):
        features = np.concatenate([rng.integers(0, 1000, n), np.full(n * 3, 17)])
        assert weigh(features) == gains[features].sum()


def test_windows_are_ranked_by_their_entropy():
    data = np.frombuffer(("aaaa" * 20 + _prose(random.Random(8), 60)).encode(), dtype=np.uint8)
    size = fingerprints.WINDOW
    entropy = []
    for i in range(len(data) - size + 1):
        shares = np.bincount(data[i : i + size])
        shares = shares[shares > 0] / size
        entropy.append(-(shares * np.log2(shares)).sum())
    levels = fingerprints.entropy_levels(data)
    expected = (1 - np.array(entropy) / math.log2(size)) * (fingerprints.LEVELS - 1)
    assert np.abs(levels - expected).max() <= 1.01


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(9)
    texts = {i: "".join(rng.choices("abcdefghijklmnop éß ", k=n)) for i, n in enumerate([900, 1500, 5000, 40000, 2000, 1200])}
    texts[6] = texts[5]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edited(docs).collect()}
    for i, text in texts.items():
        following = texts[(i - 1) % len(texts)]
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0.4 < rows[i].near_edited < 0.9
        assert rows[i].near_next == 1 if i == 6 else rows[i].near_next < 0.1
    assert rows[5].fingerprint == rows[6].fingerprint
    assert len(rows[3].fingerprint) > 5 * len(rows[0].fingerprint)


def test_odd_rows_have_fingerprints(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_BYTES", 2000)  # many ranges of ids
    rows = fingerprints.compare_with_edited(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    by_id = {i: t or "" for i, t in zip(range(3, len(texts) + 1), texts)}
    for r in rows:
        assert 0 <= r.near_edited <= 1
        if r.doc_id is None:
            assert r.near_next is None
        elif r.doc_id not in (7, 8):  # id 7 occurs twice
            text, following = by_id[r.doc_id], by_id.get(r.doc_id - 1, by_id[max(by_id)])
            edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_long_texts_are_digested_in_pieces(monkeypatch):
    text = _prose(random.Random(4), 3000)
    ranks = np.arange(fingerprints.LEVELS)
    whole = fingerprints.digest(text, ranks)
    monkeypatch.setattr(fingerprints, "PIECE", 4096)
    assert fingerprints.likeness(whole, fingerprints.digest(text, ranks)) > 0.8
    assert (fingerprints.read(fingerprints.written(whole)) == whole).all()


def test_empty_tables(empty, tokenizers):
    aligned = token_alignment.with_link_support(token_alignment.align_tokens(empty, *tokenizers))
    drawn = target_resampling.resample(empty, empty)
    compared = fingerprints.compare_with_edited(empty)
    marked = fingerprints.with_fingerprint(empty, np.arange(fingerprints.LEVELS))
    assert [df.count() for df in (aligned, drawn, compared, marked)] == [0, 0, 0, 0]
    assert marked.where(F.col("fingerprint") == "").count() == 0
