"""Words and their hashes, in Spark expressions and in numpy.

Normalised words are lower-case runs of ASCII letters and digits and of any
character beyond ASCII; everything else separates them.  Both forms here cut
texts alike.  The numpy form hashes all words of a text at once from running
sums over its bytes, so its cost follows the bytes read, not the word count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Every ASCII character other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_PIECE = 1 << 20

_byte = np.arange(256)
#: Bytes of normalised words.
NORMAL = (
    ((_byte >= 48) & (_byte <= 57))
    | ((_byte >= 65) & (_byte <= 90))
    | ((_byte >= 97) & (_byte <= 122))
    | (_byte >= 128)
)
#: Bytes of words that only ASCII white space separates.
UNSPACED = (_byte != 32) & ((_byte < 9) | (_byte > 13))


def words(text: Column) -> Column:
    """Normalised words of a text; an empty array for NULL and for texts without words."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(parts, "")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` consecutive normalised words, in order, repeats included."""

    def hashed(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - size)
        run = lambda i: F.xxhash64(*[codes[i + k] for k in range(size)])
        return F.when(F.size(codes) >= size, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>"))

    return F.element_at(F.transform(F.array(F.transform(words(text), lambda w: F.xxhash64(w))), hashed), 1)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, _PIECE + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(codes: np.ndarray, size: int, base: int = _MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(base, len(codes)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(pow(base, -1, 1 << 64), n))


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that ``inside`` marks."""
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, inside: np.ndarray = NORMAL) -> np.ndarray:
    """64-bit hash of every word of a UTF-8 text, in order."""
    text = np.frombuffer(data, dtype=np.uint8)
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + _PIECE)
        if end < len(text):  # a piece ends between words
            gaps = np.flatnonzero(~inside[text[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(~inside[text[end:]])
                end = end + int(later[0]) if len(later) else len(text)
        piece = text[start:end]
        first, last = word_spans(piece, inside)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers(_MULTIPLIER, len(piece)), out=sums[1:])
        inverse = powers(pow(_MULTIPLIER, -1, 1 << 64), len(piece) + 1)
        found.append(mixed((sums[last] - sums[first]) * inverse[first]))
        start = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def normal_word_hashes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode("utf-8", "replace"))
