"""Whole texts as flat numpy arrays: code points, word hashes and character n-grams.

Every function takes a list of strings and works on all of their characters at
once.  ``text_blocks`` cuts a batch of rows into runs of bounded length, so the
arrays stay small however long a batch is; a single longer text forms a run of
its own and is still processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 17
_FACTOR = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random unsigned 64-bit values for ``seed``."""
    with np.errstate(over="ignore"):
        return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_FACTOR) + np.uint64(seed))


def text_blocks(texts: Sequence[str], max_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts with about ``max_chars`` characters each."""
    lo = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > max_chars:
            yield lo, i
            lo, total = i, 0
        total += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def code_points(texts: Sequence[str], end: str = "") -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts, each text followed by ``end``, and where each text starts."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + len(end) for t in texts], out=starts[1:])
    joined = end.join(texts) + (end if texts else "")
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        table = np.full(max(n, BLOCK_CHARS + 4096), base, np.uint64)
        table[0] = 1
        _powers[name] = np.cumprod(table)
    return _powers[name][:n]


def span_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the characters of each span, the same wherever the span stands.

    Prefix sums of ``code * base**position`` give each span's polynomial by one
    subtraction; multiplying by the inverse power removes its position.
    """
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power_table("up", _ODD, n), out=sums[1:])
    spans = (sums[ends] - sums[begins]) * _power_table("down", _ODD_INVERSE, n + 1)[begins]
    return mix64(spans ^ ((ends - begins).astype(np.uint64) << np.uint64(40)))


def is_space(codes: np.ndarray) -> np.ndarray:
    """True at spaces and at the control characters from tab to carriage return."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the position of each text's first word.

    Words are runs of anything but ``is_space`` characters.
    """
    codes, starts = code_points(texts, " ")
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    space = np.concatenate(([True], is_space(codes)))
    edges = np.flatnonzero(space[1:] != space[:-1])
    begins, ends = edges[::2], edges[1::2]
    return span_hashes(codes, begins, ends), np.searchsorted(begins, starts)


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; empty segments give zeros."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters of the texts with zeros for everything else, and where each text starts.

    Zeros stand before the first text and after each one.
    """
    codes, starts = code_points([t.lower() for t in texts], " ")
    padded = np.zeros(len(codes) + 3, np.uint32)
    np.multiply(codes, _letter_table()[codes], out=padded[2:-1])
    return padded, starts + 2


def subwords(codes: np.ndarray, at: np.ndarray, buckets: int, reach: int = 1) -> np.ndarray:
    """Hash bucket of each letter at ``at`` with ``reach`` (1 or 2) neighbours on both sides, within its word."""
    hashed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    if reach == 2:
        hashed += np.where(codes[at - 1] > 0, codes[at - 2], 0) * np.uint32(0x27D4EB2F)
        hashed += np.where(codes[at + 1] > 0, codes[at + 2], 0) * np.uint32(0x165667B1)
    hashed ^= hashed >> np.uint32(15)
    return ((hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(12)) % np.uint32(buckets)
