"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A parse adds to its dictionary the shortest phrase that it doesn't hold yet, as
a compressor does.  Texts that would compress well together share many phrases,
wherever these stand.  The phrases are hashed to ``BINS`` bins and the smallest
hash of each bin is kept, which estimates what share of their phrases two texts
have in common.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.llm.texts import code_points, span_hashes, text_blocks

BINS = 128
_EMPTY = np.uint64(np.iinfo(np.uint64).max)


def phrase_lengths(text: str) -> list[int]:
    """Lengths of the parse's phrases, which follow one another in the text."""
    phrases: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    lengths = list(map(len, phrases))
    return [*lengths, len(phrase)] if phrase else lengths


def fingerprint_texts(texts: list[str]) -> list[str]:
    """One fingerprint of ``BINS`` 16-bit values for each text."""
    out = []
    for lo, hi in text_blocks(texts):
        codes, _ = code_points(texts[lo:hi])
        lengths = [phrase_lengths(t) for t in texts[lo:hi]]
        counts = [len(x) for x in lengths]
        ends = np.cumsum(np.concatenate([np.array(x, np.int64) for x in lengths]))
        hashes = span_hashes(codes, np.concatenate(([0], ends))[:-1], ends)
        bins = np.repeat(np.arange(hi - lo) * BINS, counts) + (hashes >> np.uint64(57)).astype(np.int64)
        low = np.full((hi - lo) * BINS, _EMPTY)
        np.minimum.at(low, bins, hashes)
        # An empty bin is 0; the lowest bits of a minimum are as random as those of any hash.
        values = np.where(low == _EMPTY, 0, np.maximum(low & np.uint64(0xFFFF), 1)).astype("<u2").reshape(-1, BINS)
        out += [b64encode(row.tobytes()).decode() for row in values]
    return out


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)


def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(map(b64decode, s)), "<u2").reshape(-1, BINS) for s in (left, right))
    either = ((x > 0) | (y > 0)).sum(axis=1)
    return pd.Series(np.where(either > 0, ((x == y) & (x > 0)).sum(axis=1) / np.maximum(either, 1), 1.0))


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column; a null text counts as an empty one."""
    return F.pandas_udf(_fingerprints, "string")(F.coalesce(text, F.lit("")))


def likeness(left: str, right: str) -> Column:
    """Share of phrases that two fingerprint columns have in common, 0 to 1; two empty texts are alike."""
    return F.pandas_udf(_likenesses, "double")(left, right)
