"""Weights, scores and the draw against a plain version on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from churnscope.llm import resampling as R

DOCS = "doc_id long, text string, score double, rank string"


def features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def brute_force(docs, target, percent, least):
    def counted(texts):
        return Counter(crc32(f.encode()) % 10_000 for t in texts for f in features(t)[0])

    s, t = counted(text for _, text in docs), counted(target)
    total, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for i, text in docs:
        found, words = features(text)
        buckets = [crc32(f.encode()) % 10_000 for f in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(able[:percent * len(able) // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


@pytest.fixture
def docs():
    rng = random.Random(8)
    words = ["river", "House", "über", "42nd", "it's", "naïve", "x_y", "日本", "end."] + [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    return [*enumerate(texts), (400, None), (401, ""), (402, " \n-.\x7f "), (403, "A b-C  d\tE" * 9), (404, "river house " * 10_000)]


def test_ranks_match_plain_version(spark, docs, monkeypatch):
    table = spark.createDataFrame([(*d, 0.0, "clash") for d in docs], DOCS).repartition(4)
    target = ["the river house naïve 日本", None, "House river"]
    texts = spark.createDataFrame([(None, t, None, None) for t in target], DOCS)
    for percent, least, sketch in ((5, 20, 10_000), (40, 3, 10), (100, 0, 10_000), (0, 20, 10_000)):
        monkeypatch.setattr(R, "SKETCH", sketch)
        got = R.rank_by_target(table, texts, percent, least).collect()
        assert {tuple(r) for r in got} == brute_force(docs, target, percent, least)
    drawn = R.resampled_documents(table, texts, 10)
    ranked = {r[0] for r in brute_force(docs, target, 10, 20) if r[-1]}
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == ranked


def test_long_texts_are_read_in_runs(monkeypatch):
    text = "One two  THREE four-five six é seven".encode()
    whole = sorted(crc32(f.encode()) % 10_000 for f in features(text.decode())[0])
    for size in (1, 5, 9, 1000):
        monkeypatch.setattr(R, "_RUN_BYTES", size)
        runs = list(R.feature_runs(text))
        assert sorted(b for _, buckets in runs for b in buckets) == whole and sum(n for n, _ in runs) == 8


def test_cutoff_among_many_ties(spark):
    rows = spark.createDataFrame([(i, 25, 1, 0, 7 if i % 3 else 9) for i in range(2000)],
                                 "doc_id long, n_words long, n_features long, weight long, score long")
    drawn = R.draw_highest(rows, 50).where("rank is not null").orderBy("rank").collect()
    order = sorted(range(2000), key=lambda i: (0 if i % 3 == 0 else 1, i))[:1000]
    assert [r.doc_id for r in drawn] == order and [r["rank"] for r in drawn] == list(range(1, 1001))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d " * 10
    rows = spark.createDataFrame([(1, text, 0.0, "")] * 4 + [(None, text, 0.0, "")] * 2, DOCS)
    got = R.rank_by_target(rows, rows.limit(0), 50).collect()
    assert len(got) == 6 and sum(r["rank"] is not None for r in got) == 4
    assert all(r.score is None and r["rank"] is None for r in got if r.doc_id is None)
    assert R.rank_by_target(rows.limit(0), rows).count() == 0
