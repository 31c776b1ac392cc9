"""Classifiers on held-out made-up texts, nearest vectors against brute force, and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnscope.llm import language, quality, toxicity
from churnscope.llm.fingerprints import fingerprint, fingerprint_texts, likeness, phrase_lengths
from churnscope.llm.neighbours import nearest
from churnscope.llm.samples import fit_in_task, labelled_sample

DOCS = "doc_id long, text string, lang string, score double, label string"
WORDS = {"en": ["the", "house", "with", "river", "thing"], "de": ["der", "schule", "nicht", "über", "auch"]}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages; every fourth is shouted, every fifth has an invented insult."""
    rng = random.Random(2)
    out = []
    for i in range(300):
        lang = rng.choice(["en", "de"])
        words = rng.choices(WORDS[lang], k=rng.randint(8, 120))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = "grumblefoot"
        text = " ".join(words)
        out.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, lang, 0.0, "x"))
    return [*out, (900, None, None, None, None), (901, "", "en", None, None), (902, "12 !?", None, None, None),
            (903, "the river " * 30_000, "en", None, None), (903, "the river " * 30_000, "en", None, None), (None, "the", "en", None, None)]


def test_language(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit(docs, docs.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r.language for r in language.identify_languages(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, *_ in rows[:300] if i % 3 == 1]) > 0.97
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (900, 901, 902))
    assert got[903].lang_pred == "en"
    kept = language.documents_in_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id < 300").count() >= 295
    assert language.documents_in_known_languages(spark, docs.limit(0), "").count() == 0


def test_texts_in_an_unseen_language_are_rejected(spark, rows):
    rng = random.Random(4)
    foreign = [" ".join(rng.choices(["huomenna", "kylässä", "metsän", "joki", "yö"], k=rng.randint(8, 120))) for _ in range(50)]
    for languages in (["en"], ["de", "en"]):
        training = spark.createDataFrame([r for r in rows[:300] if r[2] in languages], DOCS)
        model = language.fit(training, training.where("doc_id % 3 <> 1"))
        assert not model.predict(foreign)["accepted"].any()
        clean = [text for i, text, lang, *_ in rows[:300] if i % 3 == 1 and lang in languages]
        assert model.predict(clean)["accepted"].all()


def test_quality(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5000, 1), (7, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(300) if i % 3 == 1]) > 0.97
    untrained = quality.fit(docs, labels.limit(0))
    assert {r.quality_score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_toxicity(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, label int").where("doc_id % 3 <> 1")
    model = fit_in_task(labelled_sample(docs, labels, 1000), toxicity.train)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 5 == 0) for i in range(300) if i % 3 == 1]) > 0.95
    # The last words of a very long text count as much as the first.
    assert model.score(["the river " * 20_000 + "grumblefoot"])[0] > model.score(["the river " * 20_000])[0]
    alike = fit_in_task(labelled_sample(docs, labels.limit(0), 1000), toxicity.train)
    assert len(set(alike.score(["a", "", "b c"]))) == 1


def test_toxicity_gradient():
    rng = np.random.default_rng(0)
    model = toxicity.ToxicityModel({k: v.astype(float) for k, v in toxicity._start(rng).items()})
    words = toxicity.Words.of(["one two three four", "five six"])
    x, windows = model.inputs(words).astype(float), words.windows
    model.forward(model.gates(x), windows, keep=True)
    found, _ = model.gradient(x, windows, np.ones(2))
    for name in ("recur", "input", "attend", "out", "gate"):
        at = tuple(rng.integers(0, n) for n in model.p[name].shape)
        sums = []
        for step in (1e-3, -1e-3):
            model.p[name][at] += step
            sums.append(model.forward(model.gates(x), windows).sum())
            model.p[name][at] -= step
        assert abs((sums[0] - sums[1]) / 2e-3 - found[name][at]) < 1e-3


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    products = (x[:, None].astype(float) * x).sum(axis=2)
    hits = 0
    for query in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -products[query])) if i != query][:10]
        hits += len(set(order) & set(got[query]))
    assert len(got) == 30 and hits >= 0.99 * 300
    assert got[0] == list(range(100, 110))
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest(vectors.where("vec_id < 5"), vectors.where("vec_id = 1")).count() == 4


def test_fingerprints(spark):
    assert phrase_lengths("abababa") == [1, 1, 2, 3] and phrase_lengths("aaaa") == [1, 2, 1]
    rng = random.Random(1)
    first, second = ("".join(rng.choices("abcdefgh ", k=4000)) for _ in range(2))
    rows = [(first, first), (first, first[:3000] + second[:1000]), (first, second), ("", None), ("", "b")]
    docs = spark.createDataFrame(rows, "a string, b string").coalesce(1).withColumns({"x": fingerprint("a"), "y": fingerprint("b")})
    same, near, far, empty, other = (r[0] for r in docs.select(likeness("x", "y")).collect())
    assert same == empty == 1 and other == 0 and near > far + 0.2
    assert fingerprint_texts([first, "", second])[2] == fingerprint_texts([second])[0]
