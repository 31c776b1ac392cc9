"""Toxicity of documents by a bidirectional recurrent network with attention.

A word's input joins an embedding of the word and the mean embedding of its
letters with two neighbours on both sides.  Gated recurrent units read windows of ``WINDOW``
words in both directions, attention pools their states, and a document scores as
its most toxic window.  Windows overlap by half and cover the whole text.

Labels mark documents, not windows: in training, the window that scores highest
stands for its document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.samples import fit_in_task, fold, labelled_sample
from churnscope.llm.texts import letters, span_hashes, subwords, text_blocks
from churnscope.sources.tables import read_table

WINDOW = 32
SAMPLE_PER_LABEL = 1200
_WORDS, _SUBWORDS, _WIDTH, _STATE = 1 << 15, 1 << 15, 8, 8
_STEPS, _BATCH, _RATE = 300, 32, 0.01
_CHUNK = 1024
_NETWORK = ("input", "recur", "gate", "attend", "out", "bias")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Words:
    """The distinct words of some texts, and the texts' windows as rows of word numbers.

    Word 0 is the padding of a text shorter than a window.
    """

    buckets: np.ndarray
    subwords: np.ndarray
    subword_starts: np.ndarray
    windows: np.ndarray
    window_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        codes, starts = letters(texts)
        inside = codes > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        numbers, hashes = pd.factorize(span_hashes(codes, begins, ends))
        first = np.zeros(len(hashes), np.int64)
        first[numbers[::-1]] = np.arange(len(numbers))[::-1]
        sizes = (ends - begins)[first]
        subword_starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(begins[first] - subword_starts[:-1], sizes) + np.arange(subword_starts[-1])
        windows, window_starts = [], [0]
        bounds = np.searchsorted(begins, starts)
        numbers = np.concatenate((numbers + 1, np.zeros(WINDOW, np.int64)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            last = max(b - a - WINDOW, 0)
            # The last window ends with the text; in between, each starts half a window further.
            windows.append(a + np.append(np.arange(0, last, WINDOW // 2), last))
            window_starts.append(window_starts[-1] + len(windows[-1]))
        at_word = np.concatenate(windows)[:, None] + np.arange(WINDOW) if windows else np.zeros((0, WINDOW), int)
        ends_at = np.repeat(bounds[1:], np.diff(window_starts))[:, None]
        return cls((hashes % np.uint64(_WORDS)).astype(np.int64), subwords(codes, at, _SUBWORDS, reach=2), subword_starts,
                   np.where(at_word < ends_at, numbers[np.minimum(at_word, len(numbers) - 1)], 0), np.array(window_starts))


@dataclass
class ToxicityModel:
    """The network's parameters and the line that turns its output into a likelihood."""

    p: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    trace: dict = field(default_factory=dict, repr=False)

    def inputs(self, words: Words) -> np.ndarray:
        x = np.zeros((len(words.buckets) + 1, 2 * _WIDTH), np.float32)
        x[1:, :_WIDTH] = self.p["word"][words.buckets]
        if len(words.buckets):
            sums = np.add.reduceat(self.p["subword"][words.subwords], words.subword_starts[:-1], axis=0)
            x[1:, _WIDTH:] = sums / np.sqrt(np.diff(words.subword_starts))[:, None]
        return x

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False) -> np.ndarray:
        """The output for each window; ``gates`` holds each word's share in the units, by direction."""
        p, n = self.p, len(windows)
        state = np.zeros((2, n, _STATE), np.float32)
        states = np.empty((WINDOW, 2, n, _STATE), np.float32)
        steps = []
        for t in range(WINDOW):
            g = np.stack((gates[0].take(windows[:, t], axis=0), gates[1].take(windows[:, WINDOW - 1 - t], axis=0)))
            u = state @ p["recur"]
            zr = _sigmoid(g[..., :2 * _STATE] + u[..., :2 * _STATE])
            z, r = zr[..., :_STATE], zr[..., _STATE:]
            new = np.tanh(g[..., 2 * _STATE:] + r * u[..., 2 * _STATE:])
            if keep:
                steps.append((state, z, r, new, u[..., 2 * _STATE:]))
            state = new + z * (state - new)
            states[t, 0], states[WINDOW - 1 - t, 1] = state[0], state[1]
        marks = np.einsum("tdnh,dh->tn", states, p["attend"], optimize=False) if keep else (
            states[:, 0] @ p["attend"][0] + states[:, 1] @ p["attend"][1])
        marks = np.where(windows.T > 0, marks, -30.0)
        share = np.exp(marks - marks.max(axis=0))
        share /= share.sum(axis=0)
        values = states[:, 0] @ p["out"][0] + states[:, 1] @ p["out"][1]
        result = (share * values).sum(axis=0) + p["bias"][0]
        if keep:
            self.trace = {"steps": steps, "states": states, "share": share, "values": values}
        return result

    def gates(self, x: np.ndarray) -> np.ndarray:
        return x @ self.p["input"] + self.p["gate"][:, None, :]

    def outputs(self, words: Words, gates: np.ndarray) -> np.ndarray:
        """The output for every window."""
        parts = [self.forward(gates, words.windows[i:i + _CHUNK]) for i in range(0, len(words.windows), _CHUNK)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        """The likelihood of label 1 for each text."""
        out = [np.zeros(0)]
        for lo, hi in text_blocks(texts):
            words = Words.of(texts[lo:hi])
            top = np.maximum.reduceat(self.outputs(words, self.gates(self.inputs(words))), words.window_starts[:-1])
            out.append(_sigmoid(self.slope * top.astype(float) + self.offset))
        return np.concatenate(out)

    def gradient(self, x: np.ndarray, windows: np.ndarray, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradient of the network and of each word's input, for the windows last run forward with ``keep``."""
        p, trace = self.p, self.trace
        share, values, states = trace["share"], trace["values"], trace["states"]
        pooled = (share * values).sum(axis=0)
        d_marks = share * (values - pooled) * error
        d_values = share * error
        d = {k: np.zeros_like(p[k]) for k in _NETWORK}
        d["bias"][0] = error.sum()
        d["out"] = np.einsum("tn,tdnh->dh", d_values, states)
        d["attend"] = np.einsum("tn,tdnh->dh", d_marks, states)
        d_states = d_values[:, None, :, None] * p["out"][None, :, None] + d_marks[:, None, :, None] * p["attend"][None, :, None]
        d_inputs = np.zeros((WINDOW, *windows.shape[:1], x.shape[1]), np.float32)
        carried = np.zeros_like(trace["steps"][0][0])
        for t in range(WINDOW - 1, -1, -1):
            before, z, r, new, u = trace["steps"][t]
            carried = carried + np.stack((d_states[t, 0], d_states[WINDOW - 1 - t, 1]))
            d_new = carried * (1 - z) * (1 - new ** 2)
            d_z = carried * (before - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_gate = np.concatenate((d_z, d_r, d_new), axis=2)
            d_recur = np.concatenate((d_z, d_r, d_new * r), axis=2)
            d["recur"] += before.transpose(0, 2, 1) @ d_recur
            d["gate"] += d_gate.sum(axis=1)
            for way, at in ((0, t), (1, WINDOW - 1 - t)):
                d["input"][way] += x[windows[:, at]].T @ d_gate[way]
                d_inputs[at] += d_gate[way] @ p["input"][way].T
            carried = carried * z + d_recur @ p["recur"].transpose(0, 2, 1)
        return d, d_inputs

    def learn(self, words: Words, windows: np.ndarray, d_inputs: np.ndarray, spread: dict[str, np.ndarray], rate: float) -> None:
        """Move the embeddings of the windows' words; ``spread`` sums their squared gradients."""
        found, numbers = np.unique(windows.T, return_inverse=True)
        d_x = np.zeros((len(found), 2 * _WIDTH), np.float32)
        np.add.at(d_x, numbers.ravel(), d_inputs.reshape(-1, 2 * _WIDTH))
        found, d_x = found[found > 0] - 1, d_x[found > 0]
        begins = words.subword_starts[found]
        sizes = words.subword_starts[found + 1] - begins
        at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        parts = np.repeat(d_x[:, _WIDTH:] / np.sqrt(sizes)[:, None], sizes, axis=0)
        for name, buckets, d in (("word", words.buckets[found], d_x[:, :_WIDTH]), ("subword", words.subwords[at], parts)):
            rows, numbers = np.unique(buckets, return_inverse=True)
            total = np.zeros((len(rows), _WIDTH), np.float32)
            np.add.at(total, numbers, d)
            spread[name][rows] += total ** 2
            self.p[name][rows] -= rate * total / (np.sqrt(spread[name][rows]) + 1e-6)


def _start(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"word": (_WORDS, _WIDTH), "subword": (_SUBWORDS, _WIDTH), "input": (2, 2 * _WIDTH, 3 * _STATE),
              "recur": (2, _STATE, 3 * _STATE), "gate": (2, 3 * _STATE), "attend": (2, _STATE), "out": (2, _STATE), "bias": (1,)}
    scale = {"word": 0.05, "subword": 0.05, "gate": 0.0, "bias": 0.0}
    return {k: rng.normal(0, scale.get(k, 0.35), s).astype(np.float32) for k, s in shapes.items()}


def _association(features: list[np.ndarray], buckets: int, toxic: np.ndarray) -> np.ndarray:
    """By how many standard deviations each feature stands in more toxic texts than its frequency suggests."""
    seen = np.zeros((2, buckets), np.float32)
    for found, label in zip(features, toxic, strict=True):
        seen[int(label), np.unique(found)] += 1
    expected = seen.sum(axis=0) * toxic.mean()
    return np.clip((seen[1] - expected) / np.sqrt(expected + 1) / 2, -2, 4)


def train(sample: pd.DataFrame, seed: int = 4) -> ToxicityModel:
    """Fit (text, label) rows in a fixed number of steps, each with as many toxic texts as others.

    Rows with fewer than two labels give a model that scores every text alike.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(_start(rng))
    toxic = sample["label"].to_numpy(float)
    if len(set(toxic)) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        model.slope, model.offset = 0.0, float(np.log(share / (1 - share)))
        return model
    texts = sample["text"].tolist()
    # The first input of a word and a subword starts as what the sample says of it alone.
    each = [Words.of([t]) for t in texts]
    model.p["word"][:, 0] = _association([w.buckets for w in each], _WORDS, toxic)
    model.p["subword"][:, 0] = _association([w.subwords for w in each], _SUBWORDS, toxic)
    groups = [np.flatnonzero(toxic == k) for k in (0, 1)]
    mean = {k: np.zeros_like(model.p[k]) for k in _NETWORK}
    spread = {k: np.zeros_like(v) for k, v in model.p.items()}
    for step in range(1, _STEPS + 1):
        batch = np.concatenate([rng.choice(g, _BATCH // 2) for g in groups])
        words = Words.of([texts[i] for i in batch])
        x = model.inputs(words)
        gates = model.gates(x)
        top = model.outputs(words, gates)
        best = np.array([a + top[a:b].argmax() for a, b in zip(words.window_starts[:-1], words.window_starts[1:], strict=True)])
        windows = words.windows[best]
        error = (_sigmoid(model.forward(gates, windows, keep=True)) - toxic[batch]).astype(np.float32) / _BATCH
        gradient, d_inputs = model.gradient(x, windows, error)
        model.learn(words, windows, d_inputs, spread, 0.1)
        for k, g in gradient.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            rate = _RATE * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * (1 - step / (_STEPS + 1))
            model.p[k] -= rate * mean[k] / (np.sqrt(spread[k]) + 1e-8)
    model.trace = {}
    scores = model.score(texts)
    _calibrate(model, np.log(scores / (1 - scores)), toxic)
    return model


def _calibrate(model: ToxicityModel, outputs: np.ndarray, toxic: np.ndarray) -> None:
    """Fit the likelihood's line on the sample by Newton steps, both labels weighing alike."""
    x = np.stack((outputs, np.ones(len(outputs))), axis=1)
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    line = np.array([1.0, 0.0])
    for _ in range(20):
        chance = _sigmoid(x @ line)
        slope = x.T @ (weight * (chance - toxic)) + 0.5 * (line - (1, 0))
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 0.5 * np.eye(2)
        line = line - np.linalg.solve(curve, slope)
    model.slope, model.offset = map(float, line)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, 0 to 1, to the documents, from all windows of the whole text.

    Null texts count as empty ones.  An existing column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))
    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, by a network trained on four of five folds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(fold(5) != 0)
    model = fit_in_task(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), SAMPLE_PER_LABEL), train)
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
