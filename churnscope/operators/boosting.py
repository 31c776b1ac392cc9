"""Gradient-boosted trees on small frames, many fits at a time.

Tuning needs dozens of fits on a few thousand rows each, where a distributed
fit spends its time on starting jobs.  Here each fit is one Spark task that
grows its trees on histograms and returns them as small arrays; Spark then scores
all held-out rows with them.  The boosting follows MLlib's classifier (log
loss on labels of -1 and 1, a first tree of weight 1, splits by variance), so
parameters chosen here suit the final MLlib fit.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
JOINT_CELLS = 1024  # as many sums for each node of a deep level still fit into the processor's cache


def bin_edges(values: np.ndarray, bins: int = MAX_BINS) -> np.ndarray:
    """Split points between the distinct values, or at equal row counts if these are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= bins:
        return middles
    share = np.cumsum(counts)[:-1] * bins / counts.sum()
    return middles[np.flatnonzero(np.diff(np.floor(share), prepend=0) > 0)][:bins - 1]


def _column_groups(bins: np.ndarray) -> list[list[int]]:
    """Columns dealt into few groups, each with at most ``JOINT_CELLS`` combinations of bins."""
    groups: list[list[int]] = []
    for column in np.argsort(-bins, kind="stable"):
        for group in groups:
            if bins[group].prod() * bins[column] <= JOINT_CELLS:
                group.append(int(column))
                break
        else:
            groups.append([int(column)])
    return groups


class _Histograms:
    """Sums of weights and weighted targets by node, column and bin, for one tree level after another.

    Of each pair of sibling nodes only the one with fewer rows is added up; the other is
    what is left of their parent.  Most columns have a few bins only, so rows are added up by
    the combined bins of several columns at once, and each column's sums are taken from those.
    """

    def __init__(self, binned: np.ndarray, weight: np.ndarray):
        self.binned, self.weight, self.groups = binned, weight, []
        bins = binned.max(axis=1).astype(np.int64) + 1
        for group in _column_groups(bins):
            shape = tuple(bins[group])
            cells = np.array(np.unravel_index(np.arange(np.prod(shape)), shape))
            places = np.concatenate([column * MAX_BINS + np.arange(bins[column]) for column in group])
            belongs = np.concatenate([own == np.arange(n)[:, None] for own, n in zip(cells, shape, strict=True)])
            self.groups.append((np.ravel_multi_index(tuple(binned[group]), shape).astype(np.int32), places, belongs.T.astype(float)))

    def _sums(self, node: np.ndarray, rows: np.ndarray | slice, nodes: int) -> np.ndarray:
        weight, product = self.weight[rows], self.product[rows]
        sums = np.zeros((2, nodes, len(self.binned) * MAX_BINS))
        for joint, places, belongs in self.groups:
            cell = node * len(belongs) + joint[rows]
            for kind, values in enumerate((weight, product)):
                sums[kind][:, places] = np.bincount(cell, values, nodes * len(belongs)).reshape(nodes, -1) @ belongs
        return sums.reshape(2, nodes, -1, MAX_BINS)

    def root(self, product: np.ndarray) -> np.ndarray:
        self.product = product
        self.last = self._sums(np.zeros(len(product), np.int64), slice(None), 1)
        return self.last

    def children(self, node: np.ndarray) -> np.ndarray:
        parents = self.last.shape[1]
        fewer = np.bincount(node, minlength=2 * parents).reshape(-1, 2).argmin(axis=1)
        rows = np.flatnonzero((node & 1) == fewer[node >> 1])
        small = self._sums(node[rows] >> 1, rows, parents)
        both, at = np.empty((2, 2 * parents, *small.shape[2:])), np.arange(parents) * 2
        both[:, at + fewer], both[:, at + 1 - fewer] = small, self.last - small
        self.last = both
        return both


def _grow(histograms: _Histograms, target: np.ndarray, depth: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """One regression tree: per level the split of each node, the leaves' values, and each row's leaf."""
    binned, weight = histograms.binned, histograms.weight
    rows, product = np.arange(len(target)), weight * target
    node = np.zeros(len(target), np.int64)
    levels = []
    for level in range(depth):
        nodes = 1 << level
        total, summed = histograms.children(node) if level else histograms.root(product)
        left, left_sum = total.cumsum(axis=2), summed.cumsum(axis=2)
        all_, all_sum = left[:, :, -1:], left_sum[:, :, -1:]
        right = all_ - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum ** 2 / left + (all_sum - left_sum) ** 2 / right - all_sum ** 2 / all_
        gain = np.where((left > 1e-9) & (right > 1e-9), gain, 0).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        feature, cut = best // MAX_BINS, best % MAX_BINS
        cut = np.where(gain[np.arange(nodes), best] > 1e-9, cut, MAX_BINS)  # else all rows go left
        levels.append((feature, cut))
        node = node * 2 + (binned.take((feature * len(target)).take(node) + rows) > cut.take(node))
    total = np.bincount(node, weight, 1 << depth)
    leaves = np.bincount(node, product, 1 << depth) / np.maximum(total, 1e-12)
    return levels, leaves, node


@dataclass
class Ensemble:
    """Boosted trees of one depth as small arrays, which score rows anywhere.

    Each tree has the feature and limit of every inner node, level by level, and
    its leaves' values.  Rows above a node's limit go right.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def staged_margins(self, x: np.ndarray, stages: Collection[int]) -> dict[int, np.ndarray]:
        """Margins of the rows after each number of trees in ``stages``; above 0 is class 1."""
        rows, total, out = np.arange(len(x)), np.zeros(len(x)), {}
        depth = self.leaves.shape[1].bit_length() - 1
        for number, (features, limits, leaves) in enumerate(zip(self.features, self.limits, self.leaves, strict=True), 1):
            node = np.zeros(len(x), np.int64)
            for level in range(depth):
                at = (1 << level) - 1 + node
                node = node * 2 + (x[rows, features[at]] > limits[at])
            total = total + leaves[node]
            if number in stages:
                out[number] = total
        return out


def grow_ensemble(x: np.ndarray, label: np.ndarray, trees: int, depth: int, rate: float, weight: float) -> Ensemble:
    """Boost ``trees`` trees on the rows, those of class 1 weighing ``weight``."""
    edges = [bin_edges(column) for column in x.T]
    limits = np.full((x.shape[1], MAX_BINS + 1), np.inf)
    for row, values in zip(limits, edges, strict=True):
        row[:len(values)] = values
    binned = np.stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(edges, x.T, strict=True)])
    sign, histograms = 2.0 * label - 1, _Histograms(binned, np.where(label == 1, float(weight), 1.0))
    margin, grown = np.zeros(len(x)), []
    for tree in range(trees):
        target = 4 * sign / (1 + np.exp(2 * sign * margin)) if tree else sign
        levels, leaves, node = _grow(histograms, target, depth)
        leaves = leaves * (rate if tree else 1.0)
        margin = margin + leaves[node]
        features, cuts = (np.concatenate(part) for part in zip(*levels, strict=True))
        grown.append((features, limits[features, cuts], leaves))
    return Ensemble(*(np.stack(part) for part in zip(*grown, strict=True)))


def staged_margins(x: np.ndarray, label: np.ndarray, wanted: np.ndarray, stages: Sequence[int], depth: int,
                   rate: float, weight: float) -> dict[int, np.ndarray]:
    """Margins of the ``wanted`` rows by trees grown on ``x``, after each number of trees in ``stages``."""
    return grow_ensemble(x, label, max(stages), depth, rate, weight).staged_margins(wanted, stages)


def _rows_by_fold(frames: Sequence[DataFrame]) -> DataFrame:
    parts = [frame.select(F.lit(number).alias("fold"), F.col("label").cast("int").alias("label"),
                          vector_to_array("features").alias("features")) for number, frame in enumerate(frames)]
    return reduce(DataFrame.unionByName, parts)


def fit_folds(frames: Sequence[DataFrame], params: list[dict], groups: list[list[int]]) -> dict[tuple[int, int], Ensemble]:
    """The ensemble of each (fold, group) on the fold's training frame; each fit is one task.

    Only the trees come back: their number follows the grid, not the rows.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, frame in pd.concat([pd.DataFrame({"task": []}), *batches]).groupby("task"):
            p = [params[i] for i in groups[int(frame["job"].iloc[0])]]
            # A fixed row order makes the sums, and so the trees, the same in every run.
            x, truth = np.stack(frame["features"].to_numpy()), frame["label"].to_numpy().astype(int)
            order = np.lexsort((*x.T, truth))
            grown = grow_ensemble(x[order], truth[order], max(q["trees"] for q in p), p[0]["depth"], p[0]["rate"], p[0]["weight"])
            yield pd.DataFrame({"fold": frame["fold"].iloc[:1], "job": frame["job"].iloc[:1], "trees": [pickle.dumps(grown)]})

    jobs = _rows_by_fold(frames).withColumn("job", F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))))
    jobs = jobs.withColumn("task", (F.col("job") * len(frames) + F.col("fold")).cast("int"))
    # Grouping by hash instead would put several fits into one task and leave cores idle.
    spread = jobs.repartitionById(len(groups) * len(frames), "task")
    fitted = spread.mapInPandas(fit, "fold int, job int, trees binary")
    return {(r.fold, r.job): pickle.loads(r.trees) for r in fitted.collect()}


def fold_recalls(folds: Sequence[tuple[DataFrame, DataFrame]], params: list[dict], groups: list[list[int]]) -> list[float]:
    """Mean class-1 recall of each parameter combination over the (train, validation) frames.

    The frames have ``features`` and ``label``.  ``groups`` lists combinations that
    differ in their number of trees only; one fit serves them all.  Every
    validation row of class 1 is scored, in as many tasks as its table has.
    """
    ensembles = fit_folds([train for train, _ in folds], params, groups)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for fold, rows in batch.groupby("fold"):
                x = np.stack(rows["features"].to_numpy())
                for job, combinations in enumerate(groups):
                    if (fold, job) in ensembles:
                        margins = ensembles[fold, job].staged_margins(x, {params[i]["trees"] for i in combinations})
                        out += [(fold, i, len(x), int((margins[params[i]["trees"]] >= 0).sum())) for i in combinations]
            yield pd.DataFrame(out, columns=["fold", "combination", "churned", "found"])

    churned = _rows_by_fold([valid for _, valid in folds]).where("label = 1")
    counts = churned.mapInPandas(count, "fold int, combination int, churned long, found long")
    recalls = [0.0] * len(params)
    for r in counts.groupBy("fold", "combination").agg((F.sum("found") / F.sum("churned")).alias("recall")).collect():
        recalls[r.combination] += r.recall / len(folds)
    return recalls
