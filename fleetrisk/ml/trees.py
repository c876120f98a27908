"""Gradient-boosted trees for two classes, fitted in one job.

A fit that asks the cluster for every level of every tree runs hundreds of tiny
jobs, which take far longer than their work when there are few rows. Here one
task keeps the rows of one partition for the whole fit, cut into bins, and
chooses the splits that Spark ML's boosted trees would choose.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32


@dataclasses.dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth, one per row: each node's feature and highest value that goes left, and the leaves' log-odds."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, rows = np.arange(len(self.leaves)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.cuts.shape[1].bit_length()):
            node = 2 * node + 2 - (x[rows, self.features[trees, node]] <= self.cuts[trees, node])
        return self.leaves[trees, node - self.cuts.shape[1]].sum(axis=1)

    def prob(self, x: DataFrame, out: str) -> DataFrame:
        """Add the class-1 probability of the feature array ``_x`` as ``out``."""

        @F.pandas_udf("double")
        def odds(arrays: pd.Series) -> pd.Series:
            return pd.Series(self.log_odds(np.vstack(arrays.to_numpy())) if len(arrays) else [], dtype=float)

        return x.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-odds("_x"))))

    def to_lists(self) -> dict[str, list]:
        return {name: values.tolist() for name, values in vars(self).items()}

    @classmethod
    def from_lists(cls, lists: dict[str, list]) -> BoostedTrees:
        return cls(**{name: np.array(values) for name, values in lists.items()})


def _candidate_cuts(values: np.ndarray) -> np.ndarray:
    """Values between neighbouring ones that part the rows evenly; all of them if there are few. Padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(between) >= BINS:
        stride, below, chosen = len(values) / BINS, np.cumsum(counts), []
        for k, (before, after) in enumerate(zip(below[:-1], below[1:])):
            target = stride * (len(chosen) + 1)
            if abs(before - target) < abs(after - target):
                chosen.append(k)
        between = between[chosen]
    return np.pad(between, (0, BINS - 1 - len(between)), constant_values=np.inf)


def _best_splits(sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bin and gain of every node's best split, from sums and row counts by node, feature and bin."""
    left, n_left = sums.cumsum(axis=2), counts.cumsum(axis=2)
    whole, n = left[..., -1:], n_left[..., -1:]
    left, n_left = left[..., :-1], n_left[..., :-1]
    right, n_right = whole - left, n - n_left
    gain = left ** 2 / np.maximum(n_left, 1) + right ** 2 / np.maximum(n_right, 1) - whole ** 2 / np.maximum(n, 1)
    gain[(n_left == 0) | (n_right == 0)] = 0
    flat = gain.reshape(len(gain), -1)
    return *np.divmod(flat.argmax(axis=1), BINS - 1), flat.max(axis=1)


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, step: float) -> BoostedTrees:
    """Trees fitted one after another, each to what the earlier ones leave unexplained (Friedman, 2001)."""
    (n, d), inner = x.shape, 2 ** depth - 1
    between = np.stack([_candidate_cuts(x[:, k]) for k in range(d)])
    bins = np.stack([np.searchsorted(between[k], x[:, k]) for k in range(d)], axis=1)
    slots, rows = bins + np.arange(d) * BINS, np.arange(n)
    features, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    sign, odds = 2.0 * y - 1, np.zeros(n)
    for tree in range(trees):
        target = 4 * sign / (1 + np.exp(sign * odds)) if tree else sign
        node = np.zeros(n, np.int64)
        for level in range(depth):
            at, shape = (slots + node[:, None] * (d * BINS)).ravel(), (2 ** level, d, BINS)
            sums, counts = (np.bincount(at, v, math.prod(shape)).reshape(shape) for v in (np.repeat(target, d), None))
            feature, cut, gain = _best_splits(sums, counts)
            cut = np.where(gain > 1e-12, cut, BINS)  # without a gain all rows go left
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            features[tree, here] = feature
            cuts[tree, here] = np.where(cut < BINS, between[feature, np.minimum(cut, BINS - 2)], np.inf)
            node = 2 * node + (bins[rows, feature[node]] > cut[node])
        means = np.bincount(node, target, inner + 1) / np.maximum(np.bincount(node, minlength=inner + 1), 1)
        leaves[tree] = 2 * means * (step if tree else 1)
        odds += leaves[tree, node]
    return BoostedTrees(features, cuts, leaves)


def fit_trees(rows: DataFrame, trees: int, depth: int, step: float) -> BoostedTrees:
    """Boosted trees for an integer ``label`` (0 or 1) and the feature array ``_x``; one task holds all rows."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).flatten().to_numpy()) for b in batches if b.num_rows]
        y = np.concatenate([labels for labels, _ in held])
        x = np.concatenate([values for _, values in held]).reshape(len(y), -1)
        order = np.lexsort((y, *x.T))  # shuffled rows arrive in any order
        fitted = boost(x[order], y[order], trees, depth, step)
        yield pa.RecordBatch.from_pylist([{name: values.ravel().tolist() for name, values in vars(fitted).items()}])

    made = rows.select("label", "_x").coalesce(1).mapInArrow(fit, "features array<long>, cuts array<double>, leaves array<double>").first()
    return BoostedTrees(*[np.array(made[name]).reshape(trees, -1) for name in ("features", "cuts", "leaves")])
