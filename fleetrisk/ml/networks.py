"""Feed-forward networks of several shapes, fitted in the same passes over the rows.

A fit that asks the cluster for every gradient runs thousands of tiny jobs.
Here each task makes some passes of Adam (Kingma and Ba, 2015) over its own
rows for all networks, and their parameters are averaged over the tasks by rows
before the next passes (McMahan et al., 2017). With rows in one partition this
is plain Adam in one job. Only parameters leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes after which tasks average their parameters, and a network's gain is judged.
PASSES_PER_ROUND = 10
ROWS_PER_STEP = 200
STEP_SIZE, KEEP_MEAN, KEEP_SQUARE = 0.001, 0.9, 0.999
#: A network is done when its loss falls by less than this in a round.
LEAST_GAIN = 1e-4


def layer_views(flat: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (inputs x outputs) and offsets of each layer within the flat parameters."""
    views, at = [], 0
    for n_in, n_out in pairwise(layers):
        end = at + n_in * n_out
        views.append((flat[at:end].reshape(n_in, n_out), flat[end:end + n_out]))
        at = end + n_out
    return views


def first_parameters(layers: list[int], seed: int) -> np.ndarray:
    """Random weights in the range that suits sigmoid units (Glorot and Bengio, 2010), and zero offsets."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(layers)), np.float32)
    for weights, _ in layer_views(flat, layers):
        bound = 4 * math.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-bound, bound, weights.shape)
    return flat


def loss_and_gradient(flat: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of a network with sigmoid hidden units and a softmax output, and its gradient."""
    views, values = layer_views(flat, layers), [x]
    for weights, offsets in views[:-1]:
        values.append(0.5 + 0.5 * np.tanh(0.5 * (values[-1] @ weights + offsets)))
    out = values[-1] @ views[-1][0] + views[-1][1]
    out -= out.max(axis=1, keepdims=True)
    error = np.exp(out)
    total = error.sum(axis=1, keepdims=True)
    own = np.arange(len(y)), y
    loss = float((np.log(total[:, 0]) - out[own]).mean())
    error /= total
    error[own] -= 1
    error /= len(y)
    gradient = np.empty_like(flat)
    for (weights, _), (d_weights, d_offsets), value in zip(views[::-1], layer_views(gradient, layers)[::-1], values[::-1]):
        d_weights[:], d_offsets[:] = value.T @ error, error.sum(axis=0)
        error = (error @ weights.T) * value * (1 - value)
    return loss, gradient


def adam_passes(state: np.ndarray, steps: float, layers: list[int], x: np.ndarray, y: np.ndarray, passes: int,
                rng: np.random.Generator) -> tuple[np.ndarray, float, float]:
    """Parameters with their mean and squared gradients after up to ``passes`` passes, the steps made so far, and the lowest loss of a pass."""
    (flat, mean, square), lowest, before = state.copy(), math.inf, math.inf
    for made in range(passes):
        if made and made % PASSES_PER_ROUND == 0:
            if made > PASSES_PER_ROUND and before - lowest < LEAST_GAIN:
                break
            before = lowest
        order, loss = rng.permutation(len(y)), 0.0
        for rows in np.array_split(order, -(-len(y) // ROWS_PER_STEP)):
            part, gradient = loss_and_gradient(flat, layers, x[rows], y[rows])
            loss, steps = loss + part * len(rows) / len(y), steps + 1
            mean += (1 - KEEP_MEAN) * (gradient - mean)
            square += (1 - KEEP_SQUARE) * (gradient * gradient - square)
            size = STEP_SIZE * math.sqrt(1 - KEEP_SQUARE ** steps) / (1 - KEEP_MEAN ** steps)
            flat -= size * mean / (np.sqrt(square) + 1e-8)
        lowest = min(lowest, loss)
    return np.stack([flat, mean, square]), steps, lowest


def _after_passes(rows: DataFrame, networks: dict[int, tuple[list[int], np.ndarray, float]], passes: int, seed: int) -> dict[int, tuple[np.ndarray, float, float]]:
    """State, steps and loss per network after every task's passes over its own rows, averaged by rows."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).flatten().to_numpy()) for b in batches if b.num_rows]
        if not held:
            return
        y = np.concatenate([labels for labels, _ in held])
        x = np.concatenate([values for _, values in held]).reshape(len(y), -1)
        order = np.lexsort((y, *x.T))  # shuffled rows arrive in any order
        x, y, task = x[order], y[order], TaskContext.get().partitionId()
        for number, (layers, state, steps) in networks.items():
            state, steps, loss = adam_passes(state, steps, layers, x, y, passes, np.random.default_rng((seed, task)))
            yield pa.RecordBatch.from_pylist([{"network": number, "n": len(y), "steps": steps, "loss": loss, "state": state.tobytes()}])

    found = {number: [] for number in networks}
    made = rows.mapInArrow(fit, "network long, n long, steps double, loss double, state binary")
    for r in made.collect():
        found[r["network"]].append((np.frombuffer(r["state"], np.float32).reshape(3, -1), r["steps"], r["loss"], r["n"]))
    return {number: _mean_by_rows(parts) for number, parts in found.items() if parts}


def _mean_by_rows(parts: list[tuple]) -> tuple[np.ndarray, float, float]:
    total = sum(n for *_, n in parts)
    state, steps, loss = (sum(part[k] * (part[-1] / total) for part in parts) for k in range(3))
    return state.astype(np.float32), steps, loss


def fit_parameters(rows: DataFrame, shapes: list[list[int]], passes: int, seed: int) -> list[np.ndarray]:
    """Parameters of one network per list of layer sizes, after up to ``passes`` passes over the rows.

    ``rows`` has an integer class and an array of floats, in this order, and
    should be persisted. Every task holds the rows of its partition.
    """
    first = [first_parameters(layers, seed) for layers in shapes]
    fitted = [(np.stack([flat, np.zeros_like(flat), np.zeros_like(flat)]), 0.0, math.inf) for flat in first]
    going = set(range(len(shapes)))
    together = passes if rows.rdd.getNumPartitions() == 1 else PASSES_PER_ROUND  # one task has nothing to average with
    for made in range(0, passes, together):
        networks = {k: (shapes[k], *fitted[k][:2]) for k in sorted(going)}
        after = _after_passes(rows, networks, min(together, passes - made), seed + made)
        going = {k for k, (_, _, loss) in after.items() if fitted[k][2] - loss >= LEAST_GAIN}
        for k, state in after.items():
            fitted[k] = state
        if not going:
            break
    return [state[0] for state, _, _ in fitted]


class NetworkClassifier(MultilayerPerceptronClassifier):
    """Spark's perceptron with its parameters, but fitted by `fit_parameters`; candidates share their passes."""

    def fitMultiple(self, dataset: DataFrame, paramMaps):
        candidates = [self.copy(p) for p in paramMaps]
        rows = dataset.select(F.col(self.getLabelCol()).cast("int"), vector_to_array(self.getFeaturesCol(), "float32"))
        fitted = fit_parameters(rows, [c.getLayers() for c in candidates], self.getMaxIter(), self.getSeed())
        return iter([(k, c._model(dataset, flat)) for k, (c, flat) in enumerate(zip(candidates, fitted))])

    def _fit(self, dataset: DataFrame):
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _model(self, dataset: DataFrame, flat: np.ndarray):
        """Spark's model of fitted parameters: a fit without iterations keeps them, and takes only the columns from its one row."""
        start = self.copy({self.initialWeights: Vectors.dense(flat.astype(float)), self.maxIter: 0})
        return super(NetworkClassifier, start)._fit(dataset.limit(1))
