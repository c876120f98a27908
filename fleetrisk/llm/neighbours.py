"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is joined to a graph of near neighbours, which
is cut into parts of equal size with few edges between them. A softmax
classifier learns which part a vector's neighbours lie in. It places every
vector of the index in its most probable part and sends a query to the few
most probable ones, where exact cosines rank the candidates. How many those are
follows from the recall of held-out vectors: clustered vectors need one or two
parts, vectors without any structure most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetrisk.llm.store import saved, work_folder


@dataclass(frozen=True)
class PartitionRules:
    """``sample`` vectors at most fit the parts; a part should hold about ``part_rows`` vectors of the index.

    Of the sample, ``held_out`` vectors test how many parts must be visited to
    find a share ``recall`` of their neighbours. A part is searched in blocks
    of ``block_rows`` vectors, so a crowded part is spread over tasks.
    """

    sample: int = 4096
    part_rows: int = 4096
    max_parts: int = 256
    links: int = 10
    held_out: int = 512
    recall: float = 0.95
    block_rows: int = 8192
    rounds: int = 200
    seed: int = 11


def _near(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each unit vector."""
    k, found = min(k, len(vectors) - 1), []
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _halve(edges: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph in two equal halves at the median of its slowest-mixing vector."""
    a, b = edges
    degree = np.maximum(np.bincount(a, minlength=n) + np.bincount(b, minlength=n), 1)
    x = rng.standard_normal(n)
    for _ in range(60):
        x -= (x * degree).sum() / degree.sum()
        x = (x + (np.bincount(a, x[b], n) + np.bincount(b, x[a], n)) / degree) / 2
        x /= np.abs(x).max() or 1
    half = np.zeros(n, bool)
    half[np.argsort(x, kind="stable")[n // 2:]] = True
    return half


def balanced_parts(near: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Part of every node of a neighbour graph, by repeated halving; ``parts`` is a power of two."""
    n, rng = len(near), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(n), near.shape[1]), near.ravel()
    part, size = np.zeros(n, np.int64), 1
    while size < parts:
        halves = np.zeros(n, np.int64)
        for p in range(size):
            own = np.flatnonzero(part == p)
            place = np.full(n, -1)
            place[own] = np.arange(len(own))
            inside = (place[a] >= 0) & (place[b] >= 0)
            halves[own] = _halve((place[a[inside]], place[b[inside]]), len(own), rng)
        part, size = 2 * part + halves, 2 * size
    return part


def fit_router(vectors: np.ndarray, rules: PartitionRules, parts: int) -> np.ndarray:
    """Weights of a softmax classifier from unit vectors (and a constant) to parts.

    Each vector's target is how its neighbours and itself are spread over the parts.
    """
    near = _near(vectors, rules.links)
    part = balanced_parts(near, parts, rules.seed)
    target = np.zeros((len(vectors), parts))
    for column in (np.arange(len(vectors)), *near.T):
        target[np.arange(len(vectors)), part[column]] += 1 / (near.shape[1] + 1)
    x = np.c_[vectors, np.ones(len(vectors))]
    weights, mean, square = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, rules.rounds + 1):  # Adam on the cross entropy
        gradient = x.T @ (_softmax(x @ weights) - target) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def visits_needed(vectors: np.ndarray, held_out: np.ndarray, weights: np.ndarray, rules: PartitionRules) -> int:
    """Parts to visit so that held-out vectors find enough of their nearest sample vectors.

    Neighbours in the whole index are nearer than those in a sample, so the
    index is searched at least as well.
    """
    near = np.argsort(-(held_out @ vectors.T), axis=1)[:, :5]
    part = np.argmax(np.c_[vectors, np.ones(len(vectors))] @ weights, axis=1)
    order = np.argsort(-(np.c_[held_out, np.ones(len(held_out))] @ weights), axis=1)
    turn = np.argsort(order, axis=1)  # when each part is visited
    return int(np.quantile(np.take_along_axis(turn, part[near], 1), rules.recall, method="higher")) + 1


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def _units(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision; scaling by the largest component first keeps huge and tiny ones exact."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", rules: PartitionRules = PartitionRules()) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id, and
    a query never finds its own id. Both tables have the two columns named,
    others are ignored. Vectors that `usable` refuses, those of another length
    than most and rows without an id take no part. Equal vectors are searched
    once: of each, the ``k`` + 1 smallest ids stand for all, as no more can be
    among the nearest.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "neighbours")

    def clean(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return own.where(F.col("id").isNotNull() & usable(F.col("vector")))

    size = clean(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    right = F.size("vector") == size["size"]
    by_vector = Window.partitionBy("vector").orderBy("id")
    few = clean(vectors).where(right).distinct().withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    index = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    index = saved(index, f"{folder}/vectors")
    n = index.count()
    parts = 1 << max(0, min(int(np.log2(rules.max_parts)), round(np.log2(max(n / rules.part_rows, 1)))))
    sample = index.orderBy(F.xxhash64("vector")).limit(rules.sample).select("vector").toPandas() if parts > 1 else None
    weights, visits = np.zeros((size["size"] + 1, 1)), 1
    if parts > 1:
        known, held_out = np.split(_units(sample["vector"]), [-rules.held_out])
        weights = fit_router(known, rules, parts)
        visits = visits_needed(known, held_out, weights, rules)

    def route(visits: int):
        @pandas_udf("array<int>")
        def probable(own: pd.Series) -> pd.Series:
            scores = np.c_[_units(own), np.ones(len(own))] @ weights
            return pd.Series(list(np.argsort(-scores, axis=1, kind="stable")[:, :visits].astype(np.int32)))

        return probable("vector")

    placed = saved(index.withColumn("part", route(1)[0]), f"{folder}/index")
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / rules.block_rows).cast("int").alias("blocks"))
    stored = placed.join(F.broadcast(blocks), "part").withColumn("block", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
    asked = clean(queries).where(right).distinct()
    sent = asked.select("vector").distinct().withColumn("part", F.explode(route(visits)))
    sent = sent.join(F.broadcast(blocks), "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asking) and len(held):
            there, ids = _units(held["vector"]), held["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            for at in range(0, len(asking), 256):
                some = asking.iloc[at:at + 256]
                scores = _units(some["vector"]) @ there.T
                for vector, own in zip(some["vector"], scores):
                    least = np.partition(own, -min(k + 1, len(own)))[-min(k + 1, len(own))]
                    near = np.flatnonzero(own >= least)
                    near = near[np.lexsort((first[near], -own[near]))]
                    rows += [(vector, int(i), float(own[c])) for c in near for i in ids[c]]
        return pd.DataFrame(rows, columns=["vector", "vec_id", "score"])

    keys = ["part", "block"]
    found = sent.select(*keys, "vector").groupBy(*keys).cogroup(stored.select(*keys, "vector", "ids").groupBy(*keys)).applyInPandas(search, "vector array<double>, vec_id long, score double")
    best = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    ranks = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id")
    paired = asked.withColumnRenamed("id", "query_id").join(found, "vector").where("vec_id != query_id")
    ranked = paired.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
