"""Preprocessing arithmetic and model behaviour on small made-up rows."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.ml import models as mo
from fleetrisk.ml.preprocess import Preprocessor, exact_medians, top_value


def test_exact_medians_of_skewed_columns(spark):
    n = 6000
    columns = {
        "spread": [float((i * 7919) % n) for i in range(n)],
        "tied": [0.0 if i % 10 else float(i) for i in range(n)],
        "two": [float(i < n // 2) for i in range(n)],
        "tiny": [10.0 ** -(i % 300) for i in range(n)],
        "gaps": [None if i % 3 else math.nan if i % 2 else -float(i) ** 5 for i in range(n)],
        "absent": [None] * n,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(7)
    want = {c: statistics.median(kept) if (kept := [x for x in v if x is not None and not math.isnan(x)]) else None for c, v in columns.items()}
    for most_sorted, accuracy in ((100_000, 10_000), (20, 10_000), (1, 10)):
        assert exact_medians(df, list(columns), accuracy, most_sorted) == want


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"]) == {"x": 2.5}
    big = spark.range(0, 100001).select((F.col("id") * 3 % 100003).cast("double").alias("x"))
    vals = sorted(r.x for r in big.collect())
    assert exact_medians(big, ["x"])["x"] == vals[len(vals) // 2]


def test_scaling_uses_population_sd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    pre = Preprocessor(["x"], [], {"x": 2.5}, {"x": 4.0}, {"x": math.sqrt(12.5)}, {}, {})
    got = [r[0] for r in df.select(pre.scaled("x")).collect()]
    assert got == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6)


def test_mode_and_one_hot(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "c string")
    assert top_value(fit, "c") == "a"
    pre = Preprocessor([], ["c"], {}, {}, {}, {"c": "a"}, {"c": ["a", "b"]})
    rows = spark.createDataFrame([(None,), ("b",), ("z",)], "c string").select(pre.one_hot("c")).collect()
    assert [r[0] for r in rows] == [[1, 0], [0, 1], [0, 0]]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    got = {r.label: r.weight for r in mo.balanced_weights(df).collect()}
    assert got == pytest.approx({0: 2 / 3, 1: 2.0})


def _train(spark, rows):
    from pyspark.ml.functions import array_to_vector
    df = spark.createDataFrame(rows, "label int, x array<double>")
    return df.withColumn("_x", F.col("x")).withColumn("features", array_to_vector("x")).withColumn(
        "_row", F.xxhash64("x", F.monotonically_increasing_id()))


def test_naive_bayes_uses_plain_prior(spark):
    train = _train(spark, [(0, [0.0]), (0, [0.0]), (0, [0.0]), (1, [1.0])])
    model, shift = mo.fit_nb(train)
    got = [r.p for r in mo.nb_prob(model, shift, train, "p").orderBy("x").select("x", "p").collect()]
    assert got[0] == pytest.approx(0.121951, abs=1e-6)
    assert got[-1] == pytest.approx(0.526316, abs=1e-6)


def test_soft_vote_tie_is_class_zero(spark):
    df = spark.createDataFrame([(0.25, 0.75, 0.5, 0.5)], "p_xgb double, p_svc double, p_ann double, p_nb double")
    prob = (F.col("p_xgb") + F.col("p_svc") + F.col("p_ann") + F.col("p_nb")) / 4.0
    r = df.select(prob.alias("prob"), (prob > 0.5).cast("int").alias("pred")).first()
    assert r.prob == 0.5 and r.pred == 0


def test_kernel_svm_separates_rings(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        label = i % 2
        radius = 1.0 if label == 0 else 3.0
        a = rng.uniform(0, 2 * math.pi)
        rows.append((label, [radius * math.cos(a) + rng.normal(0, 0.1), radius * math.sin(a) + rng.normal(0, 0.1)]))
    train = _train(spark, rows)
    svm, w, b, platt = mo.fit_svm(train, 2, mo.ModelConfig(rff_dims=128))
    scored = mo.svm_prob(svm, w, b, platt, train, "p").select("label", "p")
    acc = scored.select(F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    assert scored.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_ensemble_learns_planted_signal(spark):
    from fleetrisk.config import numeric_features
    rng = np.random.default_rng(1)
    cols = numeric_features("m1")
    rows = []
    for i in range(240):
        label = int(i % 3 == 0)
        vals = {c: float(rng.uniform(0, 1)) for c in cols}
        vals["bp4"] = float(rng.uniform(0.6, 1.0) if label else rng.uniform(0.0, 0.3))
        rows.append({"vin": f"v{i % 40}", "day": i, "t_diff": 0, "label": label,
                     "model_mjr": "AB" if i % 2 else "CD", "engine_hp_cat": "455", **vals})
    df = spark.createDataFrame(rows)
    mc = mo.ModelConfig(gbt_trees=10, svm_iter=30, mlp_iter=50, rff_dims=64)
    ens = mo.fit_ensemble(df, mc)
    scored = ens.score(df)
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    means = {r.label: r.m for r in scored.groupBy("label").agg(F.avg("prob").alias("m")).collect()}
    assert means[1] - means[0] > 0.3
    assert len(ens.grid) == 4


def test_folds_of_few_rows_are_fitted_in_one_partition(spark, monkeypatch):
    seen = []

    class Fitted:
        avgMetrics, bestModel = [0.5] * 4, None

    def fit(self, rows):
        kept = rows.persist()
        seen.append((kept.count(), kept.rdd.getNumPartitions()))
        kept.unpersist()
        return Fitted

    monkeypatch.setattr(mo.CrossValidator, "fit", fit)
    mo.grid_search(_train(spark, [(i % 2, [float(i)]) for i in range(90)]), 1, mo.ModelConfig())
    assert seen == [(90, 1)]


def test_training_rows_are_spread_over_the_cores(spark):
    rows, cores = spark.range(1000), spark.sparkContext.defaultParallelism
    for least, parts in ((1, cores), (500, min(cores, 2)), (2000, 1)):
        sized = mo.sized_for_fitting(rows, least_rows=least)
        assert (sized.count(), sized.rdd.getNumPartitions()) == (1000, parts)
        sized.unpersist()
    assert mo.sized_for_fitting(rows, most_rows=10).rdd.getNumPartitions() == 100
