"""Networks fitted side by side: their gradient, their jobs and how well they learn made-up rings."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from fleetrisk.ml import models as mo
from fleetrisk.ml import networks as nw


def _rings(spark, n, partitions):
    rng = np.random.default_rng(3)
    angles, radii = rng.uniform(0, 2 * math.pi, n), 1.0 + np.arange(n) % 2 + rng.normal(0, 0.1, n)
    rows = [(i, i % 2, [float(r * math.cos(a)), float(r * math.sin(a))]) for i, (a, r) in enumerate(zip(angles, radii))]
    df = spark.createDataFrame(rows, "_row long, label int, x array<double>").withColumn("features", array_to_vector("x"))
    return df.repartition(partitions).persist()


def test_gradient_equals_small_differences():
    rng, layers = np.random.default_rng(0), [3, 5, 4, 2]
    x, y, flat = rng.normal(size=(20, 3)), rng.integers(0, 2, 20), nw.first_parameters(layers, 1).astype(float)
    loss, gradient = nw.loss_and_gradient(flat, layers, x, y)
    moved = [nw.loss_and_gradient(flat + 1e-6 * unit, layers, x, y)[0] for unit in np.eye(len(flat))]
    assert gradient == pytest.approx((np.array(moved) - loss) / 1e-6, abs=1e-5)


@pytest.mark.parametrize("rows_each, partitions", [(1500, 1), (2000, 3)])
def test_networks_learn_rings_and_keep_their_parameters(spark, rows_each, partitions):
    rows = _rings(spark, rows_each * partitions, partitions)
    model = mo.mlp(2, (20, 10), mo.ModelConfig(mlp_iter=200)).fit(rows)
    scored = model.transform(rows).select("label", "x", vector_to_array("probability")[1].alias("p")).collect()
    assert np.mean([(r.p > 0.5) == r.label for r in scored]) > 0.95
    x, y = np.array([r.x for r in scored]), np.array([r.label for r in scored])
    own = np.where(y == 1, [r.p for r in scored], [1 - r.p for r in scored])
    assert nw.loss_and_gradient(model.weights.toArray(), [2, 20, 10, 2], x, y)[0] == pytest.approx(-np.log(own).mean())
    rows.unpersist()


def test_a_search_over_few_rows_takes_few_jobs(spark):
    rows = _rings(spark, 300, 1)
    spark.sparkContext.setJobGroup("search", "search")
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("search"))
    nw.fit_parameters(rows.select("label", F.col("x").cast("array<float>")), [[2, 8, 2], [2, 4, 4, 2]], 100, 7)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("search")) - before
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs <= 3
    rows.unpersist()
