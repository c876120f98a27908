"""Boosted trees: what they learn, where they are fitted, and that few rows take few jobs."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetrisk.ml import models as mo
from fleetrisk.ml import trees


def _rows(spark, n):
    """Made-up rows whose class depends on two features together; a third says nothing."""
    a, b = F.col("id") * 7919 % 101 / 100, F.col("id") * 104729 % 97 / 96
    label = ((a > 0.5) != (b > 0.3)).cast("int")
    return spark.range(n).select("id", label.alias("label"), F.array(a, b, F.lit(1.0)).alias("_x"))


def _accuracy(fitted, rows):
    return fitted.prob(rows, "p").select(F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]


def test_trees_learn_what_two_features_say_together(spark):
    rows = _rows(spark, 3000)
    fitted = trees.fit_trees(rows, 60, 3, 0.1)
    assert fitted.leaves.shape == (60, 8)
    assert _accuracy(fitted, rows) > 0.95
    again = trees.BoostedTrees.from_lists(fitted.to_lists())
    x = np.array([[0.9, 0.1, 1.0], [0.1, 0.1, 1.0]])
    assert (again.log_odds(x) == fitted.log_odds(x)).all() and fitted.log_odds(x)[0] > 0 > fitted.log_odds(x)[1]


def test_first_tree_is_the_best_split(spark):
    rows = spark.createDataFrame([(int(i >= 30), [float(i), 0.0]) for i in range(40)], "label int, _x array<double>")
    fitted = trees.fit_trees(rows, 1, 1, 1.0)
    assert fitted.features.tolist() == [[0]] and 28 <= fitted.cuts[0, 0] <= 30
    flat = trees.fit_trees(rows.select("label", F.array(F.lit(0.0)).alias("_x")), 1, 1, 1.0)
    assert flat.log_odds(np.array([[0.0], [5.0]])) == pytest.approx([-1.0] * 2)  # twice the mean of 10 times 1 and 30 times -1


def test_more_rows_than_one_partition_holds_are_fitted_by_all(spark):
    rows = _rows(spark, 600).withColumn("features", array_to_vector("_x"))
    mc, probs = mo.ModelConfig(gbt_trees=10), []
    for most_rows, kind in ((600, trees.BoostedTrees), (599, mo.GBTClassificationModel)):
        fitted = mo.fit_gbt(rows, mc, most_rows)
        assert isinstance(fitted, kind)
        probs.append([r.p for r in mo.trees_prob(fitted, rows, "p").orderBy("id").select("p").collect()])
    assert len(probs[0]) == 600 and probs[0] == pytest.approx(probs[1], abs=1e-9)


def test_number_of_jobs_does_not_grow_with_the_trees(spark):
    sc, rows = spark.sparkContext, _rows(spark, 200).withColumn("features", array_to_vector("_x"))
    jobs = []
    for n in (2, 40):
        sc.setJobGroup(f"trees-{n}", "")
        mo.fit_gbt(rows, mo.ModelConfig(gbt_trees=n))
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"trees-{n}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] < 10
