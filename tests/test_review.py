"""Feature drift, alert drivers, outcomes of past alerts, and backtests."""

import datetime as dt
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from fleetrisk.ml.models import ModelConfig
from fleetrisk.operators.features import plan_features
from fleetrisk.operators.outcomes import threshold_report
from fleetrisk.plans import training
from helpers import data_dir

QUICK = ModelConfig(gbt_trees=2, svm_iter=3, mlp_iter=3, mlp_shapes=((5,),), rff_dims=16)


def test_alerts_are_counted_per_threshold(spark):
    risks = spark.createDataFrame([("a", 0.9, True), ("b", 0.6, False), ("c", None, True)], "vin string, prob double, claimed boolean")
    assert [tuple(r) for r in threshold_report(risks, [0.5, 0.9, 0.95]).collect()] == [
        (0.5, 3, 2, 2, 1, 0.5, 0.5), (0.9, 3, 2, 1, 1, 1.0, 0.5), (0.95, 3, 2, 0, 0, 0.0, 0.0)]


def test_both_feature_sets_are_judged_on_the_same_rows(spark):
    base = data_dir("sf0.01")
    rows = training.compare_feature_sets(spark, base, mc=QUICK).collect()
    assert {(r.feature_set, r.model, r["class"]) for r in rows} == set(product(("m1", "m2"), ("xgb", "svc", "ann", "nb", "ensemble"), (0, 1)))
    assert {len({r.support for r in rows if r["class"] == c}) for c in (0, 1)} == {1}
    assert training.fit_rows(spark, base).count() <= training.fit_rows(spark, base, feature_set="m2").count()
    assert "miles" not in training.load_ensemble(spark, base, feature_set="m2", mc=QUICK).pre.numeric
