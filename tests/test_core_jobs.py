"""Laws of jobs whose draws or models leave no exact result to compare with."""

from collections import Counter
from dataclasses import replace
from itertools import product

import pytest

from fleetrisk.config import DEFAULT, code_columns, numeric_features
from fleetrisk.ml.models import ModelConfig
from fleetrisk.plans import jobs, modeling, scoring, training
from fleetrisk.sources.tables import Tables
from helpers import data_dir

QUICK = ModelConfig(gbt_trees=2, svm_iter=3, mlp_iter=3, mlp_shapes=((5,),), rff_dims=16)


@pytest.fixture
def base():
    return data_dir("sf0.01")


def test_healthy_cohort_is_capped(spark, base):
    healthy = [r.vin for r in jobs.healthy_cohort(spark, base).collect()]
    drawn = [r.vin for r in jobs.cap_healthy_cohort(spark, base, replace(DEFAULT, healthy_cap=7)).collect()]
    assert len(set(drawn)) == len(drawn) == 7 < len(healthy) and set(drawn) <= set(healthy)
    assert sorted(r.vin for r in jobs.cap_healthy_cohort(spark, base).collect()) == sorted(healthy)


def test_approximate_truck_counts_per_day(spark, base):
    trucks = {}
    for r in Tables(spark, base).engine_cells.select("vin", "dte").distinct().collect():
        trucks.setdefault(r.dte, set()).add(r.vin)
    found = {r.dte: r.trucks for r in jobs.approx_distinct_trucks(spark, base).collect()}
    assert found.keys() == trucks.keys()
    assert all(abs(n - len(trucks[day])) <= max(1, 0.15 * len(trucks[day])) for day, n in found.items())


def test_approximate_medians_are_close_in_rank(spark, base):
    rows = modeling.training_rows(spark, base).select(numeric_features("m1")).collect()
    found = {r.feature: r for r in modeling.approx_feature_medians(spark, base).collect()}
    assert found.keys() == set(numeric_features("m1"))
    for name, r in found.items():
        values = [v for row in rows if (v := row[name]) is not None]
        assert r.n == len(values)
        assert sum(v < r.median for v in values) <= 0.51 * len(values) and sum(v > r.median for v in values) <= 0.51 * len(values)


def test_training_mix_and_complete_rows(spark, base):
    sampled = training.sample_training_trucks(spark, base).collect()
    mix = training.training_mix(spark, base).collect()
    failed = Counter((r.vin, r.day) for r in sampled if r.cohort == "failed")
    assert Counter((r.vin, r.day) for r in mix if r.label == 1) == failed
    strata = Counter((r.model_mjr, r.engine_hp) for r in sampled if r.cohort == "healthy" and None not in (r.model_mjr, r.engine_hp))
    kept = Counter((r.model_mjr, r.engine_hp) for r in mix if r.label == 0)
    assert kept == {s: k for s, n in strata.items() if (k := round(n / 5))}
    for features in ("m1", "m2"):
        complete = training.complete_feature_rows(spark, base, feature_set=features).collect()
        assert len(complete) == sum(None not in [r[c] for c in numeric_features(features)] for r in mix)
    assert set(code_columns()) < set(mix[0].asDict())


def test_models_are_evaluated_raw_and_smoothed(spark, base):
    rows = training.evaluate_models(spark, base, mc=QUICK).collect()
    assert {(r.model, r["mode"], r["class"]) for r in rows} == set(product(("xgb", "svc", "ann", "nb", "ensemble"), ("raw", "smoothed"), (0, 1)))
    assert len(rows) == 20 and all(0 <= x <= 1 for r in rows for x in (r.precision, r.recall, r.f1, r.accuracy))
    assert {len({r.support for r in rows if r["class"] == c}) for c in (0, 1)} == {1}


def test_alerts_are_scoring_trucks_at_risk(spark, base):
    cfg = replace(DEFAULT, alert_threshold=0.5)
    alerts = scoring.score_and_alert(spark, base, cfg, mc=QUICK).collect()
    risks = scoring.recent_risk(training.load_ensemble(spark, base, cfg, mc=QUICK), scoring.scoring_feature_table(spark, base, cfg), cfg).collect()
    cohort = {r.vin for r in jobs.scoring_cohort(spark, base).collect()}
    assert {r.vin for r in risks} == {r.vin for r in jobs.feature_table(spark, base).collect()} & cohort
    assert {(r.vin, round(r.prob, 9)) for r in alerts} == {(r.vin, round(r.prob, 9)) for r in risks if r.prob >= 0.5}
