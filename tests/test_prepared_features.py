"""What the jobs that prepare features must keep, whatever the input."""

import threading
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT
from fleetrisk.operators.features import FEATURE_COLUMNS, plan_features
from fleetrisk.plans import exports, jobs, scoring, training
from fleetrisk.plans.outputs import report_counts
from fleetrisk.sources.tables import Tables
from helpers import data_dir

CFG = replace(DEFAULT, healthy_cap=5, shard_size=3)


def test_prepared_features_hold_every_row_of_their_trucks(spark):
    base = data_dir("sf0.001")
    table = jobs.feature_table(spark, base, CFG).select(*FEATURE_COLUMNS).collect()
    fitted = training.prepare_training_features(spark, base, CFG).select(*FEATURE_COLUMNS).collect()
    healthy = {r.vin for r in fitted if r.cohort == "healthy"}
    assert len(healthy) <= 5
    assert Counter(map(str, fitted)) == Counter(str(r) for r in table if r.cohort == "failed" or r.vin in healthy)

    sharded = scoring.prepare_scoring_features(spark, base, CFG)
    assert Counter(map(str, sharded.select(*FEATURE_COLUMNS).collect())) == Counter(str(r) for r in table if r.cohort == "scoring")
    shards = sharded.select("vin", "shard").distinct().collect()
    assert len({r.vin for r in shards}) == len(shards)
    assert max(Counter(r.shard for r in shards).values()) <= 3

    for job, group, rows in (("training_features", "cohort", fitted), ("scoring_features", "shard", sharded.collect())):
        reported = report_counts(spark, job, base, CFG).collect()
        assert {r[group]: r["count"] for r in reported} == Counter(r[group] for r in rows)


def test_inputs_are_checked_before_features_are_built(spark, caplog):
    base = data_dir("sf0.001")
    training.prepare_training_features(spark, base, CFG)
    failing = {(r.source, r.check, r.failing) for r in jobs.input_quality_report(spark, base).collect() if r.failing}
    warned = [r.args for r in caplog.records if r.name == jobs.__name__]
    assert failing and {(source, check, n) for source, n, _, check in warned} == failing


def test_exported_features_read_back_unchanged(spark):
    base = data_dir("odd")
    exported = exports.export_feature_csv(spark, base, rows_per_file=100).collect()
    assert Counter(str(r[:-1]) for r in map(tuple, exported)) == Counter(str(tuple(r)) for r in jobs.feature_table(spark, base).collect())
    files = Counter(r.file for r in exported)
    assert len(files) > 3 and max(files.values()) <= 100
    assert len({(r.file, r.cohort) for r in exported}) == len(files)


def test_features_of_chosen_trucks_need_no_other_rows(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    whole = plan_features(tables)
    chosen = whole.cohorts.where(F.crc32("vin") % 3 == 0)
    expected = Counter(map(str, whole.features.join(chosen.select("vin"), on="vin", how="left_semi").select(*FEATURE_COLUMNS).collect()))
    for few_trucks in (False, True):
        assert Counter(map(str, plan_features(tables, cohorts=chosen, few_trucks=few_trucks).features.collect())) == expected
    assert 0 < expected.total() < whole.features.count()


def test_inputs_are_checked_while_features_are_built(spark, monkeypatch):
    building, seen = threading.Event(), []
    monkeypatch.setattr(jobs, "check_inputs", lambda *_: seen.append(building.wait(20)))
    with jobs.inputs_checked(spark, "unused"):
        building.set()
    assert seen == [True]
