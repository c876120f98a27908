"""Claims without a matching truck, and survival by age. All rows are made up for the tests."""

import datetime as dt

import pytest

from fleetrisk.config import VALVE_FAILURE_MODES
from fleetrisk.operators import cohorts as co
from fleetrisk.plans import jobs
from helpers import data_dir

T = dt.datetime
MODE = sorted(VALVE_FAILURE_MODES)[0]
TRUCKS = "vin string, mdl_7_cd string, trk_build_date timestamp_ntz"
CLAIMS = "claim_seq long, vin string, failure_mode string, fail_date timestamp_ntz"


def test_unmatched_claims_name_the_only_likely_truck(spark):
    old = T(2020, 1, 1)
    trucks = spark.createDataFrame([("AB1", None, old), ("AB1", None, None), ("CD2", None, old), ("cd2", None, old), ("EF3 ", None, T(2023, 9, 1)), (" ", None, old), (None, None, old)], TRUCKS)
    cells = ["AB1", "ab1", "\tAb1 ", "Cd2", "ef3", "", None, "XY9"]
    claims = spark.createDataFrame([(n, vin, MODE, old) for n, vin in enumerate(cells)] + [(99, "zz", "other", old)], CLAIMS)
    got = {r.claim_seq: (r.vin, r.truck_vin, r.cohort) for r in co.unmatched_claims(trucks, claims).collect()}
    assert got == {
        1: ("ab1", "AB1", "failed"),
        2: ("\tAb1 ", "AB1", "failed"),
        3: ("Cd2", None, None),
        4: ("ef3", "EF3 ", "healthy"),
        5: ("", None, None),
        6: (None, None, None),
        7: ("XY9", None, None),
    }


def test_survival_counts_trucks_still_at_risk(spark):
    start = T(2023, 1, 1)
    trucks = spark.createDataFrame(
        [(v, "AA11", start) for v in "abcd"] + [("a", "ZZ", T(2023, 5, 1)), ("undated", "AA", start), ("early", "AA", T(2024, 1, 1)), ("unbuilt", "AA", None), ("n", None, start), (None, "AA", start)], TRUCKS)
    failures = [("a", T(2023, 1, 11)), ("b", T(2023, 1, 21, 23)), ("c", T(2024, 1, 31)), ("undated", None), ("early", T(2023, 6, 1)), ("n", T(2023, 1, 2))]
    claims = spark.createDataFrame([(n, vin, MODE, day) for n, (vin, day) in enumerate(failures)], CLAIMS)
    got = sorted(co.valve_survival_curve(trucks, claims).collect(), key=lambda r: (r.model_mjr or "", r.age_days))
    assert [tuple(r)[:4] for r in got] == [(None, 1, 1, 1), ("AA", 10, 4, 1), ("AA", 20, 3, 1)]
    assert [r.survival for r in got] == pytest.approx([0, 3 / 4, 1 / 2])


def test_claim_reports_over_whole_tables(spark):
    base = data_dir("sf0.01")
    listed = {r.vin for r in spark.read.parquet(f"{base}/trucks.parquet").select("vin").distinct().collect()}
    unmatched = jobs.unmatched_claims(spark, base).collect()
    assert unmatched and len({r.claim_seq for r in unmatched}) == len(unmatched)
    assert all(r.vin is None or r.vin not in listed for r in unmatched)
    last = {}
    for row in sorted(jobs.valve_survival_curve(spark, base).collect(), key=lambda r: r.age_days):
        assert 0 <= row.survival <= last.get(row.model_mjr, 1) and row.failures <= row.at_risk
        last[row.model_mjr] = row.survival
    assert last
