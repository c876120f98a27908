"""Hand-computed cases for the boundaries and traps of each operator.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetrisk.config import RunConfig, code_columns
from fleetrisk.functions.columns import day_offset, parse_fault_time, ts_literal
from fleetrisk.operators import cohorts as co
from fleetrisk.operators import evaluation as ev
from fleetrisk.operators import features as fe
from fleetrisk.operators import smoothing as sm
from fleetrisk.operators import telemetry as te
from fleetrisk.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def frame(spark, table, rows):
    names = [f.name for f in SCHEMAS[table].fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[table])


def test_day_offset_rounds_down(spark):
    anchor = T(2024, 1, 30, 12)
    df = spark.createDataFrame([(T(2024, 1, d),) for d in (15, 16, 30, 31)], "t timestamp_ntz")
    got = [r[0] for r in df.select(day_offset("t", F.lit(anchor).cast("timestamp_ntz"))).collect()]
    assert got == [-16, -15, -1, 0]


def test_parse_fault_time_formats_and_junk(spark):
    texts = ["2023-10-01 12:00:00", "2023-10-01T12:00:00", "10/01/2023 12:00", " 2023-10-01 ",
             "0000-01-01 00:00:00", "2023-13-45 25:61:00", "N/A", "", None, "2023-10-01 12:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_fault_time("s")).collect()]
    noon = T(2023, 10, 1, 12)
    assert got == [noon, noon, noon, T(2023, 10, 1), None, None, None, None, None, None]


def test_parse_fault_time_ignores_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
    texts = ["2024-03-10 02:30:00", "03/10/2024 02:30", "2024-11-03 01:30:00", "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_fault_time("s")).collect()]
        clock = df.select(ts_literal(T(2024, 3, 10, 2, 30))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [T(2024, 3, 10, 2, 30), T(2024, 3, 10, 2, 30), T(2024, 11, 3, 1, 30), None]
    assert clock == T(2024, 3, 10, 2, 30)


def test_young_trucks_boundary(spark):
    trucks = frame(spark, "trucks", [
        {"vin": "A", "trk_build_date": T(2023, 1, 30, 13)},
        {"vin": "B", "trk_build_date": T(2023, 1, 30, 12)},
        {"vin": "C", "trk_build_date": None},
    ])
    got = {r.vin: r.dis for r in co.young_trucks(trucks).collect()}
    assert got == {"A": 364}


def test_cohorts_and_last_sheet_row_wins(spark):
    trucks = frame(spark, "trucks", [
        {"vin": "Y", "trk_build_date": T(2023, 6, 1)},
        {"vin": "Y", "trk_build_date": T(2015, 6, 1)},
        {"vin": "O", "trk_build_date": T(2015, 6, 1)},
        {"vin": "N", "trk_build_date": None},
        {"vin": "F", "trk_build_date": T(2023, 6, 1)},
    ])
    claims = frame(spark, "warranty_claims", [
        {"claim_seq": 1, "claim_no": "c1", "vin": "F", "failure_mode": "Bushing Wear", "fail_date": T(2024, 1, 25)},
        {"claim_seq": 2, "claim_no": "c2", "vin": "F", "failure_mode": "Sticking EGR Valve", "fail_date": T(2024, 1, 20)},
        {"claim_seq": 3, "claim_no": "c3", "vin": "f", "failure_mode": "bushing wear", "fail_date": T(2024, 1, 1)},
        {"claim_seq": 4, "claim_no": "c4", "vin": "X", "failure_mode": "Pin/Butterfly Broken", "fail_date": None},
    ])
    got = {r.vin: (r.cohort, r.anchor) for r in co.assign_cohorts(trucks, claims).collect()}
    as_of = T(2024, 1, 30, 12)
    assert got == {"Y": ("healthy", as_of), "O": ("scoring", as_of), "N": ("scoring", as_of),
                   "F": ("failed", T(2024, 1, 20)), "X": ("failed", None)}


def test_torque_bands_and_range(spark):
    rows = [{"vin": "A", "dte": D(2024, 1, 5), "engine_speed_rpm_bin": 1000, "engine_torque_pct": t,
             "avg_hp": 100.0, "bin_percent": 0.1} for t in (0.0, 24.9, 25.0, 120.0, 120.1)]
    rows.append({"vin": "A", "dte": D(2024, 1, 5), "engine_speed_rpm_bin": 900, "engine_torque_pct": 50.0,
                 "avg_hp": 100.0, "bin_percent": 0.5})
    r = te.torque_histogram(frame(spark, "engine_cells", rows)).first()
    assert [r.tq0, r.tq1, r.tq2, r.tq3, r.tq4] == pytest.approx([0.1, 0.1, 0.0, 0.0, 0.1])


def test_pressure_shares_example_and_empty_day(spark):
    rows = [{"vin": "A", "dte": "2024-01-05", "bp_bin": b, "counts": c} for b, c in ((10, 1), (79, 2), (80, 1), (400, 9))]
    rows += [{"vin": "B", "dte": "2024-01-05", "bp_bin": 10, "counts": 0},
             {"vin": "B", "dte": "2024-01-05", "bp_bin": 90, "counts": 0},
             {"vin": "C", "dte": "2024-13-05", "bp_bin": 10, "counts": 5}]
    bins = frame(spark, "backpressure_bins", rows)
    shares = te.pressure_shares(bins).collect()
    assert len(shares) == 1
    assert [shares[0][f"bp{i}"] for i in range(5)] == pytest.approx([0.75, 0.25, 0, 0, 0])
    empty = te.empty_pressure_days(bins).collect()
    assert [(r.vin, r.bins) for r in empty] == [("B", 2)]


def test_decayed_counts_example(spark):
    anchor = T(2024, 1, 10)
    days = spark.createDataFrame([("A", D(2024, 1, d), "failed") for d in (6, 7, 9, 10)],
                                 "vin string, day date, cohort string")
    faults = spark.createDataFrame(
        [("A", "SPN2791", T(2024, 1, 7), -3), ("A", "SPN2791", T(2024, 1, 9, 8), -1)],
        "vin string, spn string, fault_ts timestamp_ntz, t_diff int")
    got = {r.day.day: r.SPN2791 for r in fe.decayed_fault_counts(days, faults).collect()}
    assert got == pytest.approx({6: 0.0, 7: 0.857375, 9: 0.857375, 10: 1.807375})
    pairs = fe.fault_day_pairs(days, faults).groupBy("day").agg(F.sum("weight").alias("w")).collect()
    assert {r.day.day: r.w for r in pairs} == pytest.approx({7: 0.857375, 9: 0.857375, 10: 1.807375})
    assert anchor.day == 10


def test_rolling_mean_and_labels(spark):
    df = spark.createDataFrame([("A", D(2024, 1, i + 1), p) for i, p in enumerate((0.25, 0.75, 1.0))],
                               "vin string, day date, prob double")
    rows = sm.rolling_mean(df).withColumn("label", sm.round_half_even("mean7")).orderBy("day").collect()
    assert [r.mean7 for r in rows] == pytest.approx([0.25, 0.5, 0.666667], abs=1e-6)
    assert [r.label for r in rows] == [0, 0, 1]


def test_ewma_and_alert_threshold(spark):
    df = spark.createDataFrame([("A", D(2024, 1, i + 1), p, 10 if i < 3 else None)
                                for i, p in enumerate((0.2, 0.9, 0.9, 1.0))],
                               "vin string, day date, prob double, miles int")
    smoothed = sm.ewma(df)
    got = [r.ewma for r in smoothed.orderBy("day").collect()]
    assert got == pytest.approx([0.2, 0.6, 0.729730, 0.828571], abs=1e-6)
    latest = sm.latest_risk(smoothed).first()
    assert latest.prob == pytest.approx(0.719434, abs=1e-6)
    assert latest.miles is None and latest.rows == 4
    assert sm.risk_alerts(sm.latest_risk(smoothed), 0.7).count() == 1
    assert sm.risk_alerts(sm.latest_risk(smoothed), 0.8).count() == 0


def test_ewma_long_series_matches_definition(spark):
    probs = [((i * 37) % 100) / 100.0 for i in range(400)]
    df = spark.createDataFrame([("A", i, p) for i, p in enumerate(probs)], "vin string, day int, prob double")
    got = [r.ewma for r in sm.ewma(df).orderBy("day").collect()]
    num = den = 0.0
    for i, p in enumerate(probs):
        num, den = num * 0.75 + p, den * 0.75 + 1.0
        assert got[i] == pytest.approx(num / den, rel=1e-12)


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_ewma_with_missing_values(spark, span):
    series = {
        "sparse": [0.5 if i in (3, 479, 480, 1439, 5000) else None for i in range(6000)],
        "empty": [None] * 10,
        "late": [None] * 1000 + [0.25, None, 1.0],
        "dense": [None if i % 5 == 0 else (i * 37 % 100) / 100 for i in range(1500)],
    }
    df = spark.createDataFrame([(k, i, x) for k, v in series.items() for i, x in enumerate(v)], "vin string, day int, prob double")
    got = {(r.vin, r.day): r.ewma for r in sm.ewma(df, span=span).collect()}
    beta = 1 - 2 / (span + 1)
    for vin, values in series.items():
        num = den = 0.0
        for i, x in enumerate(values):
            if x is not None:
                age = i - last if den else 0
                num, den = num * beta ** age + x, den * beta ** age + 1
                last = i
            assert got[vin, i] == (pytest.approx(num / den, rel=1e-10) if den else None)


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    cells = {(r.label, r.prediction): r.rows for r in ev.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    rep = {r.name: r for r in ev.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == 1.0
    assert rep["1"].f1 == pytest.approx(0.8) and rep["accuracy"].precision == 0.75
    assert rep["weighted avg"].support == 4


def test_report_with_empty_class_gives_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rep = {r.name: r for r in ev.classification_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].f1 == 0.0


def test_fleet_join_repeats_and_drops(spark):
    from fleetrisk.plans.scoring import published_table_name
    alerts = spark.createDataFrame([("A", 0.9, 1), ("B", 0.95, 2)], "vin string, prob double, miles int")
    fleets = spark.createDataFrame([("A", "F1"), ("A", "F2 ")], "vin string, fleetname string")
    joined = alerts.join(fleets, "vin").collect()
    assert sorted(r.fleetname for r in joined) == ["F1", "F2 "]
    assert published_table_name(RunConfig()) == "fleet_risk_2024_01_31"


def test_code_columns_order():
    assert code_columns() == ["SPN102", "SPN132", "SPN1761", "SPN188", "SPN2659", "SPN2791", "SPN3216",
                              "SPN3226", "SPN3251", "SPN4364", "SPN4765", "SPN637"]


def test_preselection_windows(spark):
    cohorts = spark.createDataFrame([("A", "healthy", T(2024, 1, 30, 12))], "vin string, cohort string, anchor timestamp_ntz")
    devices = frame(spark, "telematics_devices", [{"device_description": "DEV"}, {"device_description": "DEV"}])
    base = {"vin": "A", "device_description": "DEV", "sa": "0", "spn": "SPN2791", "fault_status": "ACTIVE",
            "received_at": T(2024, 2, 1)}
    rows = []
    for text, miles in (("2023-10-17 12:00:00", 1.0), ("2023-10-18 12:00:00", 1.0), ("2024-01-29 12:00:00", 1.0),
                        ("2024-01-30 12:00:00", 1.0), ("2024-01-20 00:00:00", 179999.0),
                        ("2024-01-20 00:00:00", 180000.0), ("2024-01-20 00:00:00", None)):
        rows.append({**base, "dtc_date": text, "odometer_miles": miles})
    from fleetrisk.operators.faults import preselect_faults
    got = sorted((r.t_diff, r.odometer_miles) for r in preselect_faults(frame(spark, "fault_events", rows), cohorts, devices).collect())
    assert got == [(-104, 1.0), (-11, 179999.0), (-1, 1.0)]


def test_fault_code_trend_weeks_families_and_repeats(spark):
    from fleetrisk.operators.faults import fault_code_trend
    a, b, c = "1AAAAAAAAAAAAAAAA", "1BBBBBBBBBBBBBBBB", "1CCCCCCCCCCCCCCCC"
    trucks = frame(spark, "trucks", [
        {"vin": a, "mdl_7_cd": "X1ABCDE"}, {"vin": a, "mdl_7_cd": "X1ABCDE", "esn": "swap"},
        {"vin": b, "mdl_7_cd": "Y2ABCDE"}, {"vin": b, "mdl_7_cd": None},
    ])
    rows = [
        {"vin": a, "dtc_date": "2024-01-01 08:00:00", "spn": "SPN2791"},   # Monday
        {"vin": a, "dtc_date": "2024-01-07 23:59:59", "spn": "SPN2791"},   # Sunday, same week
        {"vin": a, "dtc_date": "2024-01-07 23:59:59", "spn": "SPN2791"},   # exact repeat, counted
        {"vin": b, "dtc_date": "01/03/2024 10:00", "spn": "SPN2791"},
        {"vin": b, "dtc_date": "2024-01-08", "spn": "SPN2791"},             # next week
        {"vin": c, "dtc_date": "2024-01-02 00:00:00", "spn": "SPN637"},     # not in the truck list
        {"vin": c, "dtc_date": "N/A", "spn": "SPN637"},                     # no week
        {"vin": a, "dtc_date": "2024-01-02 00:00:00", "spn": "SPN9999"},    # not watched
    ]
    rows = [dict(r, received_at=T(2024, 1, 20)) for r in rows]
    got = sorted((r.model_mjr or "", r.week_start, r.spn, r.trucks, r.faults)
                 for r in fault_code_trend(frame(spark, "fault_events", rows), trucks).collect())
    assert got == [
        ("", D(2024, 1, 1), "SPN637", 1, 1),
        ("X1", D(2024, 1, 1), "SPN2791", 1, 3),
        ("Y2", D(2024, 1, 1), "SPN2791", 1, 1),
        ("Y2", D(2024, 1, 8), "SPN2791", 1, 1),
    ]
