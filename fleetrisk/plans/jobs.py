"""Runnable jobs: each takes a session and the folder holding the input tables
and returns a DataFrame. They wire the readers, operators and models together
with the default run configuration; pass a different ``cfg`` to change it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.operators import cohorts as co
from fleetrisk.operators import faults as fa
from fleetrisk.operators import features as fe
from fleetrisk.operators import telemetry as te
from fleetrisk.operators import quality as qu
from fleetrisk.operators import smoothing as sm
from fleetrisk.operators import standins as st
from fleetrisk.operators import evaluation as ev
from fleetrisk.plans.outputs import output_folder, run_id, written_once
from fleetrisk.session import shared_dir
from fleetrisk.sources.bucketed import BUCKETED, BucketedTables
from fleetrisk.sources.tables import Tables, table_path

log = logging.getLogger(__name__)


def _cohorts(t: Tables, cfg: RunConfig) -> DataFrame:
    return co.assign_cohorts(t.trucks, t.warranty_claims, cfg)


def saved_cohorts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every truck's cohort and anchor, written once per run and input, since a feature plan uses them many times."""
    return written_once(spark, output_folder(spark, "cohorts", base, cfg), lambda: _cohorts(Tables(spark, base), cfg))


# Claims and cohorts

def qualifying_claims(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Claim sheet rows with one of the four valve failure modes."""
    return co.qualifying_claims(Tables(spark, base).warranty_claims)


def failure_date_per_truck(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Failure date per claimed truck from its last qualifying sheet row."""
    return co.failure_date_per_truck(Tables(spark, base).warranty_claims)


def young_trucks(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Truck rows under a year in service at as_of."""
    return co.young_trucks(Tables(spark, base).trucks, cfg)


def healthy_cohort(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Young trucks without a qualifying claim."""
    return co.cohort_members(_cohorts(Tables(spark, base), cfg), co.HEALTHY)


def scoring_cohort(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listed trucks that are neither healthy nor failed."""
    return co.cohort_members(_cohorts(Tables(spark, base), cfg), co.SCORING)


def assign_cohorts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Cohort and anchor of every truck."""
    return _cohorts(Tables(spark, base), cfg)


def cap_healthy_cohort(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """At most ``healthy_cap`` healthy trucks, drawn reproducibly."""
    healthy = co.cohort_members(_cohorts(Tables(spark, base), cfg), co.HEALTHY)
    return co.cap_cohort(healthy, cfg.healthy_cap, cfg.sample_seed)


def unmatched_claims(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Qualifying claims that match no listed truck as written, with the truck they likely mean."""
    t = Tables(spark, base)
    return co.unmatched_claims(t.trucks, t.warranty_claims, cfg)


def valve_survival_curve(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of trucks per model family that reach each age without a valve failure."""
    t = Tables(spark, base)
    return co.valve_survival_curve(t.trucks, t.warranty_claims, cfg)


def forecast_valve_failures(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Expected valve failures per model family and month, for the next six months."""
    t = Tables(spark, base)
    return co.forecast_valve_failures(t.trucks, t.warranty_claims, cfg)


def misspelt_failure_modes(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Claims whose failure mode is a valve failure mode but for case and spacing."""
    t = Tables(spark, base)
    return co.misspelt_failure_modes(t.trucks, t.warranty_claims, cfg)


# Telemetry

def usage_since(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whole-number daily miles and hours of the cohort trucks from day_min on."""
    t = Tables(spark, base)
    return te.usage_since(t.daily_usage, cfg.day_min, trucks=_cohorts(t, cfg).select("vin"))


def torque_histogram(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily share of time per torque band."""
    return te.torque_histogram(Tables(spark, base).engine_cells, cfg.day_min, cfg)


def power_histogram(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily share of time per engine power band."""
    return te.power_histogram(Tables(spark, base).engine_cells, cfg.day_min, cfg)


def pressure_shares(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily share of back-pressure samples per 80-unit band."""
    return te.pressure_shares(Tables(spark, base).backpressure_bins, cfg.day_min, cfg)


def empty_pressure_days(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Truck-days whose back-pressure samples sum to zero."""
    return te.empty_pressure_days(Tables(spark, base).backpressure_bins, cfg.day_min, cfg)


def daily_telemetry(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Wide daily telemetry row per truck-day."""
    t = Tables(spark, base)
    return te.daily_telemetry(t.backpressure_bins, t.engine_cells, t.daily_usage, cfg.day_min, cfg)


def bucketed_telemetry(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, buckets: int | None = None) -> DataFrame:
    """The rows of `daily_telemetry`, from raw tables stored so that building them shuffles nothing."""
    t = BucketedTables(spark, base, run_id(spark, base, cfg, [table_path(base, name) for name in BUCKETED]), buckets)
    return te.daily_telemetry(t.backpressure_bins, t.engine_cells, t.daily_usage, cfg.day_min, cfg)


# Faults

def parse_fault_times(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every fault row with its parsed time; those whose time is unreadable also go to the quarantine table."""
    parsed = fa.parse_fault_times(Tables(spark, base).fault_events)
    parsed.where(F.col("fault_ts").isNull()).write.mode("overwrite").parquet(quarantine_folder(spark, base, cfg))
    return parsed


def quarantine_folder(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> str:
    """Where `parse_fault_times` writes fault rows without a readable time."""
    return output_folder(spark, "unreadable_faults", base, cfg, [table_path(base, "fault_events")])


def watched_fault_events(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Watched-code fault rows of the cohort trucks, with parsed times."""
    t = Tables(spark, base)
    return fa.watched_fault_events(t.fault_events, _cohorts(t, cfg).select("vin"))


def preselect_faults(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Watched faults that count toward features."""
    t = Tables(spark, base)
    return fa.preselect_faults(t.fault_events, _cohorts(t, cfg), t.telematics_devices, cfg)


def fault_filter_funnel(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rows and trucks per cohort left after each preselection rule."""
    t = Tables(spark, base)
    return fa.fault_filter_funnel(t.fault_events, _cohorts(t, cfg), t.telematics_devices, cfg)


def fault_code_indicators(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Preselected faults with one 0/1 column per watched code."""
    return fa.fault_code_indicators(preselect_faults(spark, base, cfg))


def fault_arrival_lag(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Late and early arrival counts of fault records per fault day."""
    return fa.fault_arrival_lag(Tables(spark, base).fault_events)


def fault_code_trend(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Trucks reporting each watched code per model family and week, to spot fleet-wide fault waves."""
    t = Tables(spark, base)
    return fa.fault_code_trend(t.fault_events, t.trucks)


def screen_fault_codes(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of failed and healthy trucks that report each fault code shortly before their anchor."""
    t = Tables(spark, base)
    return fa.screen_fault_codes(t.fault_events, _cohorts(t, cfg), t.telematics_devices, cfg)


# Features

def feature_table(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Model feature rows per truck-day for every cohort."""
    return fe.plan_features(Tables(spark, base), cfg).features


def decayed_fault_counts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Decayed watched-code counts per feature truck-day."""
    return fe.plan_features(Tables(spark, base), cfg).counts


def fault_day_pairs(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Feature truck-days paired with the preselected faults that count for them."""
    plan = fe.plan_features(Tables(spark, base), cfg)
    return fe.fault_day_pairs(plan.days, plan.preselected, cfg)


# Input monitoring

def distinct_trucks(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rows and distinct trucks per source table."""
    t = Tables(spark, base)
    names = ["trucks", "warranty_claims", "fault_events", "engine_cells", "backpressure_bins",
             "daily_usage", "fleet_owners"]
    return qu.distinct_trucks({n: getattr(t, n) for n in names})


def approx_distinct_trucks(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate distinct trucks reporting engine data per day."""
    return qu.approx_distinct_trucks(Tables(spark, base).engine_cells)


def input_quality_report(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Raw rows failing each input check."""
    t = Tables(spark, base)
    return qu.input_quality_report(t.fault_events, t.telematics_devices, t.engine_cells, t.backpressure_bins,
                                   t.daily_usage, t.warranty_claims, t.trucks)


def check_inputs(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The saved `input_quality_report` of this run, with a warning for every check that rows fail.

    Jobs that save features run this as well (`inputs_checked`); unchanged inputs are checked once.
    """
    report = written_once(spark, output_folder(spark, "input_quality", base, cfg), lambda: input_quality_report(spark, base, cfg))
    for r in report.where(F.col("failing") > 0).orderBy("source", "check").collect():
        log.warning("%s: %d of %d rows fail the check %s", r["source"], r["failing"], r["rows"], r["check"])
    return report


@contextmanager
def inputs_checked(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> Iterator[None]:
    """Runs `check_inputs` next to the jobs of its block, which ends when both are done."""
    shared_dir(spark)  # a local session makes its folder on first use, so not from two threads
    with ThreadPoolExecutor(max_workers=1, thread_name_prefix="input-check") as pool:
        check = pool.submit(check_inputs, spark, base, cfg)
        yield
        check.result()


def telemetry_coverage(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per cohort: trucks with telemetry and with feature rows."""
    t = Tables(spark, base)
    telemetry = te.daily_telemetry(t.backpressure_bins, t.engine_cells, t.daily_usage, cfg.day_min, cfg)
    return qu.telemetry_coverage(_cohorts(t, cfg), telemetry, t.trucks, cfg)


# Stand-in scores: smoothing, alerts and evaluation

def _scoring_standin(spark: SparkSession, base: str, cfg: RunConfig) -> DataFrame:
    return st.scoring_standin(feature_table(spark, base, cfg))


def _labelled_standin(spark: SparkSession, base: str, cfg: RunConfig) -> DataFrame:
    return st.labelled_standin(feature_table(spark, base, cfg))


def rolling_mean_labels(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Trailing seven-row mean of each truck's daily stand-in score, rounded to a label."""
    scores = sm.rolling_mean(_scoring_standin(spark, base, cfg), "prob", cfg.rolling_rows)
    return scores.select("vin", "day", "prob", "mean7", sm.round_half_even("mean7").alias("label"))


def ewma_scores(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Exponentially weighted mean (span seven) of each truck's daily stand-in score."""
    return sm.ewma(_scoring_standin(spark, base, cfg), "prob", cfg.ewma_span).select("vin", "day", "prob", "ewma")


def latest_risk_per_truck(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Mean of each truck's last three smoothed stand-in scores, last day and miles."""
    smoothed = sm.ewma(_scoring_standin(spark, base, cfg), "prob", cfg.ewma_span)
    return sm.latest_risk(smoothed, "ewma", cfg.tail_rows)


def risk_alerts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Trucks whose recent smoothed stand-in risk reaches the alert threshold."""
    return sm.risk_alerts(latest_risk_per_truck(spark, base, cfg), cfg.alert_threshold)


def confusion_matrix(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Labelled stand-in predictions per (label, prediction) cell."""
    scored = _labelled_standin(spark, base, cfg).withColumn("prediction", st.raw_prediction())
    return ev.confusion_matrix(scored)


def classification_report(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per-class precision, recall, F1 and support of labelled stand-in predictions."""
    scored = _labelled_standin(spark, base, cfg).withColumn("prediction", st.raw_prediction())
    return ev.classification_report(scored)


def _raw_and_smoothed(labelled: DataFrame, cfg: RunConfig) -> DataFrame:
    raw = labelled.select("label", st.raw_prediction().alias("prediction"), F.lit("raw").alias("mode"))
    smoothed = sm.rolling_mean(labelled, "prob", cfg.rolling_rows).select(
        "label", sm.round_half_even("mean7").alias("prediction"), F.lit("smoothed").alias("mode"))
    return raw.unionByName(smoothed)


def smoothed_evaluation(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Confusion cells of raw and seven-row smoothed stand-in predictions."""
    both = _raw_and_smoothed(_labelled_standin(spark, base, cfg), cfg)
    return ev.confusion_matrix(both, group_cols=["mode"]).select("mode", "label", "prediction", "rows")


def probability_histogram(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Ten-bin histograms of stand-in scores per label and for scoring trucks."""
    features = feature_table(spark, base, cfg)
    return ev.probability_histogram(st.labelled_standin(features), st.scoring_standin(features))
