"""Model features per truck-day: telemetry in the days up to the anchor, truck
attributes, and time-decayed counts of the watched fault codes.

Decayed counts. A fault weighs ``decay ** -t_diff``, with ``t_diff`` measured
from the truck's anchor, not from the feature day, so a fault has one weight
for all days and a day's value is a running sum over the faults at or before
its midnight. Faults are first summed per (vin, first day they count for) and
code, which collapses any number of raw faults into at most one row per
truck and day; a running-sum window over those rows and the feature days then
gives every day's value. Work per truck is bounded by the window length, not
by how many faults the truck sends.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.config import (
    DEFAULT,
    POWER_COLUMNS,
    PRESSURE_COLUMNS,
    TORQUE_COLUMNS,
    RunConfig,
    code_columns,
)
from fleetrisk.functions.columns import day_offset, decay_weight, midnight, model_family
from fleetrisk.operators.cohorts import FAILED, assign_cohorts
from fleetrisk.operators.faults import preselect_faults
from fleetrisk.operators.telemetry import daily_telemetry
from fleetrisk.sources.tables import Tables

FEATURE_COLUMNS = [
    "vin", "day", "cohort", "t_diff", *PRESSURE_COLUMNS, *TORQUE_COLUMNS, *POWER_COLUMNS,
    "miles", "hours", "mdl_7_cd", "model_mjr", "engine_hp", "trans_fwd_gears", "def_tanks_gallons",
    *code_columns(),
]


def feature_days(telemetry: DataFrame, cohorts: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Telemetry rows in the window up to each truck's anchor, with cohort and ``t_diff``."""
    anchored = cohorts.where(F.col("anchor").isNotNull()).select("vin", "cohort", "anchor")
    return (
        telemetry.join(anchored, on="vin", how="inner")
        .withColumn("t_diff", day_offset(midnight("day"), "anchor"))
        .where(F.col("t_diff").between(-cfg.telemetry_window_days, 0))
    )


def first_counted_day(fault_ts: str = "fault_ts"):
    """The first feature day whose midnight is at or after the fault time."""
    d = F.to_date(F.col(fault_ts))
    return F.when(midnight(d) == F.col(fault_ts), d).otherwise(F.date_add(d, 1))


def fault_day_weights(preselected: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per truck and first counted day: each code's summed fault weight (one row per truck-day)."""
    weight = decay_weight("t_diff", cfg.decay)
    return (
        preselected.where(F.col("fault_ts").isNotNull())
        .groupBy("vin", first_counted_day().alias("day"))
        .agg(*[F.coalesce(F.sum(F.when(F.col("spn") == c, weight)), F.lit(0.0)).alias(c) for c in code_columns()])
    )


def with_running_counts(rows: DataFrame, preselected: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Add each code's decayed fault count up to the row's day to every row of ``rows``.

    Fault-day rows and ``rows`` are stacked per truck, ordered by day with the
    faults of a day first, and summed with a running window; repeated rows of a
    truck-day get equal values.
    """
    codes = code_columns()
    faults = fault_day_weights(preselected, cfg).withColumn("_kind", F.lit(0))
    days = rows.select("*", *[F.lit(0.0).alias(c) for c in codes], F.lit(1).alias("_kind"))
    running = Window.partitionBy("vin").orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = days.unionByName(faults, allowMissingColumns=True)
    return (
        both.select(*rows.columns, "_kind", *[F.sum(c).over(running).alias(c) for c in codes])
        .where(F.col("_kind") == 1)
        .drop("_kind")
    )


def decayed_fault_counts(days: DataFrame, preselected: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per distinct truck-day of ``days``: each code's decayed fault count up to that day."""
    truck_days = days.select("vin", "day", "cohort").distinct()
    return with_running_counts(truck_days, preselected, cfg).select("vin", "day", "cohort", *code_columns())


def fault_day_pairs(days: DataFrame, preselected: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each truck-day paired with every preselected fault of the truck at or before its midnight."""
    truck_days = days.select("vin", "day").distinct()
    faults = preselected.where(F.col("fault_ts").isNotNull()).select(
        "vin", "spn", "fault_ts", "t_diff", first_counted_day().alias("_first")
    )
    return (
        truck_days.join(faults, on="vin", how="inner")
        .where(F.col("_first") <= F.col("day"))
        .select("vin", "day", "spn", "fault_ts", "t_diff", decay_weight("t_diff", cfg.decay).alias("weight"))
    )


def truck_attributes(trucks: DataFrame) -> DataFrame:
    return trucks.select(
        "vin", "mdl_7_cd", model_family("mdl_7_cd").alias("model_mjr"),
        "engine_hp", "trans_fwd_gears", "def_tanks_gallons",
    )


def anchor_day_bounds(cohorts: DataFrame, cfg: RunConfig = DEFAULT) -> dict[bool, tuple[dt.date, dt.date]]:
    """Literal day bounds that cover every anchor's telemetry window, for failed trucks (True) and the others.

    One tiny aggregate; the bounds are pushed into the telemetry scans so that
    history outside every window is never read.
    """
    failed = (F.col("cohort") == FAILED).alias("failed")
    found = cohorts.where(F.col("anchor").isNotNull()).groupBy(failed).agg(F.min("anchor").alias("lo"), F.max("anchor").alias("hi"))
    before, after = dt.timedelta(days=cfg.telemetry_window_days + 1), dt.timedelta(days=1)
    return {r["failed"]: (max(r["lo"].date() - before, cfg.day_min), r["hi"].date() + after) for r in found.collect()}


@dataclasses.dataclass
class FeaturePlan:
    """The lazily planned stages of feature building, shared by several jobs."""

    cohorts: DataFrame
    days: DataFrame
    preselected: DataFrame
    counts: DataFrame
    features: DataFrame


def _pruned_days(tables: Tables, cohorts: DataFrame, cfg: RunConfig, few_trucks: bool) -> DataFrame:
    """`feature_days` with each cohort's telemetry cut to its own days before it is aggregated.

    Trucks without a claim share one anchor, so their scans cover about two
    weeks. Older days are scanned for failed trucks alone. With ``few_trucks``
    the others' rows are picked by truck as well.
    """
    parts = []
    for failed, bounds in sorted(anchor_day_bounds(cohorts, cfg).items()):
        own = cohorts.where((F.col("cohort") == FAILED) == F.lit(failed))
        sources = [tables.backpressure_bins, tables.engine_cells, tables.daily_usage]
        if failed or few_trucks:
            sources = [s.join(own.select("vin"), on="vin", how="left_semi") for s in sources]
        parts.append(feature_days(daily_telemetry(*sources, bounds[0], cfg, bounds[1]), own, cfg))
    if not parts:
        nothing = daily_telemetry(tables.backpressure_bins, tables.engine_cells, tables.daily_usage, cfg.day_min, cfg, cfg.day_min)
        return feature_days(nothing, cohorts, cfg)
    return functools.reduce(DataFrame.unionByName, parts)


def plan_features(tables: Tables, cfg: RunConfig = DEFAULT, prune_days: bool = True, cohorts: DataFrame | None = None,
                  few_trucks: bool = False) -> FeaturePlan:
    """Plan the feature table for every cohort at once, or for the trucks of ``cohorts`` only.

    With ``prune_days`` only telemetry that can be in a truck's window is
    aggregated, and with ``few_trucks`` only that of trucks in ``cohorts``; the
    result is the same either way.
    """
    if cohorts is None:
        cohorts = assign_cohorts(tables.trucks, tables.warranty_claims, cfg)
    days = _pruned_days(tables, cohorts, cfg, few_trucks) if prune_days else feature_days(
        daily_telemetry(tables.backpressure_bins, tables.engine_cells, tables.daily_usage, cfg.day_min, cfg), cohorts, cfg)
    preselected = preselect_faults(tables.fault_events, cohorts, tables.telematics_devices, cfg)
    counts = decayed_fault_counts(days, preselected, cfg)
    features = (
        with_running_counts(days.drop("anchor"), preselected, cfg)
        .join(truck_attributes(tables.trucks), on="vin", how="inner")
        .select(*FEATURE_COLUMNS)
    )
    return FeaturePlan(cohorts, days, preselected, counts, features)
