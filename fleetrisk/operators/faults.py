"""Fault records: parsing, selecting the watched valve codes, and preselection.

The fault log is the widest raw table, so the code filter is a literal
``IN`` list that reaches the Parquet scan, and the cohort join happens after
it. Preselection is a single ``where`` after one join to the cohorts and a
semi join to the (checked-small) device list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import (
    DEFAULT,
    ENGINE_SOURCE_ADDRESS,
    VALID_FAULT_STATUSES,
    WATCHED_CODES,
    RunConfig,
    code_columns,
)
from fleetrisk.functions.columns import day_offset, model_family, parse_fault_time
from fleetrisk.operators.cohorts import FAILED, HEALTHY
from fleetrisk.operators.joins import bounded_broadcast

FAULT_COLUMNS = [
    "vin", "dtc_date", "odometer_miles", "engine_hours", "device_description", "sa", "spn", "fmi",
    "fault_status", "fault_severity", "fault_description", "received_at",
]


def parse_fault_times(faults: DataFrame) -> DataFrame:
    """Every fault row with ``fault_ts`` parsed from its text; unreadable text gives null."""
    return faults.select(*FAULT_COLUMNS, parse_fault_time("dtc_date").alias("fault_ts"))


def watched_fault_events(faults: DataFrame, trucks: DataFrame | None = None) -> DataFrame:
    """Parsed fault rows of the watched codes, optionally for a set of vins only."""
    rows = faults.where(F.col("spn").isin(*WATCHED_CODES))
    if trucks is not None:
        rows = rows.join(trucks.select("vin").distinct(), on="vin", how="left_semi")
    return parse_fault_times(rows)


def listed_devices(devices: DataFrame) -> DataFrame:
    return bounded_broadcast(
        devices.where(F.col("device_description").isNotNull()).select("device_description").distinct()
    )


def _mileage_ok(cfg: RunConfig) -> Column:
    miles = F.col("odometer_miles")
    return (
        F.when(F.col("cohort") == HEALTHY, F.coalesce(miles < cfg.healthy_max_miles, F.lit(False)))
        .when(F.col("cohort") == FAILED, F.coalesce(miles >= cfg.failed_min_miles, F.lit(False)))
        .otherwise(F.lit(True))
    )


def _anchored(parsed: DataFrame, cohorts: DataFrame) -> DataFrame:
    return parsed.join(cohorts.select("vin", "cohort", "anchor"), on="vin", how="inner").withColumn(
        "t_diff", day_offset("fault_ts", "anchor")
    )


def _in_window(cfg: RunConfig) -> Column:
    return F.coalesce((F.col("t_diff") > -cfg.fault_window_days) & (F.col("t_diff") < 0), F.lit(False))


PRESELECTED_COLUMNS = ["vin", "cohort", "anchor", "spn", "fault_ts", "t_diff", "odometer_miles", "device_description"]


def preselect_faults(
    faults: DataFrame, cohorts: DataFrame, devices: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """Watched faults that count toward features.

    Kept: shortly before the anchor (``-window < t_diff < 0``), from a listed
    device, with a valid status, from the engine, and with plausible mileage
    for the cohort (healthy below the upper limit, failed at or above the
    lower one, scoring unlimited). Repeated rows are kept.
    """
    return _preselected(watched_fault_events(faults), cohorts, devices, cfg)


def _preselected(parsed: DataFrame, cohorts: DataFrame, devices: DataFrame, cfg: RunConfig) -> DataFrame:
    rows = (
        _anchored(parsed, cohorts)
        .where(_in_window(cfg))
        .where(F.col("fault_status").isin(*VALID_FAULT_STATUSES))
        .where(F.col("sa") == ENGINE_SOURCE_ADDRESS)
        .where(_mileage_ok(cfg))
        .join(listed_devices(devices), on="device_description", how="left_semi")
    )
    return rows.select(*PRESELECTED_COLUMNS)


def screen_fault_codes(
    faults: DataFrame, cohorts: DataFrame, devices: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """For every fault code, the share of failed and of healthy trucks that report it before their anchor.

    Faults pass the rules of `preselect_faults`, but any code counts, so codes
    with a high ``lift`` that are not watched yet stand out. Faults are reduced
    to one row per truck and code before they are counted.
    """
    labelled = cohorts.where(F.col("cohort").isin(FAILED, HEALTHY) & F.col("anchor").isNotNull())
    sizes = {r["cohort"]: r["count"] for r in labelled.groupBy("cohort").count().collect()}
    coded = parse_fault_times(faults.where(F.col("spn").isNotNull()))
    per_truck = _preselected(coded, labelled, devices, cfg).select("spn", "cohort", "vin").distinct()
    counts = per_truck.groupBy("spn").agg(*[F.count_if(F.col("cohort") == c).alias(f"{c}_trucks") for c in (FAILED, HEALTHY)])
    shares = counts.select("*", *[(F.col(f"{c}_trucks") / F.lit(float(sizes.get(c, 1)))).alias(f"{c}_share") for c in (FAILED, HEALTHY)])
    lift = F.when(F.col("healthy_share") > 0, F.col("failed_share") / F.col("healthy_share"))
    return shares.select("*", lift.alias("lift"), F.col("spn").isin(*WATCHED_CODES).alias("watched"))


FUNNEL_RULES = ["watched", "parsed", "window", "device", "mileage", "status", "source"]


def fault_filter_funnel(
    faults: DataFrame, cohorts: DataFrame, devices: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """Rows and trucks left per cohort after each preselection rule, applied in order.

    Each row gets the number of consecutive rules it passes; counts are summed
    per (cohort, vin) and then per cohort, so no distinct aggregate is needed.
    """
    listed = listed_devices(devices).withColumn("_listed", F.lit(True))
    rows = _anchored(watched_fault_events(faults), cohorts).join(listed, on="device_description", how="left")
    passes = [
        F.lit(True),
        F.col("fault_ts").isNotNull() & F.col("anchor").isNotNull(),
        _in_window(cfg),
        F.coalesce(F.col("_listed"), F.lit(False)),
        _mileage_ok(cfg),
        F.coalesce(F.col("fault_status").isin(*VALID_FAULT_STATUSES), F.lit(False)),
        F.coalesce(F.col("sa") == ENGINE_SOURCE_ADDRESS, F.lit(False)),
    ]
    cumulative = []
    acc = F.lit(True)
    for p in passes:
        acc = acc & p
        cumulative.append(acc)
    per_truck = rows.groupBy("cohort", "vin").agg(
        *[F.count_if(c).alias(f"_s{i + 1}") for i, c in enumerate(cumulative)]
    )
    per_cohort = per_truck.groupBy("cohort").agg(
        *[F.sum(f"_s{i}").alias(f"rows{i}") for i in range(1, 8)],
        *[F.count_if(F.col(f"_s{i}") > 0).alias(f"trucks{i}") for i in range(1, 8)],
    )
    steps = F.array(*[
        F.struct(
            F.lit(i).alias("step"),
            F.lit(FUNNEL_RULES[i - 1]).alias("rule"),
            F.col(f"rows{i}").cast("long").alias("rows"),
            F.col(f"trucks{i}").cast("long").alias("trucks"),
        )
        for i in range(1, 8)
    ])
    return per_cohort.select("cohort", F.inline(steps))


def fault_code_indicators(preselected: DataFrame) -> DataFrame:
    """Each preselected fault with one 0/1 column per watched code."""
    return preselected.select(
        "vin", "fault_ts", "t_diff", "spn",
        *[(F.col("spn") == c).cast("int").alias(c) for c in code_columns()],
    )


def fault_arrival_lag(faults: DataFrame) -> DataFrame:
    """Per fault day: how many records arrived a day or a week late, or early."""
    parsed = parse_fault_times(faults).where(F.col("fault_ts").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("fault_ts"), F.col("received_at")) / F.lit(3_600_000_000.0)
    return (
        parsed.withColumn("_lag", lag)
        .groupBy(F.to_date("fault_ts").alias("fault_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") >= 24).alias("late_1d"),
            F.count_if(F.col("_lag") >= 168).alias("late_7d"),
            F.count_if(F.col("_lag") < 0).alias("early"),
            F.max("_lag").cast("double").alias("max_lag_hours"),
        )
    )


def fault_code_trend(faults: DataFrame, trucks: DataFrame) -> DataFrame:
    """Per model family, fault week (starting Monday) and watched code: trucks reporting it and records.

    Faults are first reduced to one row per (vin, week, code), so the join to
    the truck list carries at most weeks x codes rows per truck however many
    records a truck sends. A truck listed more than once takes the smallest
    family among its rows; faults of unlisted trucks, or of trucks with no
    model code, fall under a null family. Rows whose time cannot be read have
    no week and are left out.
    """
    per_truck = (
        watched_fault_events(faults)
        .where(F.col("fault_ts").isNotNull())
        .groupBy("vin", F.to_date(F.date_trunc("week", "fault_ts")).alias("week_start"), "spn")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    families = trucks.groupBy("vin").agg(F.min(model_family("mdl_7_cd")).alias("model_mjr"))
    return (
        per_truck.join(families, on="vin", how="left")
        .groupBy("model_mjr", "week_start", "spn")
        .agg(F.count(F.lit(1)).alias("trucks"), F.sum("records").cast("long").alias("faults"))
    )
