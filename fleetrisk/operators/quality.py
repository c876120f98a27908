"""Input monitoring: row and truck counts per source, per-check failure counts,
approximate daily coverage, and which cohorts have telemetry and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig, VALID_FAULT_STATUSES, WATCHED_CODES, VALVE_FAILURE_MODES, ENGINE_SOURCE_ADDRESS
from fleetrisk.functions.columns import day_offset, midnight, parse_fault_time
from fleetrisk.operators.faults import listed_devices
from fleetrisk.operators.telemetry import usable_engine_rows


def _stack(df: DataFrame, key_cols: list[str], entries: list[tuple[str, ...]], names: list[str]) -> DataFrame:
    """Turn one wide row per key into one row per entry (a literal label plus columns)."""
    structs = []
    for entry in entries:
        fields = [F.lit(entry[0]).alias(names[0])]
        fields += [F.col(c).alias(n) for c, n in zip(entry[1:], names[1:])]
        structs.append(F.struct(*fields))
    return df.select(*key_cols, F.inline(F.array(*structs)))


def distinct_trucks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct non-null vins per source table."""
    parts = []
    for name, df in tables.items():
        per_vin = df.groupBy("vin").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_vin.agg(
            F.lit(name).alias("source"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count("vin").cast("long").alias("trucks"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_trucks(engine: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and a HyperLogLog++ estimate of distinct trucks."""
    return engine.groupBy("dte").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("vin", rsd).cast("long").alias("trucks"),
    )


def _checks(df: DataFrame, source: str, checks: dict[str, Column]) -> DataFrame:
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(c, F.lit(True))).alias(f"_{k}") for k, c in checks.items()],
    )
    out = _stack(wide, [], [(k, f"_{k}", "_rows") for k in checks], ["check", "failing", "rows"])
    return out.select(F.lit(source).alias("source"), "check",
                      F.col("failing").cast("long"), F.col("rows").cast("long"))


def input_quality_report(
    faults: DataFrame, devices: DataFrame, engine: DataFrame, bins: DataFrame,
    usage: DataFrame, claims: DataFrame, trucks: DataFrame,
) -> DataFrame:
    """Raw rows failing each input check, per table, with the table's row count.

    Each table is scanned once; a null in a checked value counts as failing.
    """
    listed = listed_devices(devices).withColumn("_listed", F.lit(True))
    fault_rows = faults.join(listed, on="device_description", how="left")
    parts = [
        _checks(fault_rows, "fault_events", {
            "time_unreadable": parse_fault_time("dtc_date").isNull(),
            "code_unwatched": ~F.col("spn").isin(*WATCHED_CODES),
            "device_unlisted": F.col("_listed").isNull(),
            "status_invalid": ~F.col("fault_status").isin(*VALID_FAULT_STATUSES),
            "sa_not_engine": F.col("sa") != ENGINE_SOURCE_ADDRESS,
        }),
        _checks(engine, "engine_cells", {"out_of_range": ~usable_engine_rows(engine)}),
        _checks(bins, "backpressure_bins", {
            "out_of_range": (F.col("bp_bin") >= 400) | F.col("counts").isNull()
            | F.try_to_date("dte", "yyyy-MM-dd").isNull(),
        }),
        _checks(usage, "daily_usage", {
            "miles_null": F.col("miles").isNull(),
            "miles_negative": F.coalesce(F.col("miles") < 0, F.lit(False)),
        }),
        _checks(claims, "warranty_claims", {
            "mode_unqualified": ~F.col("failure_mode").isin(*VALVE_FAILURE_MODES),
            "date_null": F.col("fail_date").isNull(),
        }),
        _checks(trucks, "trucks", {"build_date_null": F.col("trk_build_date").isNull()}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def telemetry_coverage(cohorts: DataFrame, telemetry: DataFrame, trucks: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per cohort: trucks, trucks with telemetry, trucks with features, feature rows.

    A telemetry row in its truck's window gives one feature row per row of the
    truck list, so one pass over the telemetry counts both.
    """
    offset = day_offset(midnight("day"), "anchor")
    windowed = F.count_if(offset.between(-cfg.telemetry_window_days, 0)).alias("_days")
    reporting = telemetry.select("vin", "day").join(cohorts.select("vin", "anchor"), on="vin").groupBy("vin").agg(windowed)
    listed = trucks.groupBy("vin").agg(F.count(F.lit(1)).alias("_listed"))
    rows = F.coalesce(F.col("_days") * F.col("_listed"), F.lit(0))
    return (
        cohorts.select("vin", "cohort")
        .join(reporting, on="vin", how="left")
        .join(listed, on="vin", how="left")
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("trucks"),
            F.count("_days").alias("with_telemetry"),
            F.count_if(rows > 0).alias("with_features"),
            F.sum(rows).cast("long").alias("feature_rows"),
        )
    )
