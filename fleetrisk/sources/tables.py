"""Readers for the raw input tables, each with a declared schema.

Every table is read with the schema below rather than an inferred one, so a
source that drifts fails loudly at the scan instead of silently changing a
feature. Tables are Parquet files or folders named ``<table>.parquet`` under a
base path; Catalyst prunes columns and pushes literal filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.functions.columns import date_literal, ts_literal

SCHEMAS: dict[str, T.StructType] = {
    # Truck master list; a re-engined truck has a second row.
    "trucks": T.StructType([
        T.StructField("vin", T.StringType()),
        T.StructField("esn", T.StringType()),
        T.StructField("mdl_7_cd", T.StringType()),
        T.StructField("trk_build_date", T.TimestampNTZType()),
        T.StructField("engine_hp", T.IntegerType()),
        T.StructField("trans_fwd_gears", T.IntegerType()),
        T.StructField("def_tanks_gallons", T.DoubleType()),
    ]),
    # Warranty claim sheet, one row per sheet row; claim_seq is the sheet order.
    "warranty_claims": T.StructType([
        T.StructField("claim_seq", T.LongType()),
        T.StructField("claim_no", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("failure_mode", T.StringType()),
        T.StructField("fail_date", T.TimestampNTZType()),
        T.StructField("dealer_code", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]),
    # When each claim sheet row was entered.
    "claim_entries": T.StructType([
        T.StructField("claim_seq", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]),
    # Allowed telematics devices.
    "telematics_devices": T.StructType([
        T.StructField("device_description", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    # Diagnostic fault records; dtc_date is text in several formats.
    "fault_events": T.StructType([
        T.StructField("vin", T.StringType()),
        T.StructField("dtc_date", T.StringType()),
        T.StructField("odometer_miles", T.DoubleType()),
        T.StructField("engine_hours", T.DoubleType()),
        T.StructField("device_description", T.StringType()),
        T.StructField("sa", T.StringType()),
        T.StructField("spn", T.StringType()),
        T.StructField("fmi", T.IntegerType()),
        T.StructField("fault_status", T.StringType()),
        T.StructField("fault_severity", T.StringType()),
        T.StructField("fault_description", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    # Daily engine operating map: share of the day per rpm/torque cell.
    "engine_cells": T.StructType([
        T.StructField("vin", T.StringType()),
        T.StructField("dte", T.DateType()),
        T.StructField("engine_speed_rpm_bin", T.IntegerType()),
        T.StructField("engine_torque_pct", T.DoubleType()),
        T.StructField("avg_hp", T.DoubleType()),
        T.StructField("bin_percent", T.DoubleType()),
    ]),
    # Daily exhaust back-pressure histogram; dte is yyyy-MM-dd text.
    "backpressure_bins": T.StructType([
        T.StructField("vin", T.StringType()),
        T.StructField("dte", T.StringType()),
        T.StructField("bp_bin", T.IntegerType()),
        T.StructField("counts", T.LongType()),
    ]),
    # Miles and engine hours per truck and day.
    "daily_usage": T.StructType([
        T.StructField("vin", T.StringType()),
        T.StructField("dte", T.DateType()),
        T.StructField("miles", T.DoubleType()),
        T.StructField("hours", T.DoubleType()),
    ]),
    # Truck sales to fleets.
    "fleet_owners": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("fleetname", T.StringType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("dealer_code", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


class TablesKnownAt(Tables):
    """The input tables as far as they were known at ``clock``.

    Claims count from their entry and faults from their receipt. Later days are
    cut from the engine and usage tables, which every telemetry row needs.
    """

    def __init__(self, spark: SparkSession, base: str, clock: dt.datetime):
        super().__init__(spark, base)
        self.clock = clock

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name == "warranty_claims":
            entered = read_table(self.spark, self.base, "claim_entries").where(F.col("entered_at") <= ts_literal(self.clock))
            return table.join(entered, on="claim_seq", how="left_semi")
        if name == "fault_events":
            return table.where(F.col("received_at") <= ts_literal(self.clock))
        if name in ("engine_cells", "daily_usage"):
            return table.where(F.col("dte") <= date_literal(self.clock.date()))
        return table
