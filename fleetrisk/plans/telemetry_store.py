"""Daily telemetry stored by day and brought up to date as raw rows arrive.

Aggregating years of raw engine and pressure rows takes far longer than
aggregating the days that a delivery brings. The stored table therefore has
one partition per day, and a delivery rebuilds only the days it holds rows of,
late ones included. Such a day is built anew from all its raw rows, so the
table always equals one build over everything. Files of other days are not
touched. A run that stops halfway can simply be repeated.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.functions.columns import date_literal
from fleetrisk.operators.telemetry import BAND_COLUMNS, TELEMETRY_COLUMNS, daily_telemetry

STORED = ", ".join(["vin string", *[f"{c} double" for c in BAND_COLUMNS], "miles int, hours int, delivery int, day date"])


@dataclasses.dataclass(frozen=True)
class RawTelemetry:
    """Raw rows of the three telemetry tables: back-pressure bins, engine map and usage."""

    bins: DataFrame
    engine: DataFrame
    usage: DataFrame

    def days(self, day_min: dt.date) -> list[dt.date]:
        """The days from ``day_min`` on that any table has rows of, whether usable or not.

        There is one entry per calendar day, so the list stays small however many rows there are.
        """
        own = [self.bins.select(F.try_to_date("dte", "yyyy-MM-dd").alias("day")), *[t.select(F.col("dte").alias("day")) for t in (self.engine, self.usage)]]
        found = functools.reduce(DataFrame.union, [d.distinct() for d in own]).where(F.col("day") >= date_literal(day_min))
        return sorted(r["day"] for r in found.distinct().collect())

    def on(self, days: list[dt.date]) -> RawTelemetry:
        """The rows of some days only; the filter reaches the scans."""
        dated = [t.where(F.col("dte").isin(days)) for t in (self.engine, self.usage)]
        return RawTelemetry(self.bins.where(F.col("dte").isin([d.isoformat() for d in days])), *dated)


def stored_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """The stored table: the rows of `daily_telemetry`, with the delivery that each day was last built for."""
    rows = spark.read.schema(STORED).parquet(path).where(F.col("vin").isNotNull())
    return rows.select(*TELEMETRY_COLUMNS, "delivery")


def refresh_telemetry(spark: SparkSession, path: str, number: int, delivered: RawTelemetry, everything: RawTelemetry,
                      cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rebuild the days that delivery ``number`` holds rows of, and return the stored table.

    ``everything`` are the raw tables with the delivery in them. Each rebuilt
    day also gets one row without a truck, so that its old rows go even if the
    day has no telemetry any more; readers skip these rows.
    """
    days = delivered.days(cfg.day_min)
    touched = everything.on(days)
    rows = daily_telemetry(touched.bins, touched.engine, touched.usage, cfg.day_min, cfg)
    marks = spark.createDataFrame([(d,) for d in days], "day date")
    built = rows.unionByName(marks, allowMissingColumns=True).withColumn("delivery", F.lit(number))
    by_day = built.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("day").parquet(path)
    return stored_telemetry(spark, path)
