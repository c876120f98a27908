"""Daily telemetry: usage, engine operating bands and back-pressure shares per truck-day.

Each histogram is one scan and one aggregate: the band of every raw row is
computed in place and summed with conditional aggregates keyed by
``(vin, day)``, so the wide row comes straight out of a partial/final hash
aggregate instead of a long table, a shuffle and a pivot. Torque and power
come from the same scan of the engine map. All range filters are literals and
reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import BAND_COUNT, DEFAULT, POWER_COLUMNS, PRESSURE_COLUMNS, TORQUE_COLUMNS, RunConfig
from fleetrisk.functions.columns import band, date_literal, whole_number


def _band_sums(value: Column, band_no: Column, prefix: str) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(band_no == i, value)), F.lit(0.0)).cast("double").alias(f"{prefix}{i}")
        for i in range(BAND_COUNT)
    ]


def usage_since(
    usage: DataFrame,
    day_min: dt.date = DEFAULT.day_min,
    trucks: DataFrame | None = None,
    day_max: dt.date | None = None,
) -> DataFrame:
    """Daily miles and hours from ``day_min`` on, truncated to whole numbers.

    ``trucks`` (a one-column frame of vins) restricts the rows with a semi join.
    """
    rows = usage.where(F.col("dte") >= date_literal(day_min))
    if day_max is not None:
        rows = rows.where(F.col("dte") <= date_literal(day_max))
    if trucks is not None:
        rows = rows.join(trucks.select("vin"), on="vin", how="left_semi")
    return rows.select(
        "vin",
        F.col("dte").alias("day"),
        whole_number("miles").alias("miles"),
        whole_number("hours").alias("hours"),
    )


def usable_engine_rows(engine: DataFrame, cfg: RunConfig = DEFAULT) -> Column:
    """Predicate of engine-map rows in the usable operating range (nulls fail)."""
    return F.coalesce(
        (F.col("engine_speed_rpm_bin") > 900)
        & (F.col("engine_torque_pct") > 0)
        & (F.col("engine_torque_pct") <= 120)
        & (F.col("avg_hp") > 0)
        & (F.col("avg_hp") < 400),
        F.lit(False),
    )


def engine_bands(
    engine: DataFrame,
    day_min: dt.date = DEFAULT.day_min,
    cfg: RunConfig = DEFAULT,
    day_max: dt.date | None = None,
    families: tuple[str, ...] = ("tq", "hp"),
) -> DataFrame:
    """Per truck-day, the share of time in each torque band and each power band.

    Bands are the integer part of the value divided by the band width; repeated
    rows each count, and null shares are ignored.
    """
    rows = engine.where(F.col("dte") >= date_literal(day_min)).where(usable_engine_rows(engine, cfg))
    if day_max is not None:
        rows = rows.where(F.col("dte") <= date_literal(day_max))
    aggs: list[Column] = []
    if "tq" in families:
        aggs += _band_sums(F.col("bin_percent"), band("engine_torque_pct", cfg.torque_band_width), "tq")
    if "hp" in families:
        aggs += _band_sums(F.col("bin_percent"), band("avg_hp", cfg.power_band_width), "hp")
    return rows.groupBy("vin", F.col("dte").alias("day")).agg(*aggs)


def torque_histogram(engine: DataFrame, day_min: dt.date = DEFAULT.day_min, cfg: RunConfig = DEFAULT) -> DataFrame:
    return engine_bands(engine, day_min, cfg, families=("tq",)).select("vin", "day", *TORQUE_COLUMNS)


def power_histogram(engine: DataFrame, day_min: dt.date = DEFAULT.day_min, cfg: RunConfig = DEFAULT) -> DataFrame:
    return engine_bands(engine, day_min, cfg, families=("hp",)).select("vin", "day", *POWER_COLUMNS)


def pressure_day_totals(
    bins: DataFrame,
    day_min: dt.date = DEFAULT.day_min,
    cfg: RunConfig = DEFAULT,
    day_max: dt.date | None = None,
) -> DataFrame:
    """Per truck-day: the sample total, the number of usable bins and each band's sum.

    Usable rows have ``bp_bin`` under the limit, a count, and a readable day.
    The day is ``yyyy-MM-dd`` text; readable text is fixed-width, so the day
    bounds are also applied as text comparisons that Parquet can prune on.
    A column ``day`` with the parsed text is used if there is one.
    """
    rows = bins.where(
        (F.col("bp_bin") < cfg.pressure_bin_limit)
        & F.col("counts").isNotNull()
        & (F.col("dte") >= F.lit(day_min.isoformat()))
    )
    if day_max is not None:
        rows = rows.where(F.col("dte") <= F.lit(day_max.isoformat()))
    band_no = band("bp_bin", cfg.pressure_band_width)
    sums = [
        F.sum("counts").alias("total"),
        F.count(F.lit(1)).alias("bins"),
        *[
            F.coalesce(F.sum(F.when(band_no == i, F.col("counts"))), F.lit(0)).alias(f"_c{i}")
            for i in range(BAND_COUNT)
        ],
    ]
    readable = F.col("day").isNotNull() & (F.col("day") >= date_literal(day_min))
    if "day" in rows.columns:
        return rows.where(readable).groupBy("vin", "day").agg(*sums)
    # A text is parsed once per truck-day. Without the condition on the count, Spark would parse it for every raw row.
    day = F.when(F.col("bins") > 0, F.try_to_date("dte", "yyyy-MM-dd")).alias("day")
    return rows.groupBy("vin", "dte").agg(*sums).select("vin", day, "total", "bins", *[f"_c{i}" for i in range(BAND_COUNT)]).where(readable)


def pressure_shares(
    bins: DataFrame,
    day_min: dt.date = DEFAULT.day_min,
    cfg: RunConfig = DEFAULT,
    day_max: dt.date | None = None,
) -> DataFrame:
    """Per truck-day, each 80-unit band's share of the day's back-pressure samples.

    The day total includes negative bins, which have no column of their own.
    Days whose samples sum to zero have no shares and give no row.
    """
    totals = pressure_day_totals(bins, day_min, cfg, day_max).where(F.col("total") > 0)
    return totals.select(
        "vin",
        "day",
        *[(F.col(f"_c{i}").cast("double") / F.col("total").cast("double")).alias(PRESSURE_COLUMNS[i])
          for i in range(BAND_COUNT)],
    )


def empty_pressure_days(bins: DataFrame, day_min: dt.date = DEFAULT.day_min, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Truck-days with usable back-pressure rows whose counts sum to zero."""
    return pressure_day_totals(bins, day_min, cfg).where(F.col("total") == 0).select("vin", "day", "bins")


BAND_COLUMNS = [*PRESSURE_COLUMNS, *TORQUE_COLUMNS, *POWER_COLUMNS]
TELEMETRY_COLUMNS = ["vin", "day", *BAND_COLUMNS, "miles", "hours"]


def daily_telemetry(
    bins: DataFrame,
    engine: DataFrame,
    usage: DataFrame,
    day_min: dt.date = DEFAULT.day_min,
    cfg: RunConfig = DEFAULT,
    day_max: dt.date | None = None,
) -> DataFrame:
    """One wide row per truck-day with pressure shares, engine bands and usage.

    Inner joins on ``(vin, day)``: a day missing from any source drops out, and
    a day with k usage rows gives k rows. The two aggregates are already
    partitioned on the join keys, so only usage is shuffled for the joins.
    """
    pressure = pressure_shares(bins, day_min, cfg, day_max)
    bands = engine_bands(engine, day_min, cfg, day_max)
    daily_usage = usage_since(usage, day_min, day_max=day_max)
    return (
        pressure.join(bands, on=["vin", "day"], how="inner")
        .join(daily_usage, on=["vin", "day"], how="inner")
        .select(*TELEMETRY_COLUMNS)
    )
