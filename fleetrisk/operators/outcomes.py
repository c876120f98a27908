"""What became of past alerts: which were followed by a claim, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.functions.columns import day_offset, midnight, ts_literal
from fleetrisk.operators.cohorts import qualifying_claims
from fleetrisk.operators.smoothing import ewma, latest_risk
from fleetrisk.operators.standins import high_pressure_share

CONFIRMED_WITHIN = dt.timedelta(days=30)


def entered_claims(claims: DataFrame, entries: DataFrame) -> DataFrame:
    """Truck and entry time of every qualifying claim that was entered."""
    known = entries.where(F.col("entered_at").isNotNull()).select("claim_seq", "entered_at")
    return qualifying_claims(claims).where(F.col("vin").isNotNull()).join(known, on="claim_seq").select("vin", "entered_at")


def alert_outcomes(telemetry: DataFrame, trucks: DataFrame, entered: DataFrame, clocks: list[dt.datetime], cfg: RunConfig = DEFAULT,
                   partitions: int = 1) -> DataFrame:
    """Alerts of the model-free score for each run clock, and whether a claim followed within 30 days.

    A run scores listed trucks of a year or more without a claim entered by
    then. All runs share one pass over the telemetry: a truck-day is given to
    the runs whose window holds it, at most sixteen for daily runs. Trucks are
    dealt over ``partitions`` before that, which bounds the rows that one task sorts.
    """
    days = telemetry.groupBy("vin", "day").agg(F.max(high_pressure_share()).alias("score"), F.max("miles").alias("miles"))
    listed = trucks.groupBy("vin").agg(F.max("trk_build_date").alias("built"))
    first = entered.groupBy("vin").agg(F.min("entered_at").alias("claim_entered"))
    runs = F.array(*[F.struct(ts_literal(c).alias("clock"), ts_literal(c - dt.timedelta(days=1)).alias("as_of")) for c in clocks])
    in_window = F.filter(runs, lambda run: day_offset(midnight("day"), run["as_of"]).between(-cfg.telemetry_window_days, 0))
    young = F.coalesce(day_offset("as_of", "built") < cfg.young_days, F.lit(False))
    scored = (
        days.join(listed, on="vin").join(first, on="vin", how="left")
        .repartition(partitions, "vin")
        .select("vin", "day", F.col("score").alias("prob"), "miles", "built", "claim_entered", F.inline(in_window))
        .where(~young & F.coalesce(F.col("claim_entered") > F.col("clock"), F.lit(True)))
    )
    key = ["clock", "vin", "claim_entered"]
    latest = latest_risk(ewma(scored, "prob", cfg.ewma_span, key=key), "ewma", cfg.tail_rows, key=key)
    soon = F.timestamp_diff("MICROSECOND", "clock", "claim_entered") <= CONFIRMED_WITHIN // dt.timedelta(microseconds=1)
    return latest.where(F.col("prob") >= cfg.alert_threshold).select(
        F.to_date("clock").alias("run_date"), "vin", "prob", "miles", "claim_entered", F.coalesce(soon, F.lit(False)).alias("claimed"))


def threshold_report(risks: DataFrame, thresholds: list[float]) -> DataFrame:
    """Per threshold: alerts among trucks with a ``prob`` and ``claimed``, how many were claimed, precision and recall."""
    flags = {t: F.coalesce(F.col("prob") >= t, F.lit(False)) for t in thresholds}
    rows = [F.struct(F.lit(t).alias("threshold"), F.count_if(f).alias("alerts"), F.count_if(f & F.col("claimed")).alias("confirmed")) for t, f in flags.items()]
    counts = risks.agg(F.count(F.lit(1)).alias("scored"), F.count_if("claimed").alias("claimed"), F.array(*rows).alias("rows"))

    def share(total: str):
        return F.when(F.col(total) > 0, F.col("confirmed") / F.col(total)).otherwise(0.0)

    return counts.select("scored", "claimed", F.inline("rows")).select(
        "threshold", "scored", "claimed", "alerts", "confirmed", share("alerts").alias("precision"), share("claimed").alias("recall"))
