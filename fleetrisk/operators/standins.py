"""Deterministic stand-in scores derived from the feature table.

Smoothing, alerting and evaluation are checked end to end on a score that
needs no fitted model: the day's share of back-pressure samples in the two
highest bands, which rises before a valve failure. Stand-ins have one row per
truck-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.operators.cohorts import FAILED, HEALTHY, SCORING


def high_pressure_share():
    """Share of the day's back-pressure samples in the two highest bands."""
    return F.col("bp3") + F.col("bp4")


def scoring_standin(features: DataFrame) -> DataFrame:
    """Per scoring truck-day: prob = largest high-pressure share, miles = largest miles."""
    return (
        features.where(F.col("cohort") == SCORING)
        .groupBy("vin", "day")
        .agg(F.max(high_pressure_share()).alias("prob"), F.max("miles").alias("miles"))
    )


def labelled_standin(features: DataFrame) -> DataFrame:
    """Per failed (label 1) or healthy (label 0) truck-day: the largest high-pressure share."""
    return (
        features.where(F.col("cohort").isin(FAILED, HEALTHY))
        .groupBy("vin", "day")
        .agg(
            F.max(high_pressure_share()).alias("prob"),
            F.max((F.col("cohort") == FAILED).cast("int")).alias("label"),
        )
    )


def raw_prediction(prob: str = "prob"):
    """Class 1 when the probability exceeds one half."""
    return (F.col(prob) > 0.5).cast("int")
