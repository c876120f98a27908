"""Claims and cohorts: which trucks failed, which are healthy, which to score.

A truck is *failed* when it has a qualifying claim; its features are measured
back from the failure date. A truck under a year in service with no such claim
is *healthy*, measured back from ``as_of``. Every other listed truck is
*scoring*. Cohort is a column, so every later job handles all cohorts in one
plan instead of looping over key lists on the driver.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, VALVE_FAILURE_MODES, RunConfig
from fleetrisk.functions.columns import WHITE_SPACE, day_offset, ts_literal
from fleetrisk.operators.ranking import random_position

FAILED, HEALTHY, SCORING = "failed", "healthy", "scoring"


def qualifying_claims(claims: DataFrame) -> DataFrame:
    """Claim rows whose failure mode is exactly one of the valve failure modes."""
    return claims.where(F.col("failure_mode").isin(*VALVE_FAILURE_MODES))


def failure_date_per_truck(claims: DataFrame) -> DataFrame:
    """One failure date per claimed truck, from its last qualifying sheet row.

    The last row wins even when its date is earlier or missing; ``claims`` counts
    the truck's qualifying rows. VINs are compared as written.
    """
    return (
        qualifying_claims(claims)
        .where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            F.max_by("fail_date", "claim_seq").alias("fail_date"),
            F.count(F.lit(1)).alias("claims"),
        )
    )


def days_in_service(trucks: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    return trucks.withColumn("dis", day_offset(ts_literal(cfg.as_of), "trk_build_date"))


def young_trucks(trucks: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Truck rows under ``young_days`` whole days in service at ``as_of``."""
    return (
        days_in_service(trucks, cfg)
        .where(F.col("dis") < cfg.young_days)
        .select("vin", "trk_build_date", "dis")
    )


def assign_cohorts(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every truck's cohort and anchor time.

    Failed trucks come from the claims (and need not be listed), anchored at
    their failure date. Listed trucks that are young and unclaimed are healthy,
    the rest scoring; both are anchored at ``as_of``. One full outer join of
    two tables already grouped by vin, so no extra shuffle.
    """
    listed = (
        days_in_service(trucks.select("vin", "trk_build_date"), cfg)
        .groupBy("vin")
        .agg(F.max(F.coalesce(F.col("dis") < cfg.young_days, F.lit(False))).alias("young"))
    )
    failed = failure_date_per_truck(claims).select("vin", "fail_date", F.lit(True).alias("claimed"))
    both = listed.join(failed, on="vin", how="full_outer")
    cohort = (
        F.when(F.col("claimed"), F.lit(FAILED))
        .when(F.col("young"), F.lit(HEALTHY))
        .otherwise(F.lit(SCORING))
    )
    anchor = F.when(F.col("claimed"), F.col("fail_date")).otherwise(ts_literal(cfg.as_of))
    return both.select("vin", cohort.alias("cohort"), anchor.cast("timestamp_ntz").alias("anchor"))


def cohort_members(cohorts: DataFrame, cohort: str) -> DataFrame:
    return cohorts.where(F.col("cohort") == cohort).select("vin")


def cap_cohort(members: DataFrame, n: int, seed: int) -> DataFrame:
    """At most ``n`` distinct vins, drawn in a seeded random order."""
    return (
        random_position(members.select("vin").distinct(), [], ["vin"], seed)
        .where(F.col("position") < n)
        .select("vin")
    )


def _plain_vin(vin: Column) -> Column:
    return F.translate(F.btrim(vin, F.lit(WHITE_SPACE)), string.ascii_lowercase, string.ascii_uppercase)


def unmatched_claims(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Qualifying claims whose VIN cell names no listed truck as written, with the truck it likely means.

    That is the only truck whose VIN equals the cell apart from case and
    surrounding white space, and its cohort; both are null if there is none or
    more than one.
    """
    listed = trucks.select("vin").where(F.col("vin").isNotNull()).distinct()
    likely = (
        listed.groupBy(_plain_vin(F.col("vin")).alias("plain"))
        .agg(F.min("vin").alias("truck_vin"), F.count(F.lit(1)).alias("trucks"))
        .where((F.col("trucks") == 1) & (F.col("plain") != ""))
        .select("plain", "truck_vin")
    )
    cohorts = assign_cohorts(trucks, claims, cfg).select(F.col("vin").alias("truck_vin"), "cohort")
    return (
        qualifying_claims(claims)
        .join(listed, on="vin", how="left_anti")
        .withColumn("plain", _plain_vin(F.col("vin")))
        .join(likely, on="plain", how="left")
        .join(cohorts, on="truck_vin", how="left")
        .select("claim_seq", "vin", "fail_date", "truck_vin", "cohort")
    )


def _plain_mode(mode: Column) -> Column:
    """A failure mode without white space and in lower case."""
    return F.translate(F.regexp_replace(mode, r"\p{IsWhite_Space}", ""), string.ascii_uppercase, string.ascii_lowercase)


def misspelt_failure_modes(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Claims whose failure mode is a valve failure mode but for case and spacing, and their trucks' cohorts.

    Such claims do not qualify, so their trucks train as healthy or get scored
    unless another claim qualifies.
    """
    known = F.create_map(*[c for mode in VALVE_FAILURE_MODES for c in (_plain_mode(F.lit(mode)), F.lit(mode))])
    cohorts = assign_cohorts(trucks, claims, cfg).select("vin", "cohort")
    return (
        claims.where(~F.col("failure_mode").isin(*VALVE_FAILURE_MODES))
        .withColumn("likely_mode", F.try_element_at(known, _plain_mode(F.col("failure_mode"))))
        .where(F.col("likely_mode").isNotNull())
        .join(cohorts, on="vin", how="left")
        .select("claim_seq", "vin", "failure_mode", "likely_mode", "cohort")
    )


def trucks_by_age(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per model family and age in days: trucks observed until that age, and how many of them failed at it.

    Trucks without a failure by ``as_of`` are observed until then. Trucks
    without a build date, with an undated failure or with a failure before they
    were built are left out.
    """
    as_of = ts_literal(cfg.as_of)
    built = (
        trucks.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.min("trk_build_date").alias("start"), F.substring(F.min("mdl_7_cd"), 1, 2).alias("model_mjr"))
        .where(F.col("start").isNotNull())
    )
    failed = failure_date_per_truck(claims).select("vin", "fail_date", F.lit(True).alias("claimed"))
    fails = F.coalesce(F.col("fail_date") <= as_of, F.lit(False))
    return (
        built.join(failed, on="vin", how="left")
        .where(F.col("claimed").isNull() | F.col("fail_date").isNotNull())
        .select("model_mjr", fails.alias("fails"), day_offset(F.when(fails, F.col("fail_date")).otherwise(as_of), "start").alias("age_days"))
        .where(F.col("age_days") >= 0)
        .groupBy("model_mjr", "age_days")
        .agg(F.count(F.lit(1)).alias("trucks"), F.count_if("fails").alias("failures"))
    )


def valve_survival_curve(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of each model family's trucks that pass an age without a valve failure (Kaplan-Meier).

    One row per family and age in days at which a truck fails. Trucks are
    counted per age first (see `trucks_by_age`), so the windows hold one row
    per day of age, however many trucks a family has.
    """
    return _survival(trucks_by_age(trucks, claims, cfg))


def _survival(ages: DataFrame) -> DataFrame:
    family = Window.partitionBy("model_mjr")
    at_risk = F.sum("trucks").over(family.orderBy(F.desc("age_days")))
    passed = F.product(1 - F.col("failures") / F.col("at_risk")).over(family.orderBy("age_days"))
    return (
        ages.withColumn("at_risk", at_risk)
        .where(F.col("failures") > 0)
        .select("model_mjr", "age_days", "at_risk", "failures", passed.alias("survival"))
    )


MONTH_DAYS = 30


def forecast_valve_failures(trucks: DataFrame, claims: DataFrame, cfg: RunConfig = DEFAULT, months: int = 6) -> DataFrame:
    """Expected valve failures per model family in each of the next months of 30 days.

    A truck that has not failed at its age fails in a month with the share of
    its family's survival that the month takes away. The curve stays flat after
    its last failure. All steps work on one row per family, day of age and month.
    """
    ages = trucks_by_age(trucks, claims, cfg)
    running = ages.where(F.col("trucks") > F.col("failures")).select(
        "model_mjr", F.col("age_days").alias("age"), (F.col("trucks") - F.col("failures")).alias("running"),
        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month"))
    points = running.withColumn("age_days", F.col("age") + MONTH_DAYS * F.col("month"))
    curve = _survival(ages).select("model_mjr", "age_days", "survival")
    so_far = Window.partitionBy("model_mjr").orderBy("age_days", F.col("month").asc_nulls_first())
    passed = F.coalesce(F.last("survival", ignorenulls=True).over(so_far), F.lit(1.0))
    truck = Window.partitionBy("model_mjr", "age").orderBy("month")
    chance = (F.lag("passed").over(truck) - F.col("passed")) / F.first("passed").over(truck)
    return (
        points.unionByName(curve, allowMissingColumns=True)
        .withColumn("passed", passed)
        .where(F.col("month").isNotNull())
        .withColumn("chance", chance)
        .where(F.col("month") > 0)
        .groupBy("model_mjr", "month")
        .agg(F.sum("running").alias("trucks"), F.sum(F.col("running") * F.col("chance")).alias("expected_failures"))
    )
