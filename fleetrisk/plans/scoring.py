"""Scoring jobs: save the scoring features in shards, score them with the
trained ensemble, smooth each truck's daily probabilities into alerts, and
publish the alerts with fleet names as a dated table."""

from __future__ import annotations

import logging
import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.ml.models import FittedEnsemble, ModelConfig
from fleetrisk.operators import sampling as sa
from fleetrisk.operators import smoothing as sm
from fleetrisk.operators.cohorts import SCORING
from fleetrisk.operators.features import FEATURE_COLUMNS, plan_features
from fleetrisk.plans import jobs
from fleetrisk.plans.outputs import exists, output_folder, report_counts
from fleetrisk.plans.training import load_ensemble
from fleetrisk.session import list_folders, run_folder
from fleetrisk.sources.tables import Tables

log = logging.getLogger(__name__)


def planned_scoring_features(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Feature rows of the scoring cohort; nothing is computed for other trucks."""
    scoring = jobs.saved_cohorts(spark, base, cfg).where(F.col("cohort") == SCORING)
    return plan_features(Tables(spark, base), cfg, cohorts=scoring).features


def shard_scoring_trucks(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scoring trucks with feature rows, in shards of at most ``shard_size`` trucks."""
    features = planned_scoring_features(spark, base, cfg)
    return sa.shard_trucks(features, cfg.shard_size, cfg.sample_seed + 2)


def prepare_scoring_features(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the scoring cohort's feature rows, one folder per shard, replacing any earlier run.

    ``report_counts(spark, "scoring_features", base, cfg)`` returns the rows of each shard.
    """
    built = output_folder(spark, "unsharded_features", base, cfg)
    with jobs.inputs_checked(spark, base, cfg):
        planned_scoring_features(spark, base, cfg).write.mode("overwrite").parquet(built)
    features = spark.read.parquet(built)
    rows = features.join(sa.shard_trucks(features, cfg.shard_size, cfg.sample_seed + 2), on="vin", how="inner")
    out = output_folder(spark, "scoring_features", base, cfg)
    whole = rows.repartition("shard").write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy("shard").parquet(out)
    written = spark.read.parquet(out).select(*FEATURE_COLUMNS, F.col("shard").cast("int"))
    for r in report_counts(spark, "scoring_features", base, cfg, written.groupBy("shard").count()).orderBy("shard").collect():
        log.info("scoring features: shard %d has %d rows", r["shard"], r["count"])
    return written


def scoring_feature_table(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """All saved scoring shards of this run, written first if absent."""
    out = output_folder(spark, "scoring_features", base, cfg)
    if exists(spark, out):
        return spark.read.parquet(out).select(*FEATURE_COLUMNS, F.col("shard").cast("int"))
    return prepare_scoring_features(spark, base, cfg)


def score_feature_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every scoring feature row with the trained ensemble's failure probability."""
    ensemble = load_ensemble(spark, base, cfg)
    rows = planned_scoring_features(spark, base, cfg)
    scored = ensemble.score(sa.with_hp_category(rows), keep_members=False)
    return scored.select(*FEATURE_COLUMNS, "prob")


def recent_risk(ensemble: FittedEnsemble, features: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each truck's recent smoothed failure probability from its scored feature rows."""
    scored = ensemble.score(sa.with_hp_category(features), keep_members=False)
    smoothed = sm.ewma(scored, "prob", cfg.ewma_span, order=["day", "prob"])
    return sm.latest_risk(smoothed, "ewma", cfg.tail_rows, order=["day", "prob"])


def score_and_alert(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, feature_set: str = "m1", mc: ModelConfig = ModelConfig()) -> DataFrame:
    """Score every scoring shard, smooth per truck, and save trucks at or above the threshold."""
    ensemble = load_ensemble(spark, base, cfg, feature_set, mc)
    latest = recent_risk(ensemble, scoring_feature_table(spark, base, cfg), cfg)
    alerts = sm.risk_alerts(latest, cfg.alert_threshold)
    out = output_folder(spark, f"alerts_{feature_set}", base, cfg)
    alerts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PUBLISHED_NAME = re.compile(r"fleet_risk_(\d{4})_(\d{2})_(\d{2})")


def published_table_name(cfg: RunConfig) -> str:
    return f"fleet_risk_{cfg.run_date_suffix}"


def publish_fleet_risk_table(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Join alerts to fleet sales and publish them as the run date's table.

    A same-day table is dropped and replaced; other dates' tables stay. An
    alert without a sale is dropped, one with k sales appears k times.
    """
    return _publish(spark, jobs.risk_alerts(spark, base, cfg), base, published_table_name(cfg))


def publish_model_alerts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Join the trained model's alerts to fleet sales and publish them as ``model_alerts_<run date>``.

    Same-day tables, alerts without a sale and repeated sales are treated as in
    `publish_fleet_risk_table`.
    """
    return _publish(spark, score_and_alert(spark, base, cfg), base, f"model_alerts_{cfg.run_date_suffix}")


def _publish(spark: SparkSession, alerts: DataFrame, base: str, name: str) -> DataFrame:
    fleets = Tables(spark, base).fleet_owners.select("vin", "fleetname")
    report = alerts.join(fleets, on="vin", how="inner").select("vin", "fleetname", "prob", "miles")
    path = run_folder(spark, "published", name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    report.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def alerts_per_fleet(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Flagged trucks and their highest risk per fleet, from the published table."""
    published = publish_fleet_risk_table(spark, base, cfg)
    per_truck = published.groupBy("fleetname", "vin").agg(F.max("prob").alias("p"))
    return per_truck.groupBy("fleetname").agg(
        F.count(F.lit(1)).cast("long").alias("trucks"), F.max("p").alias("max_prob"))


def published_risk_tables(spark: SparkSession) -> DataFrame:
    """Rows of every completely written dated risk table in the shared folder, with its run date."""
    root = os.path.dirname(run_folder(spark, "published", "any"))
    paths = [os.path.join(root, n) for n in sorted(list_folders(spark, root)) if PUBLISHED_NAME.fullmatch(n)]
    paths = [p for p in paths if exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "vin string, fleetname string, prob double, miles int, run_date date")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"fleet_risk_(\d{4}_\d{2}_\d{2})/", 1)
    return spark.read.parquet(*paths).select(
        "vin", "fleetname", "prob", "miles", F.to_date(folder, "yyyy_MM_dd").alias("run_date"))


def fleet_risk_history(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per fleet and run date, flagged trucks and their highest risk over all published tables.

    This run's table is published first. A fleet appears for the run dates
    on which it had flagged trucks; ``trucks_change`` is the change from its
    previous such run (null for its first), so a fleet whose flagged count
    keeps rising stands out. The window holds one row per run date of one
    fleet.
    """
    publish_fleet_risk_table(spark, base, cfg)
    per_truck = published_risk_tables(spark).groupBy("fleetname", "run_date", "vin").agg(F.max("prob").alias("p"))
    per_run = per_truck.groupBy("fleetname", "run_date").agg(
        F.count(F.lit(1)).cast("long").alias("trucks"), F.max("p").alias("max_prob"))
    previous = F.lag("trucks").over(Window.partitionBy("fleetname").orderBy("run_date"))
    return per_run.withColumn("trucks_change", F.col("trucks") - previous)
