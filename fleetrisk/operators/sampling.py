"""Choosing training rows: capped and sampled trucks, stratified healthy rows,
labels, complete rows, and a reproducible hold-out split.

Every draw is an exact-size choice in a seeded random order (see
``ranking.random_position``), so sizes are exact, reruns agree, and no group
is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig, numeric_features
from fleetrisk.operators.cohorts import FAILED, HEALTHY, SCORING
from fleetrisk.operators.ranking import random_position

# Columns that identify a feature row for ordering draws; repeats are identical rows.
ROW_KEY = ["vin", "day", "t_diff", "mdl_7_cd", "engine_hp", "trans_fwd_gears", "def_tanks_gallons", "miles",
           "hours", "bp0", "bp1", "bp2", "bp3", "bp4"]


def training_features(features: DataFrame, capped_healthy: DataFrame) -> DataFrame:
    """Rows (with ``vin`` and ``cohort``) of every failed truck and of the capped healthy trucks."""
    failed = features.where(F.col("cohort") == FAILED)
    healthy = features.where(F.col("cohort") == HEALTHY).join(capped_healthy.select("vin"), on="vin", how="left_semi")
    return failed.unionByName(healthy)


def sample_trucks(rows: DataFrame, per_cohort: dict[str, int], seed: int) -> DataFrame:
    """All rows of up to ``per_cohort[c]`` trucks of each cohort, drawn without replacement."""
    vins = rows.select("cohort", "vin").distinct().where(F.col("cohort").isin(*per_cohort))
    limit = F.create_map(*[x for c, n in per_cohort.items() for x in (F.lit(c), F.lit(n))])
    chosen = random_position(vins, ["cohort"], ["vin"], seed).where(F.col("position") < limit[F.col("cohort")])
    return rows.join(chosen.select("vin"), on="vin", how="left_semi")


def sample_training_trucks(training_rows: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """All rows of up to 40 failed and 160 healthy trucks that have feature rows."""
    return sample_trucks(
        training_rows, {FAILED: cfg.train_failed_trucks, HEALTHY: cfg.train_healthy_trucks}, cfg.sample_seed + 1
    )


def stratified_sample(rows: DataFrame, strata: list[str], fraction: float, seed: int) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (ties to even) of every stratum of n rows.

    Rows with a null stratum value are dropped.
    """
    usable = rows.where(F.greatest(*[F.col(c).isNull() for c in strata]) == F.lit(False))
    ranked = random_position(usable, strata, [c for c in ROW_KEY if c in rows.columns], seed, size_out="_n")
    keep = F.bround(F.col("_n") * F.lit(fraction), 0)
    return ranked.where(F.col("position") < keep).drop("position", "_n")


def stratified_healthy_sample(sampled: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """A fifth of the sampled healthy rows within every (model family, horsepower) group."""
    healthy = sampled.where(F.col("cohort") == HEALTHY)
    return stratified_sample(healthy, ["model_mjr", "engine_hp"], cfg.healthy_row_fraction, cfg.sample_seed)


def with_hp_category(df: DataFrame) -> DataFrame:
    """Horsepower as a category: its decimal text."""
    return df.withColumn("engine_hp_cat", F.col("engine_hp").cast("string"))


def training_mix(sampled: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Sampled failed rows with label 1 plus the stratified healthy rows with label 0."""
    failed = sampled.where(F.col("cohort") == FAILED).withColumn("label", F.lit(1))
    healthy = stratified_healthy_sample(sampled, cfg).withColumn("label", F.lit(0))
    return with_hp_category(failed.unionByName(healthy))


def complete_rows(rows: DataFrame, feature_set: str = "m1") -> DataFrame:
    """Rows whose chosen numeric features are all present."""
    return rows.dropna(how="any", subset=numeric_features(feature_set))


def labelled_training_rows(features: DataFrame, feature_set: str = "m1") -> DataFrame:
    """All failed (label 1) and healthy (label 0) feature rows with complete numeric features."""
    rows = features.where(F.col("cohort").isin(FAILED, HEALTHY)).withColumn(
        "label", (F.col("cohort") == FAILED).cast("int")
    )
    return with_hp_category(complete_rows(rows, feature_set))


def train_valid_split(rows: DataFrame, holdout: float = 0.2, seed: int = 1) -> DataFrame:
    """Mark exactly ``round(holdout * n)`` rows 'holdout' and the rest 'fit', by row.

    The draw depends only on row values and the seed, never on partitioning.
    """
    key = [c for c in ROW_KEY + ["cohort", "label"] if c in rows.columns]
    ranked = random_position(rows, [], key, seed, size_out="_n")
    split = F.when(F.col("position") < F.bround(F.col("_n") * F.lit(holdout), 0), "holdout").otherwise("fit")
    return ranked.withColumn("split", split).drop("position", "_n")


def hold_out_trucks(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Mark all rows of a share of each label's trucks (rounded down) 'holdout' and the others 'fit'."""
    trucks = random_position(rows.select("label", "vin").distinct(), ["label"], ["vin"], seed, size_out="_n")
    held = trucks.select("label", "vin", (F.col("position") < F.floor(F.col("_n") * fraction)).alias("_held"))
    return rows.join(held, on=["label", "vin"]).withColumn("split", F.when(F.col("_held"), "holdout").otherwise("fit")).drop("_held")


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Rows and trucks per split ('fit', 'holdout', 'all') and label, zeros included."""
    per_truck = split_rows.groupBy("split", "label", "vin").agg(F.count(F.lit(1)).alias("_n"))
    both = per_truck.unionByName(
        per_truck.groupBy("label", "vin").agg(F.sum("_n").alias("_n")).withColumn("split", F.lit("all"))
    )
    counts = both.groupBy("split", "label").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("trucks")
    )
    grid = split_rows.sparkSession.createDataFrame(
        [(s, c) for s in ("fit", "holdout", "all") for c in (0, 1)], "split string, label int"
    )
    return grid.join(counts, on=["split", "label"], how="left").fillna(0, subset=["rows", "trucks"])


def shard_trucks(features: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Scoring trucks with feature rows, numbered into shards 1..k of at most ``shard_size``."""
    vins = features.where(F.col("cohort") == SCORING).select("vin").distinct()
    ranked = random_position(vins, [], ["vin"], seed)
    return ranked.select("vin", (F.floor(F.col("position") / shard_size) + 1).cast("int").alias("shard"))
