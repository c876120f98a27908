"""Training jobs: save the training features, sample and label them, split,
fit the ensemble, and report hold-out quality.

The training feature table is written once per run (replacing an earlier
run's) and every later step reads it back, which also cuts the lineage of the
feature plan before the iterative fits.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig, numeric_features
from fleetrisk.ml import models as mo
from fleetrisk.operators import sampling as sa
from fleetrisk.operators import smoothing as sm
from fleetrisk.operators.cohorts import HEALTHY, cap_cohort, cohort_members
from fleetrisk.operators.evaluation import per_class_report
from fleetrisk.operators.features import plan_features
from fleetrisk.plans.jobs import inputs_checked, saved_cohorts
from fleetrisk.plans.outputs import exists, output_folder, report_counts, run_id, written_once
from fleetrisk.sources.tables import Tables

log = logging.getLogger(__name__)
_ENSEMBLES: dict[tuple, mo.FittedEnsemble] = {}


def prepare_training_features(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the feature rows of every failed truck and of up to ``healthy_cap`` healthy ones.

    ``report_counts(spark, "training_features", base, cfg)`` returns the rows of each cohort.
    """
    out = output_folder(spark, "training_features", base, cfg)
    with inputs_checked(spark, base, cfg):
        cohorts = saved_cohorts(spark, base, cfg)
        capped = cap_cohort(cohort_members(cohorts, HEALTHY), cfg.healthy_cap, cfg.sample_seed)
        chosen = written_once(spark, output_folder(spark, "training_trucks", base, cfg), lambda: sa.training_features(cohorts, capped))
        plan_features(Tables(spark, base), cfg, cohorts=chosen, few_trucks=True).features.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    for r in report_counts(spark, "training_features", base, cfg, written.groupBy("cohort").count()).collect():
        log.info("training features: cohort %s has %d rows", r["cohort"], r["count"])
    return written


def training_feature_table(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The saved training features of this run, written first if absent."""
    out = output_folder(spark, "training_features", base, cfg)
    if exists(spark, out):
        return spark.read.parquet(out)
    return prepare_training_features(spark, base, cfg)


def sample_training_trucks(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """All rows of up to 40 failed and 160 healthy trucks with training features."""
    return sa.sample_training_trucks(training_feature_table(spark, base, cfg), cfg)


def stratified_healthy_sample(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """A fifth of the sampled healthy rows per model family and horsepower."""
    return sa.stratified_healthy_sample(sample_training_trucks(spark, base, cfg), cfg)


def training_mix(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Labelled training rows: sampled failed rows plus the stratified healthy rows."""
    return sa.training_mix(sample_training_trucks(spark, base, cfg), cfg)


def complete_feature_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT,
                          feature_set: str = "m1") -> DataFrame:
    """Training mix rows with all numeric features of the chosen set present."""
    return sa.complete_rows(training_mix(spark, base, cfg), feature_set)


def train_valid_split(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Complete training rows marked 'fit' or 'holdout' (exactly a fifth held out)."""
    return sa.train_valid_split(complete_feature_rows(spark, base, cfg), cfg.holdout_fraction, cfg.split_seed)


def class_balance(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rows and trucks by split and label."""
    return sa.class_balance(train_valid_split(spark, base, cfg))


def split_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The rows of `train_valid_split`, written once per run."""
    return written_once(spark, output_folder(spark, "split_rows", base, cfg), lambda: train_valid_split(spark, base, cfg))


def fit_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, feature_set: str = "m1") -> DataFrame:
    """Rows to fit a feature set on: the fit rows, and those that only this set keeps.

    The hold-out rows are therefore the same for every set.
    """
    fit = split_rows(spark, base, cfg).where(F.col("split") == "fit").drop("split")
    if feature_set == "m1":
        return fit
    partial = F.greatest(*[F.col(c).isNull() for c in numeric_features("m1")])
    return fit.unionByName(complete_feature_rows(spark, base, cfg, feature_set).where(partial))


def load_ensemble(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, feature_set: str = "m1",
                  mc: mo.ModelConfig = mo.ModelConfig()) -> mo.FittedEnsemble:
    """The ensemble fitted on this run's fit rows with a feature set; trained and saved first if absent."""
    key = (spark.sparkContext.applicationId, run_id(spark, base, cfg), feature_set, mc)
    if key not in _ENSEMBLES:
        digest = hashlib.sha1(repr(mc).encode()).hexdigest()[:10]
        path = output_folder(spark, f"model_{feature_set}_{digest}", base, cfg)
        if exists(spark, path + "/meta"):
            _ENSEMBLES[key] = mo.FittedEnsemble.load(spark, path)
        else:
            balance = report_counts(spark, "class_balance", base, cfg, sa.class_balance(split_rows(spark, base, cfg)))
            for r in balance.where(F.col("split") != "all").collect():
                log.info("class balance: %s label %d has %d rows", r["split"], r["label"], r["rows"])
            _ENSEMBLES[key] = mo.fit_ensemble(fit_rows(spark, base, cfg, feature_set), mc, feature_set)
            _ENSEMBLES[key].save(path)
    return _ENSEMBLES[key]


def _holdout_predictions(spark: SparkSession, base: str, cfg: RunConfig, feature_set: str = "m1",
                         mc: mo.ModelConfig = mo.ModelConfig()) -> DataFrame:
    holdout = split_rows(spark, base, cfg).where(F.col("split") == "holdout")
    scored = load_ensemble(spark, base, cfg, feature_set, mc).score(holdout)
    names = ["xgb", "svc", "ann", "nb", "ensemble"]
    cols = ["p_xgb", "p_svc", "p_ann", "p_nb", "prob"]
    return scored.select(
        "vin", "day", "label",
        F.inline(F.array(*[F.struct(F.lit(n).alias("model"), F.col(c).alias("p")) for n, c in zip(names, cols)])),
    )


def compare_feature_sets(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT,
                         mc: mo.ModelConfig = mo.ModelConfig()) -> DataFrame:
    """Hold-out quality per model with (m1) and without (m2) miles and hours; both ensembles are kept for scoring."""
    preds = [_holdout_predictions(spark, base, cfg, s, mc).withColumn("feature_set", F.lit(s)) for s in ("m1", "m2")]
    both = preds[0].unionByName(preds[1]).withColumn("prediction", (F.col("p") > 0.5).cast("int"))
    return per_class_report(both, ["feature_set", "model"]).select(
        "feature_set", "model", "class", "precision", "recall", "f1", "support", "accuracy")


def train_failure_model(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Fit the ensemble and report hold-out precision, recall, F1 and support per model and class.

    ``report_counts(spark, "class_balance", base, cfg)`` returns the rows it was fitted and tested on.
    """
    preds = _holdout_predictions(spark, base, cfg).withColumn("prediction", (F.col("p") > 0.5).cast("int"))
    return per_class_report(preds, ["model"]).select(
        "model", "class", "precision", "recall", "f1", "support", "accuracy")


def evaluate_models(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, mc: mo.ModelConfig = mo.ModelConfig()) -> DataFrame:
    """Hold-out report per model on raw and on seven-row smoothed predictions."""
    preds = _holdout_predictions(spark, base, cfg, mc=mc)
    raw = preds.select("model", "label", F.lit("raw").alias("mode"), (F.col("p") > 0.5).cast("int").alias("prediction"))
    smooth = sm.rolling_mean(preds, "p", cfg.rolling_rows, key=["model", "vin"], order=["day", "p"], out="_m").select(
        "model", "label", F.lit("smoothed").alias("mode"), sm.round_half_even("_m").alias("prediction"))
    return per_class_report(raw.unionByName(smooth), ["model", "mode"]).select(
        "model", "mode", "class", "precision", "recall", "f1", "support", "accuracy")
