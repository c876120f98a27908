"""Model jobs: preprocessing reports, the four members and their soft vote.

Training rows T are all failed (label 1) and healthy (label 0) feature rows
with complete numeric features; scoring rows S are the scoring cohort's
feature rows, kept even when values are missing. Features are written once
and fitted members kept per session, so consecutive jobs share them; training
rows are persisted only while a member is fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT, RunConfig, numeric_features
from fleetrisk.ml import models as mo
from fleetrisk.ml.preprocess import approx_medians
from fleetrisk.operators import sampling as sa
from fleetrisk.operators.cohorts import SCORING
from fleetrisk.operators.features import FEATURE_COLUMNS, plan_features
from fleetrisk.plans.outputs import output_folder, run_id, written_once
from fleetrisk.sources.tables import Tables

_FITS: dict[tuple, mo.MemberFits] = {}


def saved_features(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The feature table, written once per run and input."""
    return written_once(spark, output_folder(spark, "feature_table", base, cfg), lambda: plan_features(Tables(spark, base), cfg).features)


def training_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return sa.labelled_training_rows(saved_features(spark, base, cfg))


def scoring_rows(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scoring-cohort feature rows with the horsepower category added."""
    return sa.with_hp_category(saved_features(spark, base, cfg).where(F.col("cohort") == SCORING))


def member_fits(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT,
                mc: mo.ModelConfig = mo.ModelConfig()) -> mo.MemberFits:
    key = (spark.sparkContext.applicationId, run_id(spark, base, cfg), mc)
    if key not in _FITS:
        _FITS[key] = mo.MemberFits(training_rows(spark, base, cfg), mc)
    return _FITS[key]


def _scoring_vectors(spark, base, cfg, fits: mo.MemberFits) -> DataFrame:
    return mo.with_vectors(scoring_rows(spark, base, cfg), fits.pre)


# Preprocessing

def median_impute(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scoring rows with missing numeric features filled by the training median."""
    pre = member_fits(spark, base, cfg).pre
    numeric = set(numeric_features("m1"))
    return scoring_rows(spark, base, cfg).select(
        *[pre.imputed(c).alias(c) if c in numeric else F.col(c) for c in FEATURE_COLUMNS])


def approx_feature_medians(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate median and exact count of each numeric feature over the training rows."""
    return approx_medians(training_rows(spark, base, cfg), numeric_features("m1"))


def standardize_features(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scoring rows with numeric features imputed, centred and scaled by training statistics."""
    pre = member_fits(spark, base, cfg).pre
    numeric = set(numeric_features("m1"))
    return scoring_rows(spark, base, cfg).select(
        *[pre.scaled(c).alias(c) if c in numeric else F.col(c) for c in FEATURE_COLUMNS])


def mode_impute(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scoring rows with missing categorical features filled by the training mode."""
    pre = member_fits(spark, base, cfg).pre
    rows = scoring_rows(spark, base, cfg)
    return rows.select(
        *[pre.category(c).alias(c) if c == "model_mjr" else F.col(c) for c in FEATURE_COLUMNS],
        pre.category("engine_hp_cat").alias("engine_hp_cat"),
    )


def one_hot_categories(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Indicator lists of the training categories for each scoring row."""
    pre = member_fits(spark, base, cfg).pre
    rows = scoring_rows(spark, base, cfg)
    return rows.select(
        "vin", "day", pre.category("model_mjr").alias("model_mjr"),
        pre.category("engine_hp_cat").alias("engine_hp_cat"),
        pre.one_hot("model_mjr").alias("model_mjr_onehot"),
        pre.one_hot("engine_hp_cat").alias("engine_hp_onehot"),
    )


def feature_matrix(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Model input vector (scaled numeric block, then one-hot blocks) per scoring row."""
    pre = member_fits(spark, base, cfg).pre
    rows = scoring_rows(spark, base, cfg)
    return rows.select("vin", "day", pre.feature_array().alias("features"))


def balanced_class_weights(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Weight per label inversely proportional to its share of the training rows."""
    return mo.balanced_weights(training_rows(spark, base, cfg))


# Members and ensemble

def boosted_trees(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Gradient-boosted trees' failure probability per scoring row."""
    fits = member_fits(spark, base, cfg)
    x = _scoring_vectors(spark, base, cfg, fits)
    return mo.trees_prob(fits.gbt(), x, "prob").select("vin", "day", "prob")


def kernel_svm(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Calibrated RBF-kernel SVM failure probability per scoring row."""
    fits = member_fits(spark, base, cfg)
    svm, w, b, platt = fits.svm()
    x = _scoring_vectors(spark, base, cfg, fits)
    return mo.svm_prob(svm, w, b, platt, x, "prob").select("vin", "day", "prob")


def neural_net(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Failure probability per scoring row from a (50, 25, 25) hidden-layer network."""
    fits = member_fits(spark, base, cfg)
    x = _scoring_vectors(spark, base, cfg, fits)
    return mo.classifier_prob(fits.ann(fits.mc.member_shape), x, "prob").select("vin", "day", "prob")


def mlp_grid_search(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Mean 3-fold accuracy per candidate layer shape, best shape flagged."""
    scores, best, _ = member_fits(spark, base, cfg).grid()
    return spark.createDataFrame(
        [(s, float(m), i == best) for i, (s, m) in enumerate(scores)],
        "layers string, mean_accuracy double, best boolean",
    )


def bernoulli_naive_bayes(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Bernoulli naive Bayes failure probability per scoring row."""
    fits = member_fits(spark, base, cfg)
    nb, shift = fits.nb()
    x = _scoring_vectors(spark, base, cfg, fits)
    return mo.nb_prob(nb, shift, x, "prob").select("vin", "day", "prob")


def soft_vote_ensemble(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Equal-weight mean of the four members' probabilities, and its 0/1 prediction."""
    ens = member_fits(spark, base, cfg).ensemble()
    return ens.score(scoring_rows(spark, base, cfg)).select("vin", "day", "prob", "prediction")
