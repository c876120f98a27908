"""The failure models and their equal-weight soft vote, as Spark ML jobs.

Members, each fitted on the same preprocessed training rows:

* ``xgb``: gradient-boosted trees, 100 trees with logistic loss (`fleetrisk.ml.trees`).
* ``svc``: an RBF-kernel support vector classifier, as a linear SVM on random
  Fourier features ``sqrt(2/D) cos(Wx + b)`` with ``W ~ N(0, 2 gamma I)``
  (Rahimi and Recht, 2007), class-weighted, with a Platt sigmoid fitted on
  held-back rows (Platt, 1999).
* ``ann``: a feed-forward network; its hidden layer shape is chosen by
  3-fold cross-validated accuracy over four candidate shapes, folds
  stratified by label.
* ``nb``: Bernoulli naive Bayes on inputs binarised at 0 (above the training
  mean after scaling), with the unsmoothed class prior.

The ensemble's probability is the mean of the four members' class-1
probabilities; it predicts failure when that mean exceeds one half. Fitting
returns only model parameters to the driver.
"""

from __future__ import annotations

import dataclasses
import json
import math
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.functions.columns import seeded_unit
from fleetrisk.ml.networks import NetworkClassifier
from fleetrisk.ml.preprocess import Preprocessor, fit_preprocessor
from fleetrisk.ml.trees import BoostedTrees, fit_trees
from fleetrisk.operators.ranking import random_position

#: Most training rows in one partition.
MOST_ROWS = 50_000
MEMBERS = ("xgb", "svc", "ann", "nb")
MLP_SHAPES = ((100, 50, 50), (50, 25, 25), (100, 50), (50, 25))


@dataclasses.dataclass(frozen=True)
class ModelConfig:
    seed: int = 7
    gbt_trees: int = 100
    gbt_depth: int = 3
    gbt_step: float = 0.1
    rff_dims: int = 256
    svm_c: float = 1.0
    svm_iter: int = 100
    calibration_fraction: float = 0.2
    mlp_iter: int = 300
    mlp_shapes: tuple[tuple[int, ...], ...] = MLP_SHAPES
    member_shape: tuple[int, ...] = (50, 25, 25)
    folds: int = 3


def _p1(vec_col: str) -> Column:
    return vector_to_array(F.col(vec_col))[1]


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def balanced_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per label present: rows and weight = total / (labels present x rows)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = rows.select(F.count(F.lit(1))).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col(label).alias("label"), F.col("rows").cast("long"),
        (total.cast("double") / (k * F.col("rows"))).alias("weight"),
    )


# Random Fourier features for the RBF kernel

def rff_udf(w: np.ndarray, b: np.ndarray):
    scale = math.sqrt(2.0 / w.shape[0])
    wt = w.T.copy()

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fourier(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        x = np.vstack(xs.to_numpy()).astype(np.float64)
        z = scale * np.cos(x @ wt + b)
        return pd.Series(list(z))

    return fourier


def with_vectors(df: DataFrame, pre: Preprocessor) -> DataFrame:
    """Add the feature array ``_x`` and its ML vector ``features``."""
    return df.withColumn("_x", pre.feature_array()).withColumn("features", array_to_vector("_x"))


def classifier_prob(model, x: DataFrame, out: str) -> DataFrame:
    """Class-1 probability of a probabilistic Spark classifier, as ``out``."""
    return model.transform(x).withColumn(out, _p1("probability")).drop("rawPrediction", "probability", "prediction")


def trees_prob(model: BoostedTrees | GBTClassificationModel, x: DataFrame, out: str) -> DataFrame:
    """Class-1 probability of boosted trees, whichever way they were fitted."""
    return model.prob(x, out) if isinstance(model, BoostedTrees) else classifier_prob(model, x, out)


def nb_prob(model: NaiveBayesModel, shift: float, x: DataFrame, out: str) -> DataFrame:
    """Bernoulli naive Bayes class-1 probability, with the class prior corrected by ``shift``."""
    b = Binarizer(threshold=0.0, inputCol="features", outputCol="_bin").transform(x)
    scored = model.copy().setFeaturesCol("_bin").transform(b)
    raw = vector_to_array(F.col("rawPrediction"))
    return scored.withColumn(out, _sigmoid(raw[1] - raw[0] + F.lit(shift))).drop(
        "rawPrediction", "probability", "prediction", "_bin")


def svm_prob(model: LinearSVCModel, w: np.ndarray, b: np.ndarray, platt: tuple[float, float],
             x: DataFrame, out: str) -> DataFrame:
    """Kernel SVM probability: Fourier features, linear margin, Platt sigmoid."""
    z = x.withColumn("_rff", array_to_vector(rff_udf(w, b)(F.col("_x"))))
    scored = model.copy().setFeaturesCol("_rff").transform(z)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return scored.withColumn(out, _sigmoid(F.lit(platt[0]) * margin + F.lit(platt[1]))).drop(
        "rawPrediction", "prediction", "_rff")


@dataclasses.dataclass
class FittedEnsemble:
    pre: Preprocessor
    gbt: BoostedTrees | GBTClassificationModel
    svm: LinearSVCModel
    rff_w: np.ndarray
    rff_b: np.ndarray
    platt: tuple[float, float]
    mlp: MultilayerPerceptronClassificationModel
    mlp_shape: tuple[int, ...]
    nb: NaiveBayesModel
    nb_shift: float
    grid: list[tuple[str, float]]

    # Scoring

    def vectors(self, df: DataFrame) -> DataFrame:
        return with_vectors(df, self.pre)

    def score(self, df: DataFrame, keep_members: bool = True) -> DataFrame:
        """Add p_xgb, p_svc, p_ann, p_nb, prob and prediction to ``df``."""
        cols = df.columns
        x = self.vectors(df)
        x = trees_prob(self.gbt, x, "p_xgb")
        x = classifier_prob(self.mlp, x, "p_ann")
        x = nb_prob(self.nb, self.nb_shift, x, "p_nb")
        x = svm_prob(self.svm, self.rff_w, self.rff_b, self.platt, x, "p_svc")
        x = x.withColumn("prob", (F.col("p_xgb") + F.col("p_svc") + F.col("p_ann") + F.col("p_nb")) / 4.0)
        x = x.withColumn("prediction", (F.col("prob") > 0.5).cast("int"))
        keep = cols + (["p_xgb", "p_svc", "p_ann", "p_nb"] if keep_members else []) + ["prob", "prediction"]
        return x.select(*keep)

    # Persistence

    def save(self, path: str) -> None:
        in_meta = isinstance(self.gbt, BoostedTrees)
        if not in_meta:
            self.gbt.write().overwrite().save(os.path.join(path, "xgb"))
        self.svm.write().overwrite().save(os.path.join(path, "svc"))
        self.mlp.write().overwrite().save(os.path.join(path, "ann"))
        self.nb.write().overwrite().save(os.path.join(path, "nb"))
        meta = {
            "pre": json.loads(self.pre.to_json()), "xgb": self.gbt.to_lists() if in_meta else None,
            "rff_w": self.rff_w.tolist(), "rff_b": self.rff_b.tolist(),
            "platt": list(self.platt), "mlp_shape": list(self.mlp_shape), "nb_shift": self.nb_shift,
            "grid": self.grid,
        }
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str) -> "FittedEnsemble":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return cls(
            pre=Preprocessor(**meta["pre"]),
            gbt=BoostedTrees.from_lists(meta["xgb"]) if meta["xgb"] else GBTClassificationModel.load(os.path.join(path, "xgb")),
            svm=LinearSVCModel.load(os.path.join(path, "svc")),
            rff_w=np.array(meta["rff_w"]), rff_b=np.array(meta["rff_b"]),
            platt=tuple(meta["platt"]),
            mlp=MultilayerPerceptronClassificationModel.load(os.path.join(path, "ann")),
            mlp_shape=tuple(meta["mlp_shape"]),
            nb=NaiveBayesModel.load(os.path.join(path, "nb")),
            nb_shift=meta["nb_shift"], grid=[tuple(g) for g in meta["grid"]],
        )


# Fitting

def fit_gbt(train: DataFrame, mc: ModelConfig, most_rows: int = MOST_ROWS) -> BoostedTrees | GBTClassificationModel:
    """Boosted trees, fitted in one job if the rows fit one partition, and else by jobs over all partitions."""
    if train.count() <= most_rows:
        return fit_trees(train, mc.gbt_trees, mc.gbt_depth, mc.gbt_step)
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=mc.gbt_trees, maxDepth=mc.gbt_depth,
                         stepSize=mc.gbt_step, seed=mc.seed).fit(train)


def fit_nb(train: DataFrame) -> tuple[NaiveBayesModel, float]:
    """Bernoulli naive Bayes; returns the model and the log-prior correction.

    Spark smooths the class prior; the shift restores the plain class shares.
    """
    binary = Binarizer(threshold=0.0, inputCol="features", outputCol="_bin").transform(train)
    model = NaiveBayes(featuresCol="_bin", labelCol="label", modelType="bernoulli", smoothing=1.0).fit(binary)
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = float(counts.get(0, 0)), float(counts.get(1, 0))
    if n0 == 0 or n1 == 0:
        shift = -1e9 if n1 == 0 else 1e9
    else:
        shift = math.log(n1 / n0) - math.log((n1 + 1.0) / (n0 + 1.0))
    return model, shift


def fit_svm(train: DataFrame, d: int, mc: ModelConfig):
    """Class-weighted RBF-kernel SVM (gamma = 1 / d, C) with a Platt sigmoid."""
    rng = np.random.default_rng(mc.seed)
    gamma = 1.0 / max(d, 1)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(mc.rff_dims, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=mc.rff_dims)
    weights = balanced_weights(train).select("label", "weight")
    rows = (
        train.join(F.broadcast(weights), on="label")
        .withColumn("_rff", array_to_vector(rff_udf(w, b)(F.col("_x"))))
        .withColumn("_calib", seeded_unit(mc.seed, "_row") < mc.calibration_fraction)
        .select("label", "weight", "_rff", "_calib")
        .persist()
    )
    margin_rows, calib_rows = rows.where(~F.col("_calib")), rows.where(F.col("_calib"))
    total_weight = margin_rows.select(F.sum("weight")).first()[0] or 1.0
    svm = LinearSVC(featuresCol="_rff", labelCol="label", weightCol="weight", maxIter=mc.svm_iter,
                    regParam=1.0 / (mc.svm_c * total_weight), standardization=False).fit(margin_rows)
    scored = svm.transform(calib_rows).withColumn(
        "_m", array_to_vector(F.array(vector_to_array(F.col("rawPrediction"))[1]))
    ).select("label", "_m")
    lr = LogisticRegression(featuresCol="_m", labelCol="label", regParam=0.0, maxIter=100).fit(scored)
    platt = (float(lr.coefficients[0]), float(lr.intercept))
    rows.unpersist()
    return svm.setFeaturesCol("_rff"), w, b, platt


def stratified_folds(train: DataFrame, k: int, seed: int) -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin in a random order within each label."""
    key = ["_row"]
    ranked = random_position(train, ["label"], key, seed)
    return ranked.withColumn("fold", (F.col("position") % k).cast("int")).drop("position")


def mlp(d: int, shape: tuple[int, ...], mc: ModelConfig) -> NetworkClassifier:
    return NetworkClassifier(featuresCol="features", labelCol="label", layers=[d, *shape, 2], maxIter=mc.mlp_iter, seed=mc.seed)


def grid_search(train: DataFrame, d: int, mc: ModelConfig):
    """Mean 3-fold accuracy per candidate shape, and the best shape refitted on all rows."""
    est = mlp(d, mc.mlp_shapes[0], mc)
    grid = ParamGridBuilder().addGrid(est.layers, [[d, *s, 2] for s in mc.mlp_shapes]).build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, foldCol="fold", seed=mc.seed, parallelism=4,
                        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"))
    folds = sized_for_fitting(stratified_folds(train, mc.folds, mc.seed))
    model = cv.fit(folds)
    folds.unpersist()
    scores = [(",".join(str(u) for u in s), float(m)) for s, m in zip(mc.mlp_shapes, model.avgMetrics)]
    best = max(range(len(scores)), key=lambda i: (scores[i][1], -i))
    return scores, best, model.bestModel


def sized_for_fitting(train: DataFrame, most_rows: int = MOST_ROWS, least_rows: int = 2_000) -> DataFrame:
    """Persist the training rows in as many partitions as their size needs.

    Iterative fits run one small job per iteration; tasks over near-empty
    partitions cost more in scheduling than they compute. Rows are spread over
    all cores as long as each gets ``least_rows``, and over more partitions
    once these would exceed ``most_rows``.
    """
    n = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-n // most_rows), min(cores, n // least_rows))
    return train.repartition(parts).persist()


def prepare_training(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    key = F.xxhash64(*[F.col(c) for c in ("vin", "day", "t_diff", "bp0", "bp3", "tq0", "miles") if c in rows.columns])
    return (
        rows.withColumn("_x", pre.feature_array())
        .withColumn("features", array_to_vector("_x"))
        .withColumn("label", F.col("label").cast("int"))
        .withColumn("_row", key)
        .select("label", "_x", "features", "_row")
    )


class MemberFits:
    """Fits each member at most once on one set of training rows.

    The preprocessed training rows are persisted while members are fitted;
    persisted blocks lost with an executor are recomputed from lineage.
    The members are independent, seeded fits over the same persisted rows, so
    ``ensemble`` submits them from concurrent driver threads: their many small
    per-iteration jobs then share the cluster instead of queueing one model
    behind another, and the fitted parameters are the same as in turn.
    """

    def __init__(self, rows: DataFrame, mc: ModelConfig = ModelConfig(), feature_set: str = "m1"):
        self.rows, self.mc, self.feature_set = rows, mc, feature_set
        self._done: dict[str, object] = {}

    def _get(self, name, make):
        if name not in self._done:
            self._done[name] = make()
        return self._done[name]

    @property
    def pre(self) -> Preprocessor:
        return self._get("pre", lambda: fit_preprocessor(self.rows, self.feature_set))

    @property
    def train(self) -> DataFrame:
        return self._get("train", lambda: sized_for_fitting(prepare_training(self.rows, self.pre)))

    def _fit(self, name, fit):
        """A member's fit, releasing the training rows unless an ensemble still needs them."""
        if name not in self._done:
            keep = "train" in self._done
            self._done[name] = fit(self.train)
            if not keep:
                self.release()
        return self._done[name]

    def gbt(self):
        return self._fit("gbt", lambda train: fit_gbt(train, self.mc))

    def svm(self):
        return self._fit("svm", lambda train: fit_svm(train, self.pre.size, self.mc))

    def grid(self):
        return self._fit("grid", lambda train: grid_search(train, self.pre.size, self.mc))

    def nb(self):
        return self._fit("nb", fit_nb)

    def ann(self, shape: tuple[int, ...]):
        return self._fit(f"ann{shape}", lambda train: mlp(self.pre.size, shape, self.mc).fit(train))

    def ensemble(self) -> FittedEnsemble:
        names = ("grid", "gbt", "svm", "nb")
        if not self._done.keys() >= set(names):
            self.train.count()
        with ThreadPoolExecutor(max_workers=4, thread_name_prefix="member-fit") as pool:
            jobs = {name: pool.submit(getattr(self, name)) for name in names}
            fitted = {name: job.result() for name, job in jobs.items()}
        self.release()
        svm, w, b, platt = fitted["svm"]
        scores, best, ann = fitted["grid"]
        nb, shift = fitted["nb"]
        return FittedEnsemble(self.pre, fitted["gbt"], svm, w, b, platt, ann, self.mc.mlp_shapes[best], nb, shift,
                              scores)

    def release(self) -> None:
        if "train" in self._done:
            self._done.pop("train").unpersist()


def fit_ensemble(rows: DataFrame, mc: ModelConfig = ModelConfig(), feature_set: str = "m1") -> FittedEnsemble:
    """Fit the preprocessing and all four members on ``rows`` (with a 0/1 ``label``)."""
    fits = MemberFits(rows, mc, feature_set)
    try:
        return fits.ensemble()
    finally:
        fits.release()
