"""Evaluation: confusion counts, per-class reports and probability histograms.

Everything is an aggregate over the scored rows followed by arithmetic on a
handful of counts; nothing but the final few numbers is ever small enough to
need collecting, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1)


def _div(a: Column, b: Column) -> Column:
    """a / b, with 0 where b is 0."""
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     group_cols: list[str] | None = None) -> DataFrame:
    """One row per group with the four cells ``n00, n01, n10, n11`` (label, prediction)."""
    cells = [
        F.count_if((F.col(label) == a) & (F.col(prediction) == b)).alias(f"n{a}{b}")
        for a in CLASSES for b in CLASSES
    ]
    if group_cols:
        return df.groupBy(*group_cols).agg(*cells)
    return df.agg(*cells)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     group_cols: list[str] | None = None) -> DataFrame:
    """Rows per (label, prediction) cell, empty cells included as 0."""
    counts = confusion_counts(df, label, prediction, group_cols)
    cells = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"n{a}{b}").cast("long").alias("rows"))
        for a in CLASSES for b in CLASSES
    ])
    return counts.select(*(group_cols or []), F.inline(cells))


def _class_metrics(counts: DataFrame) -> DataFrame:
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    cols = []
    for c in CLASSES:
        o = 1 - c
        tp = F.col(f"n{c}{c}")
        predicted = tp + F.col(f"n{o}{c}")
        actual = tp + F.col(f"n{c}{o}")
        p, r = _div(tp, predicted), _div(tp, actual)
        cols += [p.alias(f"p{c}"), r.alias(f"r{c}"), _div(2 * p * r, p + r).alias(f"f{c}"),
                 actual.cast("long").alias(f"s{c}")]
    cols += [_div(F.col("n00") + F.col("n11"), n).alias("acc"), n.cast("long").alias("n")]
    return counts.select("*", *cols)


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    m = _class_metrics(confusion_counts(df, label, prediction))
    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))
    w0, w1 = _div(F.col("s0"), F.col("n")), _div(F.col("s1"), F.col("n"))
    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")),
    ]
    return m.select(F.inline(F.array(*rows)))


def per_class_report(df: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per group and class: precision, recall, f1, support and the group's accuracy."""
    m = _class_metrics(confusion_counts(df, label, prediction, group_cols))
    rows = [
        F.struct(F.lit(c).alias("class"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                 F.col(f"f{c}").alias("f1"), F.col(f"s{c}").alias("support"), F.col("acc").alias("accuracy"))
        for c in CLASSES
    ]
    return m.select(*group_cols, F.inline(F.array(*rows)))


def probability_histogram(labelled: DataFrame, scoring: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histograms: densities on [0, 1] per label, counts over the observed range for scoring.

    Bins are closed on the left, the last also on the right. The scoring range
    is widened to [min - 0.5, min + 0.5] when all values are equal.
    """
    lab = labelled.select(F.col("label").cast("string").alias("group"), "prob") \
        .withColumn("lo", F.lit(0.0)).withColumn("hi", F.lit(1.0))
    mn = scoring.select(F.min("prob")).scalar()
    mx = scoring.select(F.max("prob")).scalar()
    same = mn == mx
    sc = scoring.select(
        F.lit("scoring").alias("group"), "prob",
        F.when(same, mn - 0.5).otherwise(mn).alias("lo"),
        F.when(same, mn + 0.5).otherwise(mx).alias("hi"),
    )
    rows = lab.unionByName(sc).where(F.col("prob").isNotNull())
    position = (F.col("prob") - F.col("lo")) * F.lit(float(bins)) / (F.col("hi") - F.col("lo"))
    binned = rows.where((F.col("prob") >= F.col("lo")) & (F.col("prob") <= F.col("hi"))).withColumn(
        "bin", F.least(F.floor(position).cast("int") + 1, F.lit(bins))
    )
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.first("lo").alias("lo"),
                                       F.first("hi").alias("hi"))
    counts = binned.groupBy("group", "bin").agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = groups.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, on=["group", "bin"], how="left")
        .select(
            "group", "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.when(F.col("group") != "scoring",
                   F.coalesce(F.col("rows"), F.lit(0)) / (F.col("_n") * width)).alias("density"),
        )
    )
