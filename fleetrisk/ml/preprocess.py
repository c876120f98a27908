"""Feature preprocessing fitted on training rows and applied as column expressions.

Numeric features: missing values become the training median, then each is
centred and scaled by the training mean and population standard deviation
(a zero deviation scales by 1). Categorical features: missing values become
the most common training value (smallest text on ties), then one indicator
per training category in ascending text order; an unseen value gives all
zeros. The result is one ``array<double>`` per row, numeric block first.

Fitting runs a few aggregates and brings back only the statistics (one number
per feature, one vocabulary per categorical); applying them is a projection
that stays inside whole-stage code generation.

Exact medians at scale. ``percentile`` holds every distinct value of a
feature in one task. Instead, approximate quantiles and exact counts close in
on the middle rows until few enough are left to sort (see `exact_medians`).
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import json

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import CATEGORICAL_FEATURES, numeric_features


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], cols, "feature", "value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


@dataclasses.dataclass(frozen=True)
class _Search:
    """Ranks (from 0) wanted among a feature's values strictly between two bounds; None is no bound."""

    feature: str
    lo: float | None = None
    hi: float | None = None
    ranks: tuple[int, ...] = ()
    rows: int = 0


def _within(values: DataFrame, searches: list[_Search], pivots: list[tuple] | None = None) -> DataFrame:
    """The values of each search, with the search's number and pivots; the table of searches has a row per feature or two."""
    rows = [(i, s.feature, s.lo, s.hi, *(pivots[i] if pivots else (None, None))) for i, s in enumerate(searches)]
    table = values.sparkSession.createDataFrame(rows, "search int, feature string, lo double, hi double, p1 double, p2 double")
    above, under = F.coalesce(F.col("value") > F.col("lo"), F.lit(True)), F.coalesce(F.col("value") < F.col("hi"), F.lit(True))
    return values.join(F.broadcast(table), on="feature").where(above & under)


def _divide(search: _Search, p1: float, p2: float, counts: list[int], found: dict[str, list[float]]) -> list[_Search]:
    """Put each wanted rank into the part that holds it; ranks that fall on a pivot are found."""
    bounds = [(search.lo, p1), p1, (p1, p2), p2, (p2, search.hi)]
    starts, parts = [0, *itertools.accumulate(counts)], {}
    for rank in search.ranks:
        part = bisect.bisect_right(starts, rank) - 1
        if part % 2:
            found[search.feature].append(bounds[part])
        else:
            parts.setdefault(part, []).append(rank - starts[part])
    return [_Search(search.feature, *bounds[part], tuple(ranks), counts[part]) for part, ranks in parts.items()]


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000, most_sorted: int = 100_000) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count).

    Approximate quantiles choose two pivots close to the middle ranks, and an
    exact count tells between which of them these lie. That is repeated within
    the part found until it has at most ``most_sorted`` rows, which are sorted.
    Poor pivots or skewed values only cost further passes, and no task ever
    holds more of a column.
    """
    if not cols:
        return {}
    values, found = _long(df, cols), {c: [] for c in cols}
    counted = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()
    searches = [_Search(r["feature"], ranks=tuple({(r["n"] - 1) // 2, r["n"] // 2}), rows=r["n"]) for r in counted]
    while searches:
        small, large = [s for s in searches if s.rows <= most_sorted], [s for s in searches if s.rows > most_sorted]
        if small:
            for r in _within(values, small).groupBy("search").agg(F.array_sort(F.collect_list("value")).alias("v")).select("search", _picked(small)).collect():
                found[small[r["search"]].feature] += r["picked"]
        searches = []
        if large:
            sketch = _within(values, large).groupBy("search").agg(F.percentile_approx("value", QUANTILES, accuracy).alias("q"))
            quantiles = {r["search"]: r["q"] for r in sketch.collect()}
            pivots = [_around(quantiles[i], s) for i, s in enumerate(large)]
            v, p1, p2 = F.col("value"), F.col("p1"), F.col("p2")
            parts = [v < p1, v == p1, (v > p1) & (v < p2), (v == p2) & (v > p1), v > p2]
            for r in _within(values, large, pivots).groupBy("search").agg(F.array(*map(F.count_if, parts)).alias("n")).collect():
                searches += _divide(large[r["search"]], *pivots[r["search"]], r["n"], found)
    return {c: sum(v) / len(v) if v else None for c, v in found.items()}


QUANTILES = [i / 500 for i in range(501)]


def _around(quantiles: list[float], search: _Search) -> tuple[float, float]:
    """Pivots just below and above the wanted ranks."""
    first, last = (int(r / search.rows * (len(quantiles) - 1)) for r in (min(search.ranks), max(search.ranks)))
    return quantiles[max(first - 1, 0)], quantiles[min(last + 2, len(quantiles) - 1)]


def _picked(searches: list[_Search]) -> Column:
    """The values at the wanted ranks of each search's sorted values."""
    ranks = F.array(*[F.array(*[F.lit(r) for r in s.ranks]) for s in searches])
    return F.transform(ranks[F.col("search")], lambda r: F.get("v", r)).alias("picked")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per column: exact non-null count and an approximate median (rank error <= n / accuracy)."""
    values = _long(df, cols)
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(stats, on="feature", how="left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("median").cast("double")
    )


def category_counts(df: DataFrame, cols: list[str]) -> dict[str, dict[str, int]]:
    """Rows per non-null value of each categorical column, in one aggregate.

    Only the per-value counts reach the driver: one entry per category, which
    the one-hot vocabulary needs there anyway.
    """
    out: dict[str, dict[str, int]] = {c: {} for c in cols}
    if not cols:
        return out
    counts = (
        df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot([], cols, "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    for r in counts.collect():
        out[r["feature"]][r["value"]] = r["n"]
    return out


def top_value(df: DataFrame, col: str) -> str | None:
    """Most frequent non-null value, smallest in text order on ties."""
    row = (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_count"))
        .orderBy(F.col("_count").desc(), F.col(col).asc()).limit(1).first()
    )
    return None if row is None else row[col]


@dataclasses.dataclass
class Preprocessor:
    """Fitted statistics; ``columns`` builds the feature array from them."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    scales: dict[str, float]
    modes: dict[str, str | None]
    vocab: dict[str, list[str]]

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(self.vocab[c]) for c in self.categorical)

    def imputed(self, c: str) -> Column:
        m = self.medians[c]
        x = F.col(c).cast("double")
        return x if m is None else F.coalesce(x, F.lit(float(m)))

    def scaled(self, c: str) -> Column:
        mean = self.means[c]
        x = self.imputed(c)
        return x if mean is None else (x - F.lit(float(mean))) / F.lit(float(self.scales[c]))

    def category(self, c: str) -> Column:
        mode = self.modes[c]
        return F.col(c) if mode is None else F.coalesce(F.col(c), F.lit(mode))

    def one_hot(self, c: str) -> Column:
        cat = self.category(c)
        return F.array(*[(cat == F.lit(v)).cast("int") for v in self.vocab[c]]) if self.vocab[c] \
            else F.array().cast("array<int>")

    def feature_array(self) -> Column:
        parts = [self.scaled(c) for c in self.numeric]
        for c in self.categorical:
            cat = self.category(c)
            parts += [F.coalesce((cat == F.lit(v)).cast("double"), F.lit(0.0)) for v in self.vocab[c]]
        return F.array(*parts)

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add ``out`` as an ML vector column."""
        return df.withColumn(out, array_to_vector(self.feature_array()))

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        return cls(**json.loads(text))


def fit_preprocessor(rows: DataFrame, feature_set: str = "m1",
                     categorical: list[str] | None = None) -> Preprocessor:
    """Fit medians, means, population deviations, modes and vocabularies on ``rows``."""
    numeric = numeric_features(feature_set)
    categorical = list(CATEGORICAL_FEATURES if categorical is None else categorical)
    medians = exact_medians(rows, numeric)
    filled = rows.select(*[F.coalesce(F.col(c).cast("double"),
                                      F.lit(medians[c]).cast("double")).alias(c) for c in numeric])
    moments = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in numeric], *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]
    ).first()
    means = {c: moments[f"m_{c}"] for c in numeric}
    scales = {c: (moments[f"s_{c}"] if moments[f"s_{c}"] not in (None, 0.0) else 1.0) for c in numeric}
    counts = category_counts(rows, categorical)
    modes = {c: (min(counts[c], key=lambda v: (-counts[c][v], v)) if counts[c] else None) for c in categorical}
    vocab = {c: sorted(counts[c]) for c in categorical}
    return Preprocessor(numeric, categorical, medians, means, scales, modes, vocab)
