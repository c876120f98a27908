"""Smoothing daily failure probabilities per truck, and turning them into alerts.

All windows are per truck, ordered by day, and count rows rather than
calendar days. The exponentially weighted mean covers a truck's whole history,
since old scores still count where later ones are missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALLEST_WEIGHT = 1e-60


def _order(order_cols: list[str]) -> list[Column]:
    return [F.col(c) for c in order_cols]


def rolling_mean(df: DataFrame, value: str = "prob", rows: int = 7, key: str | list[str] = "vin",
                 order: list[str] | None = None, out: str = "mean7") -> DataFrame:
    """Trailing mean over the row and up to ``rows - 1`` earlier rows of the same key."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*_order(order or ["day"])).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def round_half_even(c: Column | str) -> Column:
    """Round to 0/1 with ties to even, so exactly 0.5 gives 0."""
    return F.bround(F.col(c) if isinstance(c, str) else c, 0).cast("int")


def ewma(df: DataFrame, value: str = "prob", span: int = 7, key: str | list[str] = "vin",
         order: list[str] | None = None, out: str = "ewma") -> DataFrame:
    """Adjusted exponentially weighted mean with ``alpha = 2 / (span + 1)``.

    ``out[t] = sum_k beta**k x[t-k] / sum_k beta**k`` over the key's rows up to t.
    A null value adds no weight but still ages the earlier ones.

    Work grows in proportion to the rows. They are cut into blocks short enough
    for ``beta ** -rows`` to stay a plain number, so that running sums give the
    mean within a block. A row then adds what the last two earlier blocks with
    values left behind; anything older weighs less than ``SMALLEST_WEIGHT`` of that.
    """
    keys = [key] if isinstance(key, str) else key
    beta = 1.0 - 2.0 / (span + 1.0)
    size = max(1, int(math.log(SMALLEST_WEIGHT) / math.log(beta))) if beta > 0 else 1
    x, at, block = F.col(value).cast("double"), F.col("_at"), F.floor(F.col("_at") / size)
    position = (at % size).cast("double")
    in_block = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block", "_at").rowsBetween(Window.unboundedPreceding, -1)

    def decayed(amount: Column) -> Column:
        return F.coalesce(F.sum(amount * F.pow(F.lit(beta), -position)).over(in_block), F.lit(0.0)) * F.pow(F.lit(beta), position)

    def with_carry(state: Column, carry: Column) -> Column:
        """A state plus an earlier one, aged by the rows between them; an empty state takes the earlier one as it is."""
        aged = F.pow(F.lit(beta), (at - carry["at"]).cast("double"))
        both = F.struct((state["num"] + aged * carry["num"]).alias("num"), (state["den"] + aged * carry["den"]).alias("den"), at.alias("at"))
        return F.when(carry.isNull(), state).when(state["den"] > 0, both).otherwise(carry)

    ends = (at % size == size - 1) & (F.col("_state.den") > 0)
    return (
        df.withColumn("_at", F.row_number().over(Window.partitionBy(*keys).orderBy(*_order(order or ["day"]))) - 1)
        .withColumn("_block", block)
        .withColumn("_state", F.struct(decayed(x).alias("num"), decayed(F.when(x.isNotNull(), 1.0)).alias("den"), at.alias("at")))
        .withColumn("_carry", F.last(F.when(ends, F.col("_state")), ignorenulls=True).over(earlier))
        .withColumn("_carry", F.last(F.when(ends, with_carry(F.col("_state"), F.col("_carry"))), ignorenulls=True).over(earlier))
        .withColumn("_state", with_carry(F.col("_state"), F.col("_carry")))
        .withColumn(out, F.when(F.col("_state.den") > 0, F.col("_state.num") / F.col("_state.den")))
        .drop("_at", "_block", "_state", "_carry")
    )


def latest_risk(smoothed: DataFrame, value: str = "ewma", tail: int = 3, key: str | list[str] = "vin",
                order: list[str] | None = None, miles: str = "miles") -> DataFrame:
    """Per key: mean of the last ``tail`` smoothed values, last day, last miles, rows.

    Miles come from the last row even when null there.
    """
    order = order or ["day"]
    keys = [key] if isinstance(key, str) else key
    w_tail = Window.partitionBy(key).orderBy(*_order(order)).rowsBetween(-(tail - 1), 0)
    last_first = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    ranked = (
        smoothed.withColumn("_tail_mean", F.avg(value).over(w_tail))
        .withColumn("_rn", F.row_number().over(last_first))
        .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    )
    return ranked.where(F.col("_rn") == 1).select(
        *keys,
        F.col("_tail_mean").alias("prob"),
        F.col(order[0]).alias("last_day"),
        F.col(miles).alias("miles"),
        F.col("_rows").cast("long").alias("rows"),
    )


def risk_alerts(latest: DataFrame, threshold: float) -> DataFrame:
    """Trucks whose recent smoothed risk reaches the threshold."""
    return latest.where(F.col("prob") >= threshold).select("vin", "prob", "miles")
