"""Exact, reproducible random positions within groups, without hot-group tasks.

Sampling a fixed number of trucks, capping a cohort, assigning shards and
drawing stratified folds all need "the k-th row in a random order" within a
group. A plain ``row_number()`` over the group puts the whole group in one
task, which breaks when one group holds a large share of the rows. Here rows
are ordered by a seeded hash, and each group is split into ranges of it; rows
are numbered inside each range, and a small count table turns the local
numbers into one exact position ``0..n-1`` per group. The order is that of the
hash whatever the number of ranges, so more of them can be used as the data
grows without changing any draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.columns import col_


def random_position(
    df: DataFrame,
    group_cols: list[str],
    key_cols: list[str | Column],
    seed: int,
    out: str = "position",
    range_bits: int = 12,
    size_out: str | None = None,
) -> DataFrame:
    """Add ``out``: a 0-based position in a seeded random order within each group.

    Positions are a permutation of ``0..n-1`` per group; the order depends only
    on the key values and the seed, not on partitioning. ``size_out`` also adds
    the group's row count. One group is spread over up to ``2 ** range_bits`` tasks.
    """
    key = F.xxhash64(F.lit(seed), *[col_(c) for c in key_cols])
    keyed = df.withColumn("_key", key).withColumn("_range", F.shiftrightunsigned("_key", 64 - range_bits))
    parts = group_cols + ["_range"]
    local = keyed.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*parts).orderBy("_key", *key_cols)) - 1,
    )
    sizes = keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_out:
        offsets = offsets.withColumn(size_out, F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    # Spread again: without groups the offsets come from one task, and the rows would follow them there.
    offsets = offsets.drop("_cnt").repartition(*parts)
    return (
        local.join(offsets, on=parts, how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .select(*df.columns, out, *([size_out] if size_out else []))
    )
