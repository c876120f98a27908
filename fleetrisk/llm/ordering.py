"""Exact positions in a sorted table too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.store import saved


def numbered(rows: DataFrame, group: list[str], order: list[str], folder: str, at: str = "at", size: str = "size") -> DataFrame:
    """Add each row's position (from 0) within its group, and the group's size.

    Rows are dealt into sorted ranges and written, so that every later step
    sees the same ranges. Each range numbers its own rows and adds what earlier
    ranges hold, so a group with most of the rows is spread over all tasks.
    Nulls come first and are equal to each other; rows equal in ``order`` are
    numbered in any order.
    """
    ranges = rows.repartitionByRange(*group, *order).withColumn("range_", F.spark_partition_id())
    ranges = saved(ranges, f"{folder}/ranges")
    held = ranges.groupBy("range_", *group).agg(F.count("*").alias("held_"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        F.col("range_").alias("of_"), *[F.col(g).alias(f"{g}_of_") for g in group],
        F.coalesce(F.sum("held_").over(earlier), F.lit(0)).alias("start_"), F.sum("held_").over(whole).alias(size))
    starts = starts.repartition("of_")  # without groups they come from one task, and the rows would follow them there
    own = F.row_number().over(Window.partitionBy("range_", *group).orderBy(*order)) - 1
    same = F.col("range_") == F.col("of_")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_of_"))
    return ranges.withColumn("own_", own).join(starts, same).select(*rows.columns, (F.col("own_") + F.col("start_")).alias(at), size)
