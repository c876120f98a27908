"""A keyed results table kept by a stream as per-batch partial results.

Each micro-batch writes its partial result per key under ``batches/batch_id=N``,
replacing any earlier attempt of the same batch, so a replay after a failure
never applies a batch twice. The table is the reduction of all partials per
key. ``partial`` turns a batch's rows into one partial row per key and
``merge`` combines partial rows per key; ``merge`` must be associative and
commutative (sums, maxima, ``max_by``), so that merging partials of partials
gives the same answer.

Reads would otherwise grow with the number of micro-batches, so the table is
compacted: the reduction of everything up to batch ``N`` is written once as
``snapshots/upto=N`` and later reads combine the newest complete snapshot with
only the batches after it, read by path. A snapshot counts only once its
success marker exists, so a compaction cut short leaves the table as it was.
Nothing is deleted: superseded batches and snapshots are simply no longer
read.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.session import list_folders, path_exists


class BatchedKeyedTable:
    """Per-batch partials under ``out`` merged on read, with snapshots."""

    def __init__(self, spark: SparkSession, out: str, partial: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], empty_schema: str):
        self.spark, self.out, self.empty_schema = spark, out, empty_schema
        self.partial, self.merge = partial, merge
        self.batches = os.path.join(out, "batches")
        self.snapshots = os.path.join(out, "snapshots")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: the batch's partial result under its own id."""
        self.partial(batch).write.mode("overwrite").parquet(os.path.join(self.batches, f"batch_id={batch_id}"))

    def _ids(self, folder: str, prefix: str) -> list[int]:
        return sorted(int(n[len(prefix):]) for n in list_folders(self.spark, folder) if n.startswith(prefix))

    def batch_ids(self) -> list[int]:
        return self._ids(self.batches, "batch_id=")

    def snapshot_upto(self) -> int | None:
        """Last batch covered by the newest complete snapshot, if any."""
        done = [n for n in self._ids(self.snapshots, "upto=")
                if path_exists(self.spark, os.path.join(self.snapshots, f"upto={n}", "_SUCCESS"))]
        return done[-1] if done else None

    def _partials(self) -> DataFrame | None:
        upto = self.snapshot_upto()
        parts = []
        if upto is not None:
            parts.append(self.spark.read.parquet(os.path.join(self.snapshots, f"upto={upto}")))
        newer = [os.path.join(self.batches, f"batch_id={i}") for i in self.batch_ids() if upto is None or i > upto]
        if newer:
            parts.append(self.spark.read.parquet(*newer))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        """The table: one row per key."""
        partials = self._partials()
        if partials is None:
            return self.spark.createDataFrame([], self.empty_schema)
        return self.merge(partials)

    def pending(self) -> int:
        """Batches written since the newest snapshot."""
        upto = self.snapshot_upto()
        return sum(1 for i in self.batch_ids() if upto is None or i > upto)

    def compact(self, min_batches: int = 1) -> bool:
        """Write a snapshot up to the newest batch when ``min_batches`` or more are pending.

        Call only once the stream has stopped cleanly, so every batch folder
        on disk is a committed batch.
        """
        ids = self.batch_ids()
        if not ids or self.pending() < min_batches:
            return False
        upto = ids[-1]
        snap = os.path.join(self.snapshots, f"upto={upto}")
        self.merge(self._partials()).write.mode("overwrite").parquet(snap)
        return True
