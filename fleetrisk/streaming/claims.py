"""Claim sheet updates applied as a stream of upserts to a failures table.

Each qualifying claim row (valve failure mode, vin present) proposes a row
for its vin; the row with the larger ``claim_seq`` (the later sheet row)
wins, so arrival order does not matter. The failures table is a
``BatchedKeyedTable``: every micro-batch writes its best proposal per vin
under its own batch id, replacing any earlier attempt of the same batch, and
the table keeps, per vin, the proposal with the largest ``claim_seq`` over all
batches, compacted into a snapshot once enough batches have piled up. Replays
after a stop therefore neither lose nor reapply updates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.operators.cohorts import qualifying_claims
from fleetrisk.sources.tables import SCHEMAS
from fleetrisk.streaming.faults import COMPACT_AFTER_BATCHES, _run, stream_source_path
from fleetrisk.streaming.keyed import BatchedKeyedTable


def _best_per_vin(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vin").agg(
        F.max_by("fail_date", "claim_seq").alias("fail_date"), F.max("claim_seq").alias("claim_seq"))


def failure_proposals(spark: SparkSession, out: str) -> BatchedKeyedTable:
    schema = "vin string, fail_date timestamp_ntz, claim_seq bigint"
    return BatchedKeyedTable(spark, out, _best_per_vin, _best_per_vin, schema)


def merge_claim_updates(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None,
                        compact_after: int = COMPACT_AFTER_BATCHES) -> DataFrame:
    """Stream the claim sheet at ``source`` into the failures table under ``out``."""
    reader = spark.readStream.schema(SCHEMAS["warranty_claims"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    claims = qualifying_claims(reader.parquet(stream_source_path(spark, source))).where(F.col("vin").isNotNull())
    table = failure_proposals(spark, out)
    _run(claims.writeStream.foreachBatch(table.write_batch)
         .option("checkpointLocation", os.path.join(out, "_checkpoints", "claims")))
    table.compact(min_batches=compact_after)
    return table.read().select("vin", "fail_date", "claim_seq")


def failures_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per vin: fail_date and claim_seq of its latest qualifying sheet row."""
    return failure_proposals(spark, out).read().select("vin", "fail_date", "claim_seq")
