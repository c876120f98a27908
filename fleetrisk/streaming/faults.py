"""Streaming fault ingest and running fault counts.

``ingest_faults`` turns the raw fault log into a clean fault table
partitioned by fault day, plus a quarantine table of rows whose time cannot
be read. Both are Structured Streaming file sinks, which commit each
micro-batch exactly once through their metadata logs; with a checkpoint per
sink, a stopped run resumes where it left off, and late rows are simply
appended to their day's partition. No lateness rule drops anything.

``count_watched_faults`` keeps per-(vin, fault day, code) counts as a
``BatchedKeyedTable``: each micro-batch writes its partial counts under its
own batch id, so a replay after a failure can never count twice, and the
table is the sum over batches, compacted into a snapshot once enough batches
have piled up. This keeps no ever-growing state store, which matters because
late rows may touch any day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.config import WATCHED_CODES
from fleetrisk.operators.faults import parse_fault_times
from fleetrisk.session import is_directory
from fleetrisk.sources.tables import SCHEMAS
from fleetrisk.streaming.keyed import BatchedKeyedTable

COMPACT_AFTER_BATCHES = 16
FILES_PER_BATCH = 200
TASKS_PER_DAY = 4


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: a folder as is, a single file as a one-file glob."""
    if "*" in path or "[" in path or is_directory(spark, path):
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_fault_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fault_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def ingest_faults(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream ``source`` into ``out/clean`` (by fault_day) and ``out/quarantine``; return the clean table.

    Every input row lands exactly once in one of the two tables, repeats kept.
    """
    parsed = parse_fault_times(read_fault_stream(spark, source, max_files_per_trigger)).withColumn(
        "fault_day", F.to_date("fault_ts"))
    salt = F.pmod(F.xxhash64("vin"), F.lit(TASKS_PER_DAY))
    clean = parsed.where(F.col("fault_ts").isNotNull()).repartition("fault_day", salt)
    quarantine = parsed.where(F.col("fault_ts").isNull()).drop("fault_day")
    _run(clean.writeStream.format("parquet").partitionBy("fault_day")
         .option("path", os.path.join(out, "clean"))
         .option("checkpointLocation", os.path.join(out, "_checkpoints", "clean")))
    _run(quarantine.writeStream.format("parquet")
         .option("path", os.path.join(out, "quarantine"))
         .option("checkpointLocation", os.path.join(out, "_checkpoints", "quarantine")))
    return clean_faults(spark, out)


PARSED_SCHEMA = T.StructType([*SCHEMAS["fault_events"].fields, T.StructField("fault_ts", T.TimestampNTZType())])
CLEAN_SCHEMA = T.StructType([*PARSED_SCHEMA.fields, T.StructField("fault_day", T.DateType())])


def clean_faults(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(os.path.join(out, "clean")).select(*CLEAN_SCHEMA.names)


def quarantined_faults(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PARSED_SCHEMA).parquet(os.path.join(out, "quarantine"))


def _partial_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("vin", "fault_day", "spn").agg(
        F.count(F.lit(1)).alias("faults"), F.max("received_at").alias("last_received"))


def _merge_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("vin", "fault_day", "spn").agg(
        F.sum("faults").cast("long").alias("faults"), F.max("last_received").alias("last_received"))


def fault_count_table(spark: SparkSession, out: str) -> BatchedKeyedTable:
    schema = "vin string, fault_day date, spn string, faults bigint, last_received timestamp_ntz"
    return BatchedKeyedTable(spark, out, _partial_counts, _merge_counts, schema)


def count_watched_faults(spark: SparkSession, source: str, out: str,
                         max_files_per_trigger: int | None = None,
                         compact_after: int = COMPACT_AFTER_BATCHES) -> DataFrame:
    """Stream ``source`` into running counts per (vin, fault_day, spn) of the watched codes.

    Once the stream has caught up, the counts are compacted into a snapshot if
    ``compact_after`` or more batches were written since the last one.
    """
    watched = (
        parse_fault_times(read_fault_stream(spark, source, max_files_per_trigger))
        .where(F.col("spn").isin(*WATCHED_CODES) & F.col("fault_ts").isNotNull())
        .withColumn("fault_day", F.to_date("fault_ts"))
    )
    table = fault_count_table(spark, out)
    _run(watched.writeStream.foreachBatch(table.write_batch)
         .option("checkpointLocation", os.path.join(out, "_checkpoints", "counts")))
    table.compact(min_batches=compact_after)
    return table.read()


def watched_fault_counts(spark: SparkSession, out: str) -> DataFrame:
    """The keyed results table: per-batch partial counts summed per key."""
    return fault_count_table(spark, out).read()
