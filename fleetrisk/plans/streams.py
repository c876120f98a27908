"""Streaming jobs over the raw tables, each writing under a stable folder so
that a rerun resumes from its checkpoints instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.plans.outputs import output_folder
from fleetrisk.session import is_directory
from fleetrisk.sources.tables import table_path
from fleetrisk.streaming import claims as sc
from fleetrisk.streaming import faults as sf


def _stream_folder(spark: SparkSession, job: str, base: str, table: str, cfg: RunConfig) -> str:
    """Where a stream keeps its results: a folder of files may grow, and the stream resumes; a
    single file that was replaced is read anew, into a folder of its own."""
    path = table_path(base, table)
    return output_folder(spark, job, base, cfg, [] if is_directory(spark, path) else [path])


def stream_fault_ingest(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Stream the fault log into the clean fault table (by fault day) and the quarantine table."""
    return sf.ingest_faults(spark, table_path(base, "fault_events"), _stream_folder(spark, "fault_ingest", base, "fault_events", cfg))


def stream_watched_fault_counts(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Stream the fault log into running counts per truck, fault day and watched code."""
    return sf.count_watched_faults(spark, table_path(base, "fault_events"),
                                   _stream_folder(spark, "fault_counts", base, "fault_events", cfg))


def merge_claim_updates(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Stream the claim sheet into the failures table, one upsert per qualifying row."""
    return sc.merge_claim_updates(spark, table_path(base, "warranty_claims"),
                                  _stream_folder(spark, "claim_merge", base, "warranty_claims", cfg))
