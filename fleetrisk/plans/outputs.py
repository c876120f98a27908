"""Where jobs write: stable folders per job, input folder and run date, under
the cluster's shared folder, so a rerun replaces its own earlier output."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetrisk import __version__
from fleetrisk.config import RunConfig
from fleetrisk.session import run_folder
from fleetrisk.sources.tables import SCHEMAS, table_path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of the files at ``paths``; missing ones count as absent."""
    conf, hadoop = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs
    found = []
    for path in map(hadoop.Path, paths):
        files = path.getFileSystem(conf)
        statuses = files.listStatus(path) if files.exists(path) else []
        found += sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in statuses)
    return hashlib.sha1(repr(found).encode()).hexdigest()


def run_id(spark: SparkSession, base: str, cfg: RunConfig, inputs: list[str] | None = None) -> str:
    """Run date, settings, library version and state of the inputs (all tables by default).

    Results saved from other data, settings or versions are therefore never reused.
    """
    state = input_fingerprint(spark, [table_path(base, t) for t in SCHEMAS] if inputs is None else inputs)
    digest = hashlib.sha1(f"{base.rstrip('/')}|{__version__}|{cfg!r}|{state}".encode()).hexdigest()[:10]
    return f"{cfg.run_date_suffix}-{digest}"


def output_folder(spark: SparkSession, job: str, base: str, cfg: RunConfig, inputs: list[str] | None = None) -> str:
    return run_folder(spark, job, run_id(spark, base, cfg, inputs))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed write (its success marker) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written first unless a complete one is there."""
    if not exists(spark, path):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_counts(spark: SparkSession, job: str, base: str, cfg: RunConfig, counts: DataFrame | None = None) -> DataFrame:
    """The row counts that ``job`` reported in this run; given ``counts``, saves them as its report first."""
    path = output_folder(spark, f"{job}_counts", base, cfg)
    if counts is not None:
        counts.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
