"""Jobs that hand results to tools outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.config import DEFAULT, RunConfig
from fleetrisk.plans.jobs import feature_table
from fleetrisk.plans.outputs import output_folder
from fleetrisk.sources.files import read_csv, write_csv

ROWS_PER_FILE = 10_000


def export_feature_csv(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the feature rows as comma-separated files, a folder per cohort, and read them back.

    ``file`` is the file that holds the row, below the folder of the export. A
    later export of the same run date replaces all files of an earlier one.
    """
    features = feature_table(spark, base, cfg)
    path = output_folder(spark, "feature_files", base, cfg)
    write_csv(features, path, shard_col="cohort", rows_per_file=rows_per_file)
    return read_csv(spark, path, features.schema, file_col="file").select(*features.columns, "file")
