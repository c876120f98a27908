"""Intermediate tables in the cluster's shared folder.

Writing a table cuts its lineage: when an executor is lost, later stages
reread the files instead of computing the table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.session import run_folder


BATCH_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit the rows that Python workers of this session get at once to `BATCH_BYTES`, unless it sets a limit itself.

    Spark counts rows, ten thousand by default. With long texts that is tens of
    megabytes, and several times as much once a worker has made something of them.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared folder; batches are bounded too."""
    bound_batches(spark)
    return run_folder(spark, f"llm-{job}")


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote with `saved` and no longer reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
