"""Comma-separated files for tools outside the cluster, written and read without loss.

Parquet is the working format; these files are for people and tools downstream
(a feature extract for analysis) or come from upstream (an exported claim
sheet). Values survive the round trip exactly: null and empty text differ,
white space, quotes, backslashes and line breaks stay, and numbers keep their
last digit. A record may span lines, so a file is read by one task; large
tables belong in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": TIME_FORMAT,
}
#: What the reader takes for nothing between two commas; a character that text never holds, so that it differs from "".
NOTHING = "\ufdd0"


def write_csv(df: DataFrame, path: str, shard_col: str | None = None, rows_per_file: int = 0) -> None:
    """Write ``df`` with a header line per file, replacing what was at ``path``.

    With ``shard_col`` every value has a folder of its own. Rows are gathered by
    that value first, and a value with many rows is split over several tasks.
    ``rows_per_file`` bounds the size of a file (0: no bound).
    """
    options = FORMAT | {"maxRecordsPerFile": rows_per_file, "partitionOverwriteMode": "static"}
    if shard_col:
        df.hint("rebalance", shard_col).write.mode("overwrite").options(**options).partitionBy(shard_col).csv(path)
    else:
        df.write.mode("overwrite").options(**options).csv(path)


def _reader(spark: SparkSession, schema: T.StructType):
    return spark.read.options(**FORMAT, multiLine="true", nullValue=NOTHING).schema(schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, file_col: str | None = None) -> DataFrame:
    """Read every file below ``path`` (all shards) with a header and the given schema.

    ``file_col`` adds the file that holds the row, as a path below ``path``.
    """
    kinds = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _reader(spark, kinds).csv(path)
    if not file_col:
        return rows
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    below = F.element_at(F.split(F.col("_metadata.file_path"), f"/\\Q{folder}\\E/"), -1)
    return rows.select("*", below.alias(file_col))


def read_records(spark: SparkSession, path: str, schema: T.StructType, bad_col: str = "bad_record") -> DataFrame:
    """Every record of the files at ``path``; damaged ones are kept as text instead of stopping the read.

    A record is damaged if it has too few or too many fields, or one that does
    not fit its column's type. It has null in all columns but ``bad_col``, which
    holds its text as in the file and is null for intact records. A quote that
    is never closed takes all later records of its file with it.
    """
    kinds = T.StructType([*schema.fields, T.StructField(bad_col, T.StringType())])
    rows = _reader(spark, kinds).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_col).csv(path)
    intact = F.col(bad_col).isNull()
    return rows.select(*[F.when(intact, F.col(f.name)).alias(f.name) for f in schema.fields], bad_col)
