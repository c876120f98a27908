"""The raw telemetry tables stored in buckets of truck and day.

Daily telemetry groups and joins three large tables by truck and day. Stored in
buckets of these columns, each of their rows is read where it is needed, so
repeated builds over the same history shuffle nothing. Buckets are by truck and
day rather than by truck alone, as one truck may send a large part of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.session import run_folder
from fleetrisk.sources.tables import SCHEMAS, Tables

BUCKETED = ("engine_cells", "backpressure_bins", "daily_usage")
ROWS_PER_BUCKET = 5_000_000


class BucketedTables(Tables):
    """The input tables, with the telemetry tables read from buckets.

    ``run`` names the state of the inputs. Buckets are written when a table of
    that name is not in the catalog yet; a shared metastore keeps them for
    later sessions. All three tables have equally many buckets, by default one
    for `ROWS_PER_BUCKET` rows of the largest.
    """

    def __init__(self, spark: SparkSession, base: str, run: str, buckets: int | None = None):
        super().__init__(spark, base)
        names = {t: f"{t}_by_truck_day_{run}".replace("-", "_") for t in BUCKETED}
        if not all(map(spark.catalog.tableExists, names.values())):
            raw = {t: super(BucketedTables, self).__getattr__(t) for t in BUCKETED}
            buckets = buckets or math.ceil(max(df.count() for df in raw.values()) / ROWS_PER_BUCKET) or 1
            for table, df in raw.items():
                self._store(df, table, names[table], buckets)
        self.names = names

    def _store(self, df: DataFrame, table: str, name: str, buckets: int) -> None:
        if table == "backpressure_bins":
            df = df.withColumn("day", F.try_to_date("dte", "yyyy-MM-dd"))
        keys = ["vin", "day" if "day" in df.columns else "dte"]
        writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).mode("overwrite")
        writer.option("path", run_folder(self.spark, "telemetry_buckets", name)).saveAsTable(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in BUCKETED:
            return self.spark.table(self.names[name])
        if name in SCHEMAS:
            return super().__getattr__(name)
        raise AttributeError(name)
