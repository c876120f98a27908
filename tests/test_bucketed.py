"""Telemetry built from stored buckets shuffles nothing."""

import re

from fleetrisk.config import DEFAULT
from fleetrisk.plans import jobs
from helpers import data_dir, spark_rows


def test_no_exchange_and_equal_rows(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        built = jobs.bucketed_telemetry(spark, data_dir("sf0.01"), DEFAULT, buckets=5)
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert spark_rows(built) == spark_rows(jobs.daily_telemetry(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set(setting, before)
    assert "Exchange" not in plan and len(re.findall("SortMergeJoin", plan)) == 2
