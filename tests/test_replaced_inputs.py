"""Results follow the data: replaced inputs, unreadable times and missing scores."""

import os

from pyspark.sql import functions as F

from fleetrisk.functions.columns import parse_fault_time
from fleetrisk.operators.smoothing import ewma
from fleetrisk.plans import jobs, scoring, streams
from fleetrisk.sources.tables import SCHEMAS, Tables
from helpers import data_dir


def write_single(df, path):
    df.toPandas().to_parquet(path, coerce_timestamps="us")


def test_old_scores_count_while_later_ones_are_missing(spark):
    rows = [("v", k, x) for k, x in enumerate([0.2, 0.9] + [None] * 150)]
    found = ewma(spark.createDataFrame(rows, "vin string, day int, prob double"), "prob", 7).orderBy("day").collect()
    assert {round(r.ewma, 9) for r in found[1:]} == {0.6}


def test_fault_times_lose_all_surrounding_white_space(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05\t",), ("\n 2024-01-02 03:04:05\r\n",)], "t string")
    assert {str(r[0]) for r in texts.select(parse_fault_time("t")).collect()} == {"2024-01-02 03:04:05"}


def test_unreadable_fault_times_are_quarantined(spark):
    base = data_dir("sf0.001")
    unread = jobs.parse_fault_times(spark, base).where(F.col("fault_ts").isNull()).count()
    assert unread == spark.read.parquet(jobs.quarantine_folder(spark, base)).count() > 0


def test_a_replaced_claim_sheet_is_merged_anew(spark, scratch):
    claims = Tables(spark, data_dir("sf0.01")).warranty_claims
    path = os.path.join(scratch, "warranty_claims.parquet")
    for part in (claims.limit(10), claims):
        write_single(part, path)
        want = jobs.failure_date_per_truck(spark, scratch).count()
        assert streams.merge_claim_updates(spark, scratch).count() == want


def test_model_alerts_are_published_per_fleet(spark, scratch, monkeypatch):
    write_single(spark.createDataFrame([(1, "a", "F", None, "d"), (2, "a", None, None, "d"), (3, "b", "G", None, "d")], SCHEMAS["fleet_owners"]), os.path.join(scratch, "fleet_owners.parquet"))
    alerts = spark.createDataFrame([("a", 0.9, 5), ("c", 0.8, 6)], "vin string, prob double, miles int")
    monkeypatch.setattr(scoring, "score_and_alert", lambda *_: alerts)
    found = {tuple(r) for r in scoring.publish_model_alerts(spark, scratch).collect()}
    assert found == {("a", "F", 0.9, 5), ("a", None, 0.9, 5)}
    assert spark.table("model_alerts_2024_01_31").count() == 2
