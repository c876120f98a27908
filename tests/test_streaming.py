"""Streams stopped part way and resumed give the batch result: nothing lost, nothing twice."""

import os

from pyspark.sql import functions as F

from fleetrisk.operators import cohorts as co
from fleetrisk.operators.faults import parse_fault_times
from fleetrisk.sources.tables import read_table
from fleetrisk.streaming import claims as sc
from fleetrisk.streaming import faults as sf
from helpers import data_dir, rows_of


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files, in the order they should arrive."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _move_into(src_root, dst, names):
    import shutil
    for n in names:
        for f in os.listdir(os.path.join(src_root, n)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src_root, n, f), os.path.join(dst, f"{n}-{f}"))


def test_claim_merge_resumes(spark, scratch):
    claims = read_table(spark, data_dir("odd"), "warranty_claims")
    staged, live, out = (os.path.join(scratch, x) for x in ("staged", "live", "out"))
    os.makedirs(live)
    _split(spark, claims, staged, 3)
    _move_into(staged, live, ["part2"])
    sc.merge_claim_updates(spark, live, out, max_files_per_trigger=1)
    _move_into(staged, live, ["part0", "part1"])
    got = sc.merge_claim_updates(spark, live, out, max_files_per_trigger=1)
    want = co.failure_date_per_truck(claims).select("vin", "fail_date")
    assert rows_of([tuple(r) for r in got.select("vin", "fail_date").collect()]) == \
        rows_of([tuple(r) for r in want.collect()])


def test_fault_ingest_and_counts_resume(spark, scratch):
    faults = read_table(spark, data_dir("odd"), "fault_events")
    staged, live = os.path.join(scratch, "staged"), os.path.join(scratch, "live")
    os.makedirs(live)
    _split(spark, faults, staged, 4)
    _move_into(staged, live, ["part0"])
    sf.ingest_faults(spark, live, os.path.join(scratch, "ingest"), max_files_per_trigger=1)
    sf.count_watched_faults(spark, live, os.path.join(scratch, "counts"), max_files_per_trigger=1)
    _move_into(staged, live, ["part1", "part2", "part3"])
    clean = sf.ingest_faults(spark, live, os.path.join(scratch, "ingest"), max_files_per_trigger=1)
    counts = sf.count_watched_faults(spark, live, os.path.join(scratch, "counts"), max_files_per_trigger=1)
    parsed = parse_fault_times(faults)
    assert clean.count() == parsed.where("fault_ts IS NOT NULL").count()
    assert sf.quarantined_faults(spark, os.path.join(scratch, "ingest")).count() == \
        parsed.where("fault_ts IS NULL").count()
    total = counts.agg(F.sum("faults")).first()[0]
    from fleetrisk.config import WATCHED_CODES
    assert total == parsed.where(F.col("fault_ts").isNotNull() & F.col("spn").isin(*WATCHED_CODES)).count()


def test_compaction_keeps_counts_and_upserts(spark, scratch):
    faults = read_table(spark, data_dir("odd"), "fault_events")
    claims = read_table(spark, data_dir("odd"), "warranty_claims")
    live_f, live_c = os.path.join(scratch, "live_f"), os.path.join(scratch, "live_c")
    os.makedirs(live_f)
    os.makedirs(live_c)
    _split(spark, faults, os.path.join(scratch, "staged_f"), 4)
    _split(spark, claims, os.path.join(scratch, "staged_c"), 3)
    counts_out, claims_out = os.path.join(scratch, "counts"), os.path.join(scratch, "claims")

    _move_into(os.path.join(scratch, "staged_f"), live_f, ["part0", "part1"])
    _move_into(os.path.join(scratch, "staged_c"), live_c, ["part0", "part1"])
    sf.count_watched_faults(spark, live_f, counts_out, max_files_per_trigger=1, compact_after=1)
    sc.merge_claim_updates(spark, live_c, claims_out, max_files_per_trigger=1, compact_after=1)
    table = sf.fault_count_table(spark, counts_out)
    assert table.snapshot_upto() == max(table.batch_ids())
    assert table.pending() == 0

    _move_into(os.path.join(scratch, "staged_f"), live_f, ["part2", "part3"])
    _move_into(os.path.join(scratch, "staged_c"), live_c, ["part2"])
    counts = sf.count_watched_faults(spark, live_f, counts_out, max_files_per_trigger=1, compact_after=100)
    got = sc.merge_claim_updates(spark, live_c, claims_out, max_files_per_trigger=1, compact_after=100)
    assert table.pending() == 2

    from fleetrisk.config import WATCHED_CODES
    want = (parse_fault_times(faults).where(F.col("fault_ts").isNotNull() & F.col("spn").isin(*WATCHED_CODES))
            .groupBy("vin", F.to_date("fault_ts").alias("fault_day"), "spn").count())
    assert rows_of([tuple(r) for r in counts.select("vin", "fault_day", "spn", "faults").collect()]) == \
        rows_of([tuple(r) for r in want.collect()])
    want_claims = co.failure_date_per_truck(claims).select("vin", "fail_date")
    assert rows_of([tuple(r) for r in got.select("vin", "fail_date").collect()]) == \
        rows_of([tuple(r) for r in want_claims.collect()])


def test_unfinished_snapshot_is_ignored(spark, scratch):
    from fleetrisk.streaming.keyed import BatchedKeyedTable

    def merge(df):
        return df.groupBy("k").agg(F.sum("n").cast("long").alias("n"))

    table = BatchedKeyedTable(spark, scratch, merge, merge, "k string, n bigint")
    assert table.read().count() == 0
    for i, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("b", 4), ("c", 5)]]):
        table.write_batch(spark.createDataFrame(rows, "k string, n bigint"), i)
    assert table.compact(min_batches=4) is False
    # A compaction cut short: the snapshot folder exists but has no success marker.
    broken = os.path.join(scratch, "snapshots", "upto=2")
    spark.createDataFrame([("a", 100)], "k string, n bigint").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert table.snapshot_upto() is None
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 4), ("b", 6), ("c", 5)]
    assert table.compact(min_batches=3) is True
    assert table.snapshot_upto() == 2 and table.pending() == 0
    table.write_batch(spark.createDataFrame([("a", 1)], "k string, n bigint"), 3)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 5), ("b", 6), ("c", 5)]
