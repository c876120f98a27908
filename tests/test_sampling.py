"""Exact sizes and reproducibility of the sampling steps. Rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import sampling as sa
from fleetrisk.operators.ranking import random_position


def test_random_position_is_a_permutation_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("k"))
    ranked = random_position(df, ["g"], ["k"], seed=5, range_bits=4, size_out="n")
    per = ranked.groupBy("g").agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                                  F.countDistinct("position").alias("d"), F.count("*").alias("c"),
                                  F.first("n").alias("n")).collect()
    for r in per:
        assert r.lo == 0 and r.hi == r.c - 1 and r.d == r.c == r.n


def test_random_position_ignores_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.position for r in random_position(df.repartition(1), [], ["k"], 3).collect()}
    b = {r.k: r.position for r in random_position(df.repartition(13), [], ["k"], 3).collect()}
    assert a == b


def test_positions_do_not_depend_on_the_number_of_ranges(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), F.col("id").cast("string").alias("k"))
    few, many = (random_position(df, ["g"], ["k"], 3, range_bits=b) for b in (1, 14))
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))


def test_one_large_group_is_numbered_in_many_tasks(spark):
    df = spark.range(0, 200_000, numPartitions=8).select(F.col("id").cast("string").alias("k"))
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ranked = random_position(df, [], ["k"], 3).withColumn("task", F.spark_partition_id())
        per_task = ranked.groupBy("task").agg(F.count("*").alias("n"), F.max("position").alias("last")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(per_task) > 150 and max(r.n for r in per_task) < 5000
    assert sum(r.n for r in per_task) == 200_000 and max(r["last"] for r in per_task) == 199_999


def test_stratified_sizes(spark):
    rows = [("m", 1, i) for i in range(2)] + [("m", 2, i) for i in range(3)] + [("n", 1, i) for i in range(13)]
    rows += [(None, 1, 0), ("m", None, 0)]
    df = spark.createDataFrame(rows, "model_mjr string, engine_hp int, day int").withColumn(
        "vin", F.concat_ws("-", "model_mjr", "engine_hp", "day"))
    got = {(r.model_mjr, r.engine_hp): r["count"] for r in
           sa.stratified_sample(df, ["model_mjr", "engine_hp"], 0.2, 0).groupBy("model_mjr", "engine_hp").count().collect()}
    assert got.get(("m", 1), 0) == 0 and got[("m", 2)] == 1 and got[("n", 1)] == 3
    assert all(k[0] is not None and k[1] is not None for k in got)


def test_split_exact_and_reproducible(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("vin"), (F.col("id") % 7).alias("day"),
                                     (F.col("id") % 2).cast("int").alias("label"))
    a = sa.train_valid_split(df.repartition(3), 0.2, 1)
    b = sa.train_valid_split(df.repartition(11), 0.2, 1)
    assert a.where("split = 'holdout'").count() == 200
    assert {(r.vin, r.split) for r in a.collect()} == {(r.vin, r.split) for r in b.collect()}


def test_sample_trucks_keeps_whole_trucks(spark):
    rows = [(f"v{i}", "failed" if i < 60 else "healthy", d) for i in range(300) for d in range(3)]
    df = spark.createDataFrame(rows, "vin string, cohort string, day int")
    out = sa.sample_trucks(df, {"failed": 40, "healthy": 160}, 1)
    per = out.groupBy("cohort").agg(F.countDistinct("vin").alias("t"), F.count("*").alias("r")).collect()
    got = {r.cohort: (r.t, r.r) for r in per}
    assert got == {"failed": (40, 120), "healthy": (160, 480)}


def test_shards_are_bounded(spark):
    df = spark.createDataFrame([(f"v{i}", "scoring") for i in range(2500)], "vin string, cohort string")
    shards = sa.shard_trucks(df, 1000, 2).groupBy("shard").count().orderBy("shard").collect()
    assert [r.shard for r in shards] == [1, 2, 3]
    assert [r["count"] for r in shards] == [1000, 1000, 500]


def test_class_balance_zero_fills(spark):
    df = spark.createDataFrame([("a", 1, "fit"), ("a", 1, "holdout"), ("b", 1, "fit")], "vin string, label int, split string")
    got = {(r.split, r.label): (r.rows, r.trucks) for r in sa.class_balance(df).collect()}
    assert got[("all", 1)] == (3, 2) and got[("fit", 0)] == (0, 0) and got[("holdout", 1)] == (1, 1)
    assert len(got) == 6


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_cohorts_partition_trucks(spark, scale):
    from helpers import data_dir
    from fleetrisk.plans import jobs
    c = jobs.assign_cohorts(spark, data_dir(scale))
    assert c.count() == c.select("vin").distinct().count()
    trucks = spark.read.parquet(data_dir(scale) + "/trucks.parquet").select("vin").distinct()
    assert trucks.join(c, "vin", "left_anti").count() == 0
