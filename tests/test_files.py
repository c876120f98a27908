"""Comma-separated files: exact round trips, bounded and split shards, damaged records.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.sources.files import read_csv, read_records, write_csv

ODD_TEXTS = [None, "", " ", " a ", "\t", '"', '""', 'a"b', "\\", 'x\\"', "a,b", "a\nb", "a\rb", "a\r\nb", "\n", "#x", "null", "é–水", "'", "a,\"b\n,\\\"c"]


def test_round_trip_with_shards(spark, scratch):
    rows = [("A", dt.date(2024, 1, 1), 0.5, None, 1), ("B, Inc", dt.date(2024, 1, 2), None, 7, 2),
            ("C\"q", dt.date(2024, 1, 3), 1.25, 3, 2)]
    schema = "vin string, day date, prob double, miles int, shard int"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "export")
    write_csv(df, path, shard_col="shard")
    assert sorted(p for p in os.listdir(path) if not p.startswith(".")) == ["_SUCCESS", "shard=1", "shard=2"]
    back = read_csv(spark, path, schema)
    assert sorted(map(tuple, back.select("vin", "day", "prob", "miles", "shard").collect())) == sorted(rows)
    write_csv(df.where("shard = 1"), path, shard_col="shard")
    assert read_csv(spark, path, schema).count() == 1


def test_every_value_survives(spark, scratch):
    numbers = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, 1e21, None]
    times = [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 60), None]
    rows = [(i, t, numbers[i % len(numbers)], times[i % len(times)], t) for i, t in enumerate(ODD_TEXTS)]
    schema = "n int, first string, x double, at timestamp_ntz, last string"
    path = os.path.join(scratch, "values")
    write_csv(spark.createDataFrame(rows, schema).repartition(3), path)
    assert sorted(map(tuple, read_csv(spark, path, schema).collect())) == rows


def test_a_large_shard_is_split_over_tasks_and_files(spark, scratch):
    df = spark.range(40_000).select("id", F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("shard"))
    path = os.path.join(scratch, "shards")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        write_csv(df.repartition(16), path, shard_col="shard", rows_per_file=3000)
    finally:
        for name in settings:
            spark.conf.unset(name)
    back = read_csv(spark, path, "id long, shard string", file_col="file")
    files = back.groupBy("file").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards")).collect()
    assert max(f.n for f in files) <= 3000 and {f.shards for f in files} == {1}
    assert len({f.file.split("-")[1] for f in files if f.file.startswith("shard=large/")}) > 1
    assert back.select("id", "shard").exceptAll(df).isEmpty() and back.count() == df.count()


@pytest.fixture
def sheet(spark, scratch):
    def read(text):
        path = os.path.join(scratch, "sheet.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("seq,note,day\n" + text)
        schema = T.StructType.fromDDL("seq long, note string, day timestamp_ntz")
        return [tuple(r) for r in read_records(spark, path, schema).collect()]

    return read


def test_damaged_records_are_kept_as_text(sheet):
    day = dt.datetime(2024, 1, 2)
    text = '1,"a\nb",2024-01-02 00:00:00\n2,"cut, short"\n3,,\n4,x,unknown\n5,"",2024-01-02 00:00:00\n6,a,,extra\nseven,a,\n8,last,'
    assert sheet(text) == [
        (1, "a\nb", day, None), (None, None, None, '2,"cut, short"'), (3, None, None, None), (None, None, None, "4,x,unknown"),
        (5, "", day, None), (None, None, None, "6,a,,extra"), (None, None, None, "seven,a,"), (8, "last", None, None),
    ]


def test_a_sheet_without_records(sheet):
    assert sheet("") == []
