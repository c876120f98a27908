"""The stored daily telemetry after several deliveries. All rows are made up for the tests."""

import datetime as dt
import glob
import os

from fleetrisk.plans.telemetry_store import RawTelemetry, refresh_telemetry, stored_telemetry
from fleetrisk.sources.tables import SCHEMAS

D = dt.date


def raw(spark, bins=(), engine=(), usage=()):
    """Raw rows from (vin, day, count), (vin, day, share) and (vin, day, miles)."""
    return RawTelemetry(
        spark.createDataFrame([(v, str(d), 10, n) for v, d, n in bins], SCHEMAS["backpressure_bins"]),
        spark.createDataFrame([(v, d, 1000, 30.0, 100.0, s) for v, d, s in engine], SCHEMAS["engine_cells"]),
        spark.createDataFrame([(v, d, m, 1.0) for v, d, m in usage], SCHEMAS["daily_usage"]),
    )


def whole(spark, *parts):
    union = parts[0]
    for p in parts[1:]:
        union = RawTelemetry(union.bins.union(p.bins), union.engine.union(p.engine), union.usage.union(p.usage))
    return union


def state(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")}


def rows(df):
    return sorted((r.vin, r.day.day, r.miles, r.tq1, r.delivery) for r in df.collect())


def test_only_touched_days_are_rebuilt(spark, scratch):
    path = os.path.join(scratch, "store")
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]
    first = raw(spark, [("A", d, 5) for d in days], [("A", d, 0.25) for d in days], [("A", days[0], 10.0), ("A", days[2], 30.0)])
    assert rows(refresh_telemetry(spark, path, 1, first, first)) == [("A", 1, 10, 0.25, 1), ("A", 3, 30, 0.25, 1)]
    before = state(path)

    late = raw(spark, usage=[("A", days[1], 20.0)], engine=[("A", days[2], 0.5)], bins=[("B", "not a day", 1), ("B", D(2019, 12, 31), 1)])
    got = refresh_telemetry(spark, path, 2, late, whole(spark, first, late))
    assert rows(got) == [("A", 1, 10, 0.25, 1), ("A", 2, 20, 0.25, 2), ("A", 3, 30, 0.75, 2)]
    kept = {f for f in before if "day=2024-01-01" in f}
    assert kept and {f: state(path).get(f) for f in kept} == {f: before[f] for f in kept}
    assert not {f for f in before if f not in kept} & set(state(path))


def test_a_day_that_loses_its_telemetry_goes(spark, scratch):
    path, day = os.path.join(scratch, "store"), D(2024, 1, 1)
    first = raw(spark, [("A", day, 5)], [("A", day, 0.25)], [("A", day, 10.0)])
    assert len(rows(refresh_telemetry(spark, path, 1, first, first))) == 1
    correction = raw(spark, [("A", day, -5)])
    assert rows(refresh_telemetry(spark, path, 2, correction, whole(spark, first, correction))) == []


def test_empty_deliveries(spark, scratch):
    path, nothing = os.path.join(scratch, "store"), raw(spark)
    assert rows(refresh_telemetry(spark, path, 1, nothing, nothing)) == []
    first = raw(spark, [("A", D(2024, 1, 1), 5)], [("A", D(2024, 1, 1), 0.25)], [("A", D(2024, 1, 1), 10.0)])
    refresh_telemetry(spark, path, 2, first, first)
    assert len(rows(refresh_telemetry(spark, path, 3, nothing, first))) == 1
    assert len(rows(stored_telemetry(spark, path))) == 1
