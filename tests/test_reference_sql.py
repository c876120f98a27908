"""Every deterministic job equals its reference SQL (run in DuckDB) on real tables."""

import pytest

from fleetrisk.plans import jobs, modeling, reference_sql, scoring, streams, training
from helpers import assert_same, data_dir, duck

MODULES = [jobs, streams, scoring, training, modeling]
NAMES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    sql = getattr(reference_sql, name.upper() + "_SQL")
    assert_same(job(name)(spark, base), duck(base), sql)
