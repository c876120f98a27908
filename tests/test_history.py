"""The risk history over published dated tables agrees with each run's own fleet counts."""

import datetime as dt

from fleetrisk.config import RunConfig
from fleetrisk.plans import scoring
from helpers import data_dir


def _per_fleet(df):
    return {r["fleetname"]: (r["trucks"], round(r["max_prob"], 9)) for r in df.collect()}


def test_history_over_two_run_dates(spark):
    base = data_dir("sf0.01")
    # A lower threshold so that the earlier run flags some trucks on these small tables.
    early = RunConfig(clock=dt.datetime(2024, 1, 24, 12), alert_threshold=0.5)
    late = RunConfig()
    scoring.publish_fleet_risk_table(spark, base, early)
    history = scoring.fleet_risk_history(spark, base, late).collect()
    by_date = {}
    for r in history:
        by_date.setdefault(r["run_date"], {})[r["fleetname"]] = r
    assert {dt.date(2024, 1, 24), dt.date(2024, 1, 31)} <= set(by_date)
    for cfg, day in ((early, dt.date(2024, 1, 24)), (late, dt.date(2024, 1, 31))):
        want = _per_fleet(scoring.alerts_per_fleet(spark, base, cfg))
        got = {f: (r["trucks"], round(r["max_prob"], 9)) for f, r in by_date[day].items()}
        assert got == want
    for fleet, r in by_date[dt.date(2024, 1, 31)].items():
        before = by_date[dt.date(2024, 1, 24)].get(fleet)
        if before is not None:
            assert r["trucks_change"] == r["trucks"] - before["trucks"]
