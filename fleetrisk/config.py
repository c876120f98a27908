"""Run configuration: the clock, windows, vocabularies and seeds every job shares.

All defaults live in one frozen object so that a run is reproducible from its
configuration alone; jobs never read the wall clock themselves.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Failure modes on the claim sheet that count as a valve failure (exact text).
VALVE_FAILURE_MODES = (
    "Bushing Wear",
    "Sticking EGR Valve",
    "Pin/Butterfly Broken",
    "Broken Pin/Butterfly and High Bushing wear",
)

# Diagnostic fault codes related to the exhaust-gas recirculation valve (exact text).
WATCHED_CODES = (
    "SPN2791", "SPN2659", "SPN3251", "SPN3216", "SPN3226", "SPN4765",
    "SPN4364", "SPN637", "SPN102", "SPN132", "SPN188", "SPN1761",
)

# Fault statuses that count as a real fault occurrence (exact text).
VALID_FAULT_STATUSES = ("ACTIVE", "PREVIOUSLY ACTIVE", "PENDING", "INACTIVE")

# Source address of the engine controller.
ENGINE_SOURCE_ADDRESS = "0"

# Fault time text formats, tried in this order; the first full match wins.
FAULT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd",
)


def code_columns() -> list[str]:
    """Watched codes in column order (ascending text order)."""
    return sorted(WATCHED_CODES)


BAND_COUNT = 5
PRESSURE_COLUMNS = [f"bp{i}" for i in range(BAND_COUNT)]
TORQUE_COLUMNS = [f"tq{i}" for i in range(BAND_COUNT)]
POWER_COLUMNS = [f"hp{i}" for i in range(BAND_COUNT)]

ASSET_ATTRIBUTES = ["mdl_7_cd", "model_mjr", "engine_hp", "trans_fwd_gears", "def_tanks_gallons"]


def numeric_features(feature_set: str = "m1") -> list[str]:
    """Numeric model inputs: m1 has usage, pressure, torque and codes; m2 drops usage."""
    base = PRESSURE_COLUMNS + TORQUE_COLUMNS + code_columns()
    if feature_set == "m1":
        return ["miles", "hours"] + base
    if feature_set == "m2":
        return base
    raise ValueError(f"unknown feature set {feature_set!r}")


CATEGORICAL_FEATURES = ["model_mjr", "engine_hp_cat"]


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Parameters of one run. ``as_of`` is the clock minus one day."""

    clock: dt.datetime = dt.datetime(2024, 1, 31, 12, 0, 0)
    day_min: dt.date = dt.date(2020, 1, 1)
    young_days: int = 365
    fault_window_days: int = 105          # keep -105 < t_diff < 0
    telemetry_window_days: int = 15       # keep -15 <= t_diff <= 0
    healthy_max_miles: float = 180000.0   # healthy faults need odometer < this
    failed_min_miles: float = 50000.0     # failed faults need odometer >= this
    decay: float = 0.95                   # fault weight is decay ** -t_diff
    torque_band_width: int = 25
    power_band_width: int = 80
    pressure_band_width: int = 80
    pressure_bin_limit: int = 400
    healthy_cap: int = 2000
    shard_size: int = 1000
    train_failed_trucks: int = 40
    train_healthy_trucks: int = 160
    healthy_row_fraction: float = 0.2
    holdout_fraction: float = 0.2
    split_seed: int = 1
    sample_seed: int = 0
    alert_threshold: float = 0.8
    ewma_span: int = 7
    rolling_rows: int = 7
    tail_rows: int = 3

    @property
    def as_of(self) -> dt.datetime:
        return self.clock - dt.timedelta(days=1)

    @property
    def run_date_suffix(self) -> str:
        return self.clock.strftime("%Y_%m_%d")


DEFAULT = RunConfig()
