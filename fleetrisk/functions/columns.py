"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import FAULT_TIME_FORMATS

MICROS_PER_DAY = 86_400_000_000
WHITE_SPACE = " \t\n\x0b\f\r"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_offset(ts: Column | str, anchor: Column | str) -> Column:
    """Signed whole days from ``anchor`` to ``ts``, rounded down.

    A fault at 2024-01-30 00:00 against a noon anchor on the same date is -1,
    not 0: partial days count toward the earlier day.
    """
    micros = F.timestamp_diff("MICROSECOND", col_(anchor), col_(ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def midnight(day: Column | str) -> Column:
    """The timestamp (without time zone) at the start of a date."""
    return col_(day).cast("timestamp_ntz")


def band(value: Column | str, width: int) -> Column:
    """Band number of a value: its integer part divided by the width, rounded down."""
    return F.floor(truncate(value).cast("double") / F.lit(float(width))).cast("int")


def truncate(value: Column | str) -> Column:
    """Integer part of a number, toward zero, as a long; null when absent or NaN."""
    c = col_(value).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) < 9.0e18), c.cast("long"))


def whole_number(value: Column | str) -> Column:
    """Integer part of a number (toward zero) as an int; null when absent or out of range."""
    c = col_(value).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) < 2147483648.0), c.cast("long").cast("int"))


def parse_fault_time(text: Column | str) -> Column:
    """Fault time from text, tried against each known format in turn.

    Surrounding white space is ignored, the whole text must match, and impossible
    dates (month 13, day 45, year 0000) give null instead of an error. Times
    are read as written, whatever the session time zone. In a UTC session
    (checked when the column is built) one lenient parse per format is exact.
    In other zones a lenient parse would shift wall times that fall in a
    daylight-saving gap, so there it only decides whether the text fits a
    format, and the value comes from a time-zone-free parse evaluated only for
    text that fits (that parse would raise on anything else under ANSI mode).
    """
    trimmed = F.btrim(col_(text), F.lit(WHITE_SPACE))
    if _session_is_utc():
        ntz = F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in FAULT_TIME_FORMATS]).cast(
            "timestamp_ntz")
    else:
        ntz = F.coalesce(*[
            F.when(F.try_to_timestamp(trimmed, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(trimmed, F.lit(fmt)))
            for fmt in FAULT_TIME_FORMATS
        ])
    return F.when(F.year(ntz) >= 1, ntz)


UTC_ZONES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+00:00", "GMT+00:00")


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_ZONES


def decay_weight(t_diff: Column | str, decay: float) -> Column:
    """Weight of a fault ``t_diff`` days from the anchor: ``decay ** -t_diff``."""
    return F.pow(F.lit(decay), -col_(t_diff).cast("double"))


def model_family(model_code: Column | str) -> Column:
    """Model family: the first two characters of the seven-character model code."""
    return F.substring(col_(model_code), 1, 2)


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock time literal; passed as text so no time zone (driver's or session's) shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a seed and key columns.

    It depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[col_(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
