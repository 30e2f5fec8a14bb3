"""Time arithmetic on microseconds since the epoch, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.config import as_utc

MICROS_PER_DAY = 86_400_000_000


def instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, exact to the microsecond in any session zone."""
    moment = as_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def floor_to(ts: Column, step_micros: int) -> Column:
    """The epoch-aligned multiple of ``step_micros`` at or before ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def shift(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, always with six fraction digits and '+00:00'."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(day, "yyyy-MM-dd"),
        (of_day / F.lit(3_600_000_000)).cast("long"),
        (F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long"),
        (F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long"),
        F.pmod(of_day, F.lit(1_000_000)),
    )
