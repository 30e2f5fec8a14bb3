"""Detector parameters.

Defaults are those of the transaction-monitoring deployment this library serves:
5-minute windows sliding every 10 seconds, a 1-minute watermark and a two-sided
Z-score threshold of 3.0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

MICROS_PER_SECOND = 1_000_000


def parse_duration(text: str) -> int:
    """Return the number of microseconds in a duration such as '5 minutes' or '10 seconds'."""
    units = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": 3_600 * MICROS_PER_SECOND,
        "day": 86_400 * MICROS_PER_SECOND,
        "week": 7 * 86_400 * MICROS_PER_SECOND,
    }
    parts = text.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"duration must be '<n> <unit>', got {text!r}")
    amount, unit = parts
    unit = unit.rstrip("s")
    if unit not in units:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(amount) * units[unit]


@dataclass(frozen=True)
class DetectorConfig:
    """Window, watermark and threshold settings shared by batch and streaming jobs."""

    window: str = "5 minutes"
    slide: str = "10 seconds"
    watermark: str = "1 minute"
    threshold: float = 3.0
    key: str = "user_id"
    time: str = "event_time"
    value: str = "amount"
    #: Batch jobs aggregate each (key, pane) once before expanding to windows, so the
    #: expansion grows with panes, not events (see ``operators.windows``).
    pane_preaggregation: bool = True

    def __post_init__(self) -> None:
        size, slide = self.window_micros, self.slide_micros
        if size <= 0 or slide <= 0:
            raise ValueError("window and slide must be positive")
        if size % slide:
            raise ValueError("window size must be a multiple of the slide")
        if self.threshold < 0:
            raise ValueError("threshold must not be negative")

    @property
    def window_micros(self) -> int:
        return parse_duration(self.window)

    @property
    def slide_micros(self) -> int:
        return parse_duration(self.slide)

    @property
    def panes_per_window(self) -> int:
        return self.window_micros // self.slide_micros


#: Trailing-week baseline: 7-day windows starting every UTC midnight.
WEEKLY = DetectorConfig(window="7 days", slide="1 day")

#: Look-back bounds (minutes) of the read queries.
RECENT_METRICS_MINUTES = (1, 1440)
LIVE_ANOMALIES_MINUTES = (1, 1440)
ANOMALY_STATS_MINUTES = (1, 1440)
DASHBOARD_MINUTES = (5, 120)
RECENT_METRICS_LIMIT = (1, 5000)
LIVE_ANOMALIES_LIMIT = (1, 2000)

#: Retention of the stored tables.
RETENTION = dt.timedelta(days=7)

#: City codes an injected outlier's location is drawn from, in order.
LOCATIONS = ["NYC", "SF", "LON", "SGP", "BLR", "SYD", "TOR", "BER"]


def check_range(name: str, value: int, bounds: tuple[int, int]) -> int:
    """Validate an integer request parameter against inclusive bounds."""
    low, high = bounds
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer in {low}..{high}, got {value!r}")
    return value


def as_utc(instant: dt.datetime | str) -> dt.datetime:
    """Normalise an instant (aware datetime or ISO text) to an aware UTC datetime.

    Naive values are taken to be UTC.
    """
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_utc(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
