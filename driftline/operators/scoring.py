"""Scoring events against per-key baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.functions.scoring import guarded_zscore, is_outlier, usable_event
from driftline.operators.joins import join_per_key
from driftline.operators.windows import DEFAULT, pane_of, trailing_stats, usable_events

FLAGGED_COLUMNS = [
    "event_id", "event_time", "user_id", "amount", "z_score",
    "window_mean", "window_stddev", "location", "device_id",
]


def score_event_time(events: DataFrame, mode: str = "current", cfg: DetectorConfig = DEFAULT,
                     baseline_events: DataFrame | None = None, keep_unscored: bool = False) -> DataFrame:
    """Score each usable event against its key's window as of the event.

    ``current``: the window ending where the event's pane ends (contains the event).
    ``prior``: the window ending where the event's pane starts (no look-ahead).
    Baselines are computed from ``baseline_events`` (default: ``events``), which must
    include ``events``. Events whose window holds none of the key's events, and events
    without a key, time or value, get no row, or NULL scores with ``keep_unscored``.
    Adds ``z_score``, ``window_mean``, ``window_stddev``, ``window_count`` and ``flagged``.
    The join is an equi-join on (key, pane), so a hot key spreads over time.
    """
    source = usable_events(baseline_events if baseline_events is not None else events, cfg)
    windows = trailing_stats(source, mode, cfg).select(
        F.col(cfg.key),
        "_pane",
        F.col("mean_amount").alias("window_mean"),
        F.col("stddev_amount").alias("window_stddev"),
        F.col("event_count").alias("window_count"),
    )
    value = F.col(cfg.value)
    scorable = usable_event(F.col(cfg.key), F.col(cfg.time), value) & value.isNotNull()
    if not keep_unscored:
        events = events.where(scorable)
    scored = (
        events.withColumn("_pane", F.when(scorable, pane_of(F.col(cfg.time), cfg)))
        .join(windows, [cfg.key, "_pane"], "left" if keep_unscored else "inner")
        .drop("_pane")
    )
    z = guarded_zscore(value, F.col("window_mean"), F.col("window_stddev"))
    return scored.withColumn("z_score", F.when(F.col("window_count").isNotNull(), z)).withColumn(
        "flagged", is_outlier(F.col("z_score"), cfg.threshold))


def flagged_events(scored: DataFrame) -> DataFrame:
    """The flagged rows of a scoring, as anomaly records keyed by event id."""
    return scored.where("flagged").select(*FLAGGED_COLUMNS)


def score_against_baseline(events: DataFrame, baselines: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Score usable events against one baseline row per key, regardless of event time.

    Events of keys without a baseline give nothing (an inner join).
    """
    base = baselines.select(
        F.col(cfg.key),
        F.col("mean_amount").alias("window_mean"),
        F.col("stddev_amount").alias("window_stddev"),
    )
    scored = join_per_key(usable_events(events, cfg).where(F.col(cfg.value).isNotNull()), base, cfg.key)
    z = guarded_zscore(F.col(cfg.value), F.col("window_mean"), F.col("window_stddev"))
    return scored.withColumn("z_score", z).withColumn("flagged", is_outlier(F.col("z_score"), cfg.threshold))


def unscored_events(events: DataFrame, metrics_log: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Usable events whose key has no stored window at all (cold start)."""
    known = metrics_log.select(cfg.key).where(F.col(cfg.key).isNotNull()).distinct()
    return join_per_key(usable_events(events, cfg), known, cfg.key, "left_anti").select(*events.columns)
