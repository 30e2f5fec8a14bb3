"""Jobs behind the monitoring API and dashboard.

``as_of`` is the reporting instant; when omitted it is the newest time stored in
the table read (see ``plans.clock``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import incidents, reports, revisions
from driftline.plans.clock import newest_of, resolve_as_of
from driftline.sources import tables

#: The heaviest account, used by the dashboard's user filter by default.
DEFAULT_USER = "user_0000"


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.resolve_revisions(tables.metric_log(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15,
                   user_id: str | None = None, limit: int = 500) -> DataFrame:
    """Newest current window statistics within the look-back, newest first, capped."""
    log = tables.metric_log(spark, data_dir)
    when = resolve_as_of(as_of, log, "window_end")
    return reports.recent_metrics(revisions.resolve_revisions(log), when, minutes, user_id, limit)


def recent_metrics_for_user(spark: SparkSession, data_dir: str, user_id: str = DEFAULT_USER, as_of=None,
                            minutes: int = 15, limit: int = 500) -> DataFrame:
    """One user's current window statistics within the look-back, newest first."""
    if not user_id:
        raise ValueError("user_id is required")
    return recent_metrics(spark, data_dir, as_of, minutes, user_id, limit)


def live_anomalies(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15, limit: int = 200) -> DataFrame:
    """The most recent stored anomalies within the look-back, newest first, capped."""
    log = tables.anomaly_log(spark, data_dir)
    return reports.live_anomalies(log, resolve_as_of(as_of, log, "event_time"), minutes, limit)


def anomaly_feed(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15) -> DataFrame:
    """The dashboard's live feed: every flagged event of the look-back, newest first."""
    log = tables.anomaly_log(spark, data_dir)
    return reports.anomaly_feed(log, resolve_as_of(as_of, log, "event_time"), minutes)


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored anomalies grouped into incidents, so that a burst is reviewed as one case."""
    return incidents.anomaly_incidents(tables.anomaly_log(spark, data_dir))


def anomaly_stats(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 60) -> DataFrame:
    """Headline figures of the stored anomalies in the look-back (one row)."""
    log = tables.anomaly_log(spark, data_dir)
    return reports.anomaly_stats(log, resolve_as_of(as_of, log, "event_time"), minutes)


def window_rollup(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15) -> DataFrame:
    """Current window statistics of all users rolled up per window start."""
    log = tables.metric_log(spark, data_dir)
    when = resolve_as_of(as_of, log, "window_end")
    return reports.window_rollup(revisions.resolve_revisions(log), when, minutes)


def _dashboard_clock(spark: SparkSession, data_dir: str, as_of):
    if as_of is not None:
        return as_of
    found = newest_of((tables.metric_log(spark, data_dir), "window_end"),
                      (tables.anomaly_log(spark, data_dir), "event_time"))
    return found or dt.datetime.now(dt.timezone.utc)


def overlay_series(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15) -> DataFrame:
    """The per-window mean line and the anomaly points of the look-back on one time axis."""
    when = _dashboard_clock(spark, data_dir, as_of)
    rollup = reports.window_rollup(_resolved(spark, data_dir), when, minutes)
    return reports.overlay_series(rollup, tables.anomaly_log(spark, data_dir), when, minutes)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 15,
                      user_id: str | None = None) -> DataFrame:
    """One dashboard refresh as a single long table of (panel, time, user_id, name, value).

    Panels: ``stats`` (headline figures), ``rollup`` (per-window mean, weighted mean
    and volume), ``feed`` (flagged events) and ``overlay`` (mean line and anomaly
    points). All panels share one look-back and user filter; the user filter
    applies to metrics and anomalies alike.
    """
    when = _dashboard_clock(spark, data_dir, as_of)
    anomalies = reports.for_user(tables.anomaly_log(spark, data_dir), user_id)
    resolved = _resolved(spark, data_dir)
    rollup = reports.window_rollup(resolved, when, minutes, user_id)
    stats = reports.anomaly_stats(anomalies, when, minutes)
    feed = reports.anomaly_feed(anomalies, when, minutes)
    overlay = reports.overlay_series(rollup, anomalies, when, minutes)

    def panel(df: DataFrame, name: str, time, user, pairs: dict) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(k).alias("name"), v.cast("double").alias("value")) for k, v in pairs.items()])
        return df.select(
            F.lit(name).alias("panel"), time.alias("time"), user.cast("string").alias("user_id"),
            F.inline(entries),
        )

    null_time = F.lit(None).cast("timestamp")
    null_user = F.lit(None).cast("string")
    parts = [
        panel(stats, "stats", null_time, null_user, {
            c: F.col(c) for c in ["total_anomalies", "distinct_users", "avg_z_score", "max_z_score",
                                  "avg_abs_z_score", "max_abs_z_score"]
        }),
        panel(rollup, "rollup", F.col("window_start"), null_user, {
            "mean_amount": F.col("mean_amount"), "weighted_mean_amount": F.col("weighted_mean_amount"),
            "event_count": F.col("event_count"),
        }),
        panel(feed, "feed", F.col("event_time"), F.col("user_id"), {
            "amount": F.col("amount"), "z_score": F.col("z_score"), "window_mean": F.col("window_mean"),
        }),
    ]
    overlay_part = overlay.select(
        F.lit("overlay").alias("panel"), F.col("time"), null_user.alias("user_id"),
        F.col("series").alias("name"), F.col("value"),
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(overlay_part)
