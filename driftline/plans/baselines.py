"""Jobs computing and resolving per-user window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.config import WEEKLY, DetectorConfig
from driftline.operators import revisions, windows
from driftline.sources import tables

DEFAULT = DetectorConfig()


def window_metrics(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each user's 5-minute sliding-window amount statistics, every 10 seconds, over landed events."""
    events = tables.events(spark, data_dir)
    return windows.window_stats(windows.usable_events(events, cfg), cfg)


def week_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's trailing-week amount statistics, one window per UTC day."""
    return window_metrics(spark, data_dir, WEEKLY)


def resolve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric change log collapsed to the current value of each user's window."""
    return revisions.resolve_revisions(tables.metric_log(spark, data_dir)).drop("inserted_at")


def latest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One baseline per user: the current value of the user's newest stored window."""
    return revisions.latest_baseline(tables.metric_log(spark, data_dir))


def latest_baseline_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of each user's newest window, revisions and replays included,
    as the original single-table lookup returned them."""
    return revisions.latest_baseline_raw(tables.metric_log(spark, data_dir))
