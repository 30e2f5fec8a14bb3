"""Jobs flagging landed or captured events by their Z-score against a per-user baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.config import WEEKLY, DetectorConfig
from driftline.operators import corrections, ingest, profiles, revisions, scoring
from driftline.session import checkpoint_root
from driftline.sources import tables

DEFAULT = DetectorConfig()


def score_events_current(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Landed events beyond the threshold against the 5-minute window ending with their pane."""
    return scoring.flagged_events(scoring.score_event_time(tables.events(spark, data_dir), "current", cfg))


def score_events_prior(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Landed events beyond the threshold against the previous five minutes only."""
    return scoring.flagged_events(scoring.score_event_time(tables.events(spark, data_dir), "prior", cfg))


def weekly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events beyond the threshold against the trailing week ending with their UTC day."""
    return score_events_current(spark, data_dir, WEEKLY)


def event_zscores(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every scorable landed event with its score against its current window, flagged or not."""
    scored = scoring.score_event_time(tables.events(spark, data_dir), "current", cfg)
    return scored.select(
        "event_id", "event_time", "user_id", "amount", "z_score",
        "window_mean", "window_stddev", "window_count", "flagged",
    )


def score_events_latest(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Landed events beyond the threshold against each user's newest stored baseline,
    regardless of event time (the original scorer's behaviour)."""
    baselines = revisions.latest_baseline(tables.metric_log(spark, data_dir))
    scored = scoring.score_against_baseline(tables.events(spark, data_dir), baselines, cfg)
    return scoring.flagged_events(scored)


def unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events the newest-baseline scorer drops because their user has no stored window."""
    return scoring.unscored_events(tables.events(spark, data_dir), tables.metric_log(spark, data_dir))


def batch_score_messages(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Score a captured stretch of the topic in batch, prior-window mode: the batch
    result a continuous scorer must reproduce."""
    decoded = ingest.decode_messages(tables.messages(spark, data_dir)).withColumnRenamed("msg_offset", "event_id")
    scored = scoring.score_event_time(decoded, "prior", cfg)
    return scoring.flagged_events(scored).select(
        F.col("event_id").alias("msg_offset"), *scoring.FLAGGED_COLUMNS[1:]
    )


def flag_corrections(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Which live flags of the captured topic stay, come or go once late events are in."""
    # Decoding costs more than all that follows and is needed several times.
    checkpoint_root(spark)
    events = ingest.decode_messages(tables.messages(spark, data_dir)).select("msg_offset", "event_time", "user_id", "amount")
    return corrections.flag_corrections(events.checkpoint(), cfg)


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events far outside their user's long-term spending profile."""
    known = profiles.spending_profiles(tables.events(spark, data_dir))
    return profiles.profile_outliers(ingest.decode_messages(tables.messages(spark, data_dir)), known)
