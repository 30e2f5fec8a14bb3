"""Correcting live flags once late events have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.functions.scoring import guarded_zscore, is_outlier
from driftline.operators.scoring import score_event_time
from driftline.operators.windows import exact_flat_stddev, over_trailing_panes, pane_of

DEFAULT = DetectorConfig()


def _overtaken_panes(events: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """The (user, pane) pairs with an event that arrived before some event of its window."""
    panes = events.groupBy("user_id", "_pane").agg(
        F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last"))
    newest = over_trailing_panes(panes, {"_newest": F.max("_last")}, "prior", cfg)
    return newest.where("_newest > _first").select("user_id", "_pane")


def live_baselines(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """What the window of an event held when the event arrived, by ``msg_offset``.

    Only events of panes that a late event affects are listed; for all others the window
    was complete. Each such pane gathers the events of its own window, puts them in order
    of arrival and keeps running statistics, so no pairs of events are formed.
    """
    placed = events.select("user_id", "msg_offset", "amount", pane_of(F.col("event_time"), cfg).alias("_pane"))
    panes = _overtaken_panes(placed, cfg)
    looked_at = panes.select(
        "user_id", F.col("_pane").alias("_target"),
        F.explode(F.sequence(F.col("_pane") - cfg.panes_per_window, F.col("_pane") - 1)).alias("_pane"))
    past = placed.join(looked_at, ["user_id", "_pane"]).select(
        "user_id", "_target", "msg_offset", F.col("amount").alias("_past"))
    own = placed.join(panes, ["user_id", "_pane"]).select(
        "user_id", F.col("_pane").alias("_target"), "msg_offset", F.lit(None).cast("double").alias("_past"))
    arrived = Window.partitionBy("user_id", "_target").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spread = exact_flat_stddev(
        F.stddev_samp("_past").over(arrived), F.min("_past").over(arrived), F.max("_past").over(arrived))
    return own.unionByName(past).select(
        "msg_offset", "_past", F.count("_past").over(arrived).alias("live_count"),
        F.avg("_past").over(arrived).alias("live_mean"), spread.alias("live_stddev"),
    ).where("_past IS NULL").drop("_past")


def score_on_arrival(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Score every event against the events of its user's window before its pane that arrived
    before it (smaller ``msg_offset``). Events without any give no row.

    Adds ``z_score``, ``window_mean``, ``window_stddev`` and ``flagged``.
    """
    settled = score_event_time(events, "prior", cfg)
    both = settled.join(live_baselines(events, cfg), "msg_offset", "left")
    overtaken = F.col("live_count").isNotNull()
    seen = both.where(~overtaken | (F.col("live_count") > 0)).select(
        *events.columns,
        F.when(overtaken, F.col("live_mean")).otherwise(F.col("window_mean")).alias("window_mean"),
        F.when(overtaken, F.col("live_stddev")).otherwise(F.col("window_stddev")).alias("window_stddev"))
    z = guarded_zscore(F.col(cfg.value), F.col("window_mean"), F.col("window_stddev"))
    return seen.withColumn("z_score", z).withColumn("flagged", is_outlier(F.col("z_score"), cfg.threshold))


def flag_corrections(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Events flagged live, with all late events in, or both: ``withdrawn``, ``added``, ``kept``.

    Each event is scored against its user's window before its pane, once with the events
    that had arrived before it (``live_z``) and once with all (``settled_z``).
    """
    settled = score_event_time(events, "prior", cfg).withColumnRenamed("z_score", "settled_z")
    live_z = (
        F.when(F.col("live_count").isNull(), F.col("settled_z"))
        .when(F.col("live_count") > 0, guarded_zscore(F.col("amount"), F.col("live_mean"), F.col("live_stddev")))
    )
    both = settled.join(live_baselines(events, cfg), "msg_offset", "left").withColumn("live_z", live_z)
    live, final = is_outlier(F.col("live_z"), cfg.threshold), is_outlier(F.col("settled_z"), cfg.threshold)
    change = F.when(live & final, "kept").when(final, "added").when(live, "withdrawn")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "msg_offset", "event_time", "user_id", "amount", "live_z", "settled_z", "change")
