"""Grouping flagged events into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.operators.dedupe import dedupe_anomalies

DEFAULT = DetectorConfig()
HOUR_MICROS = 3_600_000_000


def _number_runs(flagged: DataFrame, gap_micros: int) -> DataFrame:
    """Number each user's runs of events that follow one another within the gap.

    Runs are first numbered inside each (user, hour). One row per hour then tells where
    an hour's first event starts a new run and how many runs came before it, so no task
    ever sorts all events of a heavy user.
    """
    timed = flagged.withColumn("_at", F.unix_micros("event_time"))
    timed = timed.withColumn("_hour", F.floor(F.col("_at") / F.lit(HOUR_MICROS)))
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("_at")
    late = F.coalesce(F.col("_at") - F.lag("_at").over(in_hour) > F.lit(gap_micros), F.lit(False))
    local = timed.withColumn("_breaks", late.cast("int")).withColumn("_run", F.sum("_breaks").over(in_hour))

    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    hours = local.groupBy("user_id", "_hour").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.max("_run").alias("runs"))
    apart = F.coalesce(F.col("first") - F.lag("last").over(by_hour) > F.lit(gap_micros), F.lit(False)).cast("int")
    before = hours.withColumn("_step", apart + F.lag("runs", 1, 0).over(by_hour)).select(
        "user_id", "_hour", F.sum("_step").over(by_hour).alias("_earlier"))
    return local.join(before, ["user_id", "_hour"]).withColumn("incident", F.col("_earlier") + F.col("_run"))


def anomaly_incidents(anomalies: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """One row per incident: a longest run of a user's flagged events, each at most one
    detector window after the one before.

    ``peak_z`` is the score farthest from zero, the positive one on a tie. Replayed and
    repeated flags count once.
    """
    runs = _number_runs(dedupe_anomalies(anomalies), cfg.window_micros)
    return runs.groupBy("user_id", "incident").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("anomalies"),
        F.sum("amount").alias("total_amount"),
        F.max(F.struct(F.abs("z_score"), "z_score"))["z_score"].alias("peak_z"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("device_id").alias("devices"),
    ).drop("incident")
