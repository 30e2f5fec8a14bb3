"""Collapsing redelivered and replayed rows with order-defined aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.schemas import LANDED_COLUMNS


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: the first received copy, plus ``copies``.

    Ties on ``received_at`` go to the smallest (user_id, event_time, amount,
    location, device_id, injected_anomaly), NULLs first and NaN above all numbers.
    Nothing else is filtered or changed.
    """
    first = F.min(
        F.struct(
            F.unix_micros("received_at").alias("k"),
            "user_id", "event_time", "amount", "location", "device_id", "injected_anomaly", "received_at",
        )
    )
    return (
        events.groupBy("event_id")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("event_id", *[F.col(f"r.{c}").alias(c) for c in LANDED_COLUMNS[1:]], "copies")
    )


def dedupe_anomalies(anomalies: DataFrame) -> DataFrame:
    """One row per flagged event (user_id, event_time, amount), plus ``flags``.

    Keeps the earliest inserted row; ties by smallest batch id, then largest
    absolute Z-score, then smallest window mean.
    """
    first = F.min(
        F.struct(
            F.unix_micros("inserted_at").alias("k_ins"),
            F.col("batch_id").alias("k_batch"),
            (-F.abs("z_score")).alias("k_z"),
            F.col("window_mean").alias("k_mean"),
            "z_score", "window_mean", "window_stddev", "location", "device_id", "batch_id", "inserted_at",
        )
    )
    return (
        anomalies.groupBy("user_id", "event_time", "amount")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("flags"))
        .select(
            "event_time", "user_id", "amount",
            F.col("r.z_score").alias("z_score"),
            F.col("r.window_mean").alias("window_mean"),
            F.col("r.window_stddev").alias("window_stddev"),
            F.col("r.location").alias("location"),
            F.col("r.device_id").alias("device_id"),
            F.col("r.batch_id").alias("batch_id"),
            F.col("r.inserted_at").alias("first_inserted_at"),
            "flags",
        )
    )
