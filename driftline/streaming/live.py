"""The detector in one query: each micro-batch's events land, then its window metrics are
stored, then its events are scored, all under one batch id.

Landed events are the state. A micro-batch reads back only those near its own events, so late
events still change their windows and are scored on all that has arrived. Metrics come before
scores by construction, and a replayed micro-batch adds nothing to any table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.operators.corrections import score_on_arrival
from driftline.operators.ingest import classify_messages, rejected_records, valid_events
from driftline.operators.scoring import score_against_baseline, score_event_time
from driftline.operators.tables import append_batches, upsert_baselines
from driftline.operators.windows import stats_of_windows, windows_of
from driftline.schemas import LANDED_TABLE
from driftline.session import partitions_by_cores
from driftline.sources import storage
from driftline.streaming.detector import DetectorPaths

DEFAULT = DetectorConfig()

FLAGGED = ["msg_offset", "event_time", "user_id", "amount", "z_score", "window_mean", "window_stddev", "location", "device_id"]


def landed_near(spark: SparkSession, landed: str, events: DataFrame, batch_id: int, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Landed events, up to those of ``batch_id``, of the users and window-long stretches of time around ``events``.

    The outer bounds are constants, which prune files; the rest is a join on user and stretch.
    """
    low, high = events.agg(F.min("event_time"), F.max("event_time")).select(
        F.unix_micros("min(event_time)"), F.unix_micros("max(event_time)")).first()
    table = storage.read_dated_or_empty(spark, landed, LANDED_TABLE).where(F.col("batch_id") <= batch_id)
    if low is None:
        return table.where(F.lit(False))
    bound = lambda micros: F.timestamp_micros(F.lit(micros))
    stretch = F.floor(F.unix_micros("event_time") / F.lit(cfg.window_micros))
    around = events.select("user_id", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("_stretch")).distinct()
    return table.where(F.col("event_time").between(bound(low - 2 * cfg.window_micros), bound(high + 2 * cfg.window_micros))).withColumn(
        "_stretch", stretch).join(around, ["user_id", "_stretch"], "left_semi").drop("_stretch")


def detector_batch_writer(paths: DetectorPaths, cfg: DetectorConfig = DEFAULT,
                          after: Callable[[DataFrame, int], None] | None = None, baseline: str = "prior"):
    """A ``foreachBatch`` function that lands, measures and scores one micro-batch of raw records.

    With the ``baseline`` "prior", events are scored against their user's previous window,
    over all that has arrived up to this micro-batch. With "newest" it is the user's newest
    stored window, this micro-batch's included, whatever the event's own time; a snapshot at
    ``paths.snapshot`` holds one row per user. ``after`` is called with the raw records and
    the batch id once the tables hold the micro-batch. Empty micro-batches are skipped.
    """
    if baseline not in ("prior", "newest"):
        raise ValueError(f"unknown baseline {baseline!r}; use 'prior' or 'newest'")

    def write(batch: DataFrame, batch_id: int) -> None:
        with partitions_by_cores(batch.sparkSession):
            if not batch.isEmpty():
                detect(batch, batch_id)

    def detect(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id)
        classified = classify_messages(batch).persist()
        events = valid_events(classified).persist()
        try:
            rejects = rejected_records(classified).withColumn("batch_id", number)
            storage.write_partitions(rejects, paths.quarantine, ["batch_id"])
            append_batches(events.withColumn("batch_id", number), paths.landed, "event_date", "event_time")
            near = landed_near(spark, paths.landed, events, batch_id, cfg).persist()
            stamp = [F.current_timestamp().alias("inserted_at"), number.alias("batch_id")]
            changed = stats_of_windows(near, windows_of(events, cfg), replace(cfg, pane_preaggregation=False)).select("*", *stamp).persist()
            append_batches(changed, paths.revisions, "metric_date", "window_start")
            if baseline == "newest":
                scored = score_against_baseline(events, upsert_baselines(changed, paths.snapshot), cfg)
            else:
                scored = score_event_time(events, "prior", cfg, baseline_events=near)
            append_batches(scored.where("flagged").select(*FLAGGED, *stamp), paths.anomalies, "event_date", "event_time")
            changed.unpersist()
            near.unpersist()
            if after:
                after(batch, batch_id)
        finally:
            events.unpersist()
            classified.unpersist()

    return write


def alerts_batch_writer(landed: str, alerts: str, cfg: DetectorConfig = DEFAULT):
    """A ``foreachBatch`` function that publishes the flagged events of a micro-batch as messages.

    An event is scored against the events of its user's previous window that arrived before
    it, by ``msg_offset``, wherever a micro-batch ends. Flagged events equal in user, time and
    amount are one alert, that of the first. ``alerts`` is the topic: a date table of keyed
    messages, which a broker's topic can replace through ``sources.topic.write_kafka``.
    """
    same = ["user_id", "event_time", "amount"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id)
        events = valid_events(classify_messages(batch)).persist()
        try:
            append_batches(events.withColumn("batch_id", number), landed, "event_date", "event_time")
            near = landed_near(spark, landed, events, batch_id, cfg)
            scored = score_on_arrival(near.drop("batch_id", "event_date"), cfg).where("flagged")
            new = scored.join(events.select("msg_offset"), "msg_offset", "left_semi")
            first = new.groupBy(*same).agg(F.min_by(F.struct(*FLAGGED), "msg_offset").alias("alert")).select("alert.*")
            if storage.read_manifest(spark, alerts):
                sent = storage.read_dated(spark, alerts).where(F.col("batch_id") < batch_id)
                first = first.join(read_alerts(sent).select(*same), same, "left_anti").select(*FLAGGED)
            micros = F.struct(*[F.unix_micros("event_time").alias(c) if c == "event_time" else F.col(c) for c in FLAGGED])
            messages = first.select("event_time", F.col("user_id").cast("binary").alias("msg_key"),
                                    F.to_json(micros).cast("binary").alias("msg_value"), number.alias("batch_id"))
            append_batches(messages, alerts, "event_date", "event_time")
        finally:
            events.unpersist()

    return write


def read_alerts(messages: DataFrame) -> DataFrame:
    """The alerts in messages of the alerts topic, one per message."""
    schema = "msg_offset long, event_time long, user_id string, amount double, z_score double, window_mean double, " \
             "window_stddev double, location string, device_id string"
    found = messages.select(F.from_json(F.col("msg_value").cast("string"), schema).alias("alert")).select("alert.*")
    return found.withColumn("event_time", F.timestamp_micros("event_time"))


def start(raw: DataFrame, writer, checkpoint: str, available_now: bool = True, trigger_interval: str = "10 seconds"):
    """Start a query over raw records with one of the writers; restarting resumes where it stopped."""
    query = raw.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query.trigger(processingTime=trigger_interval)).start()
