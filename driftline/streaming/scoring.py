"""Continuous scoring of topic events against each user's newest stored baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.operators import revisions
from driftline.operators.scoring import score_against_baseline
from driftline.operators.tables import append_batches, split_not_null
from driftline.operators.windows import usable_events, window_stats
from driftline.schemas import ANOMALY, required_columns
from driftline.sources import storage
from driftline.streaming.metrics import decoded_stream

DEFAULT = DetectorConfig()

ANOMALY_SINK = ["event_time", "user_id", "amount", "z_score", "window_mean", "window_stddev",
                "location", "device_id", "msg_offset"]


def scoring_batch_writer(snapshot_root: str, anomaly_path: str, cfg: DetectorConfig = DEFAULT,
                         reject_path: str | None = None):
    """A ``foreachBatch`` function scoring one micro-batch of decoded events.

    Baselines come from the newest committed version of the per-user snapshot (its
    size follows the number of users, not the metric history). Before the first version
    exists, a user's newest window in the micro-batch itself is the baseline, so that a
    fresh start flags from its first trigger. Other events of users without a baseline are
    not scored. Flagged events are added under the trigger's batch id to a table
    partitioned by event date, and a replay adds nothing; rows that would break the
    anomaly table's NOT NULL columns go to ``reject_path``. Empty triggers are skipped.
    """
    required = required_columns(ANOMALY)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            if storage.current_path(spark, snapshot_root):
                baselines = storage.read_current(spark, snapshot_root)
            else:
                own = window_stats(usable_events(batch, cfg), cfg)
                baselines = revisions.newest_per_user(own.select(
                    "*", F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("inserted_at")))
            scored = score_against_baseline(batch, baselines, cfg)
            flagged = scored.where("flagged").select(
                *ANOMALY_SINK, F.current_timestamp().alias("inserted_at"), F.lit(batch_id).alias("batch_id"))
            accepted, rejected = split_not_null(flagged, required)
            append_batches(accepted, anomaly_path, "event_date", "event_time")
            if reject_path:
                storage.write_partitions(rejected, reject_path, ["batch_id"])
        finally:
            batch.unpersist()

    return write


def start_scoring(raw: DataFrame, snapshot_root: str, anomaly_path: str, checkpoint: str,
                  cfg: DetectorConfig = DEFAULT, available_now: bool = True,
                  trigger_interval: str = "10 seconds", name: str | None = None):
    """Start the stateless scoring query (append mode, no watermark)."""
    writer = (
        decoded_stream(raw).writeStream.outputMode("append")
        .foreachBatch(scoring_batch_writer(snapshot_root, anomaly_path, cfg, f"{anomaly_path}_rejects"))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
