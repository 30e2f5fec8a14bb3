"""Jobs decoding the topic capture and cleaning landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import dedupe, health, ingest
from driftline.session import job_folder
from driftline.sources import storage, tables
from driftline.streaming.republish import topic_partition


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction events of the topic records that pass validation."""
    return ingest.decode_messages(tables.messages(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that fail decoding or validation, each with its first failing check."""
    return ingest.rejected_messages(tables.messages(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode landed events as keyed JSON messages, write them to a message folder and
    return the folder's contents. The key decides the folder of a message, as it
    decides its partition in a topic; a heavy user's messages fill several files of it."""
    messages = ingest.encode_events(tables.events(spark, data_dir))
    target = out_dir or job_folder(spark, "published_events")
    placed = messages.withColumn("topic_partition", topic_partition(F.col("msg_key")))
    storage.write_partitions(placed, target, ["topic_partition"])
    return storage.read_or_empty(spark, target, placed.schema).select(messages.columns)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events collapsed to one row per event id, keeping the first received copy."""
    return dedupe.dedupe_events(tables.events(spark, data_dir))


def dedupe_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly log reduced to one row per flagged event."""
    return dedupe.dedupe_anomalies(tables.anomaly_log(spark, data_dir))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, invalid, resent and late records and delays of the topic, every five minutes of arrival."""
    return health.topic_health(tables.messages(spark, data_dir))
