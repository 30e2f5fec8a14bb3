"""Splitting the raw topic into a clean topic keyed by user and a dead-letter topic.

Topics are message folders here: one folder per topic partition and micro-batch. With a
broker, hand ``clean_messages`` and ``dead_letters`` to ``sources.topic.write_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.encode import event_message_value, message_key
from driftline.operators.ingest import classify_messages
from driftline.schemas import MESSAGE_TABLE
from driftline.sources import storage

#: Partitions of the clean topic.
TOPIC_PARTITIONS = 12


def clean_messages(classified: DataFrame) -> DataFrame:
    """Valid records as messages keyed by their decoded user."""
    fields = [F.col(c) for c in
              ["user_id", "event_time", "amount", "location", "device_id", "injected_anomaly"]]
    return classified.where("reason IS NULL").select(
        "msg_offset", message_key(F.col("user_id")).alias("msg_key"), event_message_value(*fields).alias("msg_value"),
        F.lit(None).cast("string").alias("reason"))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Invalid records with their bytes unchanged and the first check that they fail."""
    return classified.where("reason IS NOT NULL").select("msg_offset", "msg_key", "source_value", "reason") \
        .withColumnRenamed("source_value", "msg_value")


def topic_partition(key, partitions: int = TOPIC_PARTITIONS):
    """The topic partition of a message, from its key; messages without a key go to the first."""
    return F.when(key.isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def republishing_writer(clean_path: str, dead_letter_path: str):
    """A ``foreachBatch`` function that sends each record to one of the two topics.

    Files are written where the rows are, without a shuffle by user, so a heavy user's
    messages fill several files of one topic partition. A replayed micro-batch replaces
    its own messages.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        source = batch.withColumn("source_value", F.col("msg_value"))
        classified = classify_messages(source, keep=("msg_key", "source_value")).persist()
        try:
            for messages, path in [(clean_messages(classified), clean_path), (dead_letters(classified), dead_letter_path)]:
                placed = messages.withColumn("topic_partition", topic_partition(F.col("msg_key")))
                storage.write_partitions(placed.withColumn("batch_id", F.lit(batch_id)), path,
                                         ["batch_id", "topic_partition"])
        finally:
            classified.unpersist()

    return write


def start_republishing(raw: DataFrame, clean_path: str, dead_letter_path: str, checkpoint: str,
                       available_now: bool = True, trigger_interval: str = "10 seconds"):
    """Start republishing; a restart on the same checkpoint goes on after the last finished batch."""
    writer = raw.writeStream.foreachBatch(republishing_writer(clean_path, dead_letter_path)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=trigger_interval)).start()


def read_topic(spark, path: str, destination: str) -> DataFrame:
    """The messages of one topic, each with the name of its ``destination``."""
    return storage.read_or_empty(spark, path, MESSAGE_TABLE).select(
        "msg_offset", F.lit(destination).alias("destination"), "msg_key", "msg_value", "reason")
