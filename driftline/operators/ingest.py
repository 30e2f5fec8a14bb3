"""Decoding topic records into events and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.decode import decoded_columns, parse_payloads, value_text
from driftline.functions.encode import event_message_value, message_key
from driftline.schemas import DECODED_COLUMNS


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every record once: typed event fields, ``reason`` (NULL if valid) and ``raw_value``.

    Keeps ``msg_offset``, ``msg_partition`` and the columns named in ``keep``; the JSON is parsed a single time with
    the declared payload schema and all checks are JVM-side column expressions.
    The checked fields are produced by a generator (``inline`` of a one-element
    array): a later filter on ``reason`` cannot be pushed below it, so Catalyst does
    not inline the JSON parse into each branch of the checks.
    """
    parsed = messages.select(
        "msg_offset", "msg_partition", "msg_value", *[F.col(c).alias(f"_kept_{c}") for c in keep],
        parse_payloads(value_text(F.col("msg_value"))).alias("_payloads"),
    )
    cols = decoded_columns(F.col("msg_value"), F.col("_payloads"))
    checked = F.struct(*[c.alias(n) for n, c in cols.items()])
    kept = [F.col(f"_kept_{c}").alias(c) for c in keep]
    return parsed.select("msg_offset", "msg_partition", *kept, F.inline(F.array(checked)))


def valid_events(classified: DataFrame) -> DataFrame:
    """Decoded events of the valid records, one per record (redeliveries kept)."""
    return classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Invalid records with their first failing check."""
    return classified.where(F.col("reason").isNotNull()).select("msg_offset", "msg_partition", "raw_value", "reason")


def decode_messages(messages: DataFrame) -> DataFrame:
    return valid_events(classify_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    return rejected_records(classify_messages(messages))


def encode_events(events: DataFrame) -> DataFrame:
    """Keyed JSON messages for publishable events (user, time and no NaN amount).

    ``msg_key`` is the user id, so one user's events share a key and a partition.
    """
    publishable = events.where(
        F.col("user_id").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("amount").isNull() | ~F.isnan("amount"))
    )
    return publishable.select(
        "event_id",
        message_key(F.col("user_id")).alias("msg_key"),
        event_message_value(
            F.col("user_id"), F.col("event_time"), F.col("amount"), F.col("location"),
            F.col("device_id"), F.col("injected_anomaly"),
        ).alias("msg_value"),
    )
