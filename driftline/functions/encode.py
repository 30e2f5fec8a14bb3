"""Encoding events as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.time import utc_iso_text


def event_message_value(user_id: Column, event_time: Column, amount: Column, location: Column,
                        device_id: Column, injected: Column) -> Column:
    """UTF-8 JSON bytes of one event; NULL fields are written as JSON null."""
    payload = F.struct(
        user_id.alias("user_id"),
        F.when(event_time.isNotNull(), utc_iso_text(event_time)).alias("timestamp"),
        amount.alias("amount"),
        location.alias("location"),
        device_id.alias("device_id"),
        injected.alias("injected_anomaly"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


def message_key(user_id: Column) -> Column:
    """The message key: the user id as UTF-8 bytes, so one user's events share a partition."""
    return user_id.cast("binary")
