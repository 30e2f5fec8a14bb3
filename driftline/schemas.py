"""Declared schemas of the relations the detector reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

#: The six-field JSON payload of a topic message. ``user_id``, ``timestamp``,
#: ``amount`` and ``injected_anomaly`` are parsed as VARIANT so that the JSON type
#: of each value (string, integer, other number, boolean) survives parsing and can
#: be validated.
EVENT_PAYLOAD = StructType(
    [
        StructField("user_id", VariantType()),
        StructField("timestamp", VariantType()),
        StructField("amount", VariantType()),
        StructField("location", StringType()),
        StructField("device_id", StringType()),
        StructField("injected_anomaly", VariantType()),
    ]
)

#: A raw topic record as captured from the broker.
TOPIC_MESSAGE = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("broker_time", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

#: A decoded, validated event.
DECODED_EVENT = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("user_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("location", StringType()),
        StructField("device_id", StringType()),
        StructField("injected_anomaly", BooleanType()),
    ]
)

#: A landed transaction event.
LANDED_EVENT = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("location", StringType()),
        StructField("device_id", StringType()),
        StructField("injected_anomaly", BooleanType()),
        StructField("received_at", TimestampType()),
    ]
)

#: Per-key window statistics. Every column but the two nullable statistics is required.
WINDOW_METRICS = StructType(
    [
        StructField("window_start", TimestampType(), False),
        StructField("window_end", TimestampType(), False),
        StructField("user_id", StringType(), False),
        StructField("event_count", LongType(), False),
        StructField("mean_amount", DoubleType(), False),
        StructField("stddev_amount", DoubleType(), True),
        StructField("max_amount", DoubleType(), True),
    ]
)

#: A flagged event with the baseline that flagged it.
ANOMALY = StructType(
    [
        StructField("event_time", TimestampType(), False),
        StructField("user_id", StringType(), False),
        StructField("amount", DoubleType(), False),
        StructField("z_score", DoubleType(), False),
        StructField("window_mean", DoubleType(), False),
        StructField("window_stddev", DoubleType(), False),
        StructField("location", StringType(), True),
        StructField("device_id", StringType(), True),
    ]
)

#: Stored tables written by the streaming jobs (partition columns last).
LANDED_TABLE = StructType(DECODED_EVENT.fields + [
    StructField("event_date", DateType()), StructField("batch_id", IntegerType())])
LATE_TABLE = StructType(DECODED_EVENT.fields + [
    StructField("batch_id", IntegerType()), StructField("watermark", TimestampType()), StructField("event_date", DateType())])
QUARANTINE_TABLE = StructType([
    StructField("msg_offset", LongType()), StructField("msg_partition", IntegerType()),
    StructField("raw_value", StringType()), StructField("reason", StringType()),
    StructField("batch_id", IntegerType())])
REVISION_TABLE = StructType([StructField(f.name, f.dataType) for f in WINDOW_METRICS.fields] + [
    StructField("inserted_at", TimestampType()), StructField("metric_date", DateType()),
    StructField("batch_id", IntegerType())])
STREAM_ANOMALY_TABLE = StructType([StructField(f.name, f.dataType) for f in ANOMALY.fields] + [
    StructField("msg_offset", LongType()), StructField("inserted_at", TimestampType()),
    StructField("event_date", DateType()), StructField("batch_id", IntegerType())])

#: Messages of a republished topic.
MESSAGE_TABLE = StructType([
    StructField("msg_offset", LongType()), StructField("msg_key", BinaryType()), StructField("msg_value", BinaryType()),
    StructField("reason", StringType()), StructField("batch_id", IntegerType()),
    StructField("topic_partition", IntegerType())])

METRIC_COLUMNS = [f.name for f in WINDOW_METRICS.fields]
ANOMALY_COLUMNS = [f.name for f in ANOMALY.fields]
LANDED_COLUMNS = [f.name for f in LANDED_EVENT.fields]
DECODED_COLUMNS = [f.name for f in DECODED_EVENT.fields]


def required_columns(schema: StructType) -> list[str]:
    """Names of the NOT NULL columns of a table schema."""
    return [f.name for f in schema.fields if not f.nullable]
