"""Decoding, rejection reasons and the publish/decode round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftline.operators import ingest
from driftline.schemas import TOPIC_MESSAGE
from driftline.sources import tables

# Made-up topic payloads for the test, covering each validation rule.
CASES = [
    ('{"user_id": "user_0042", "timestamp": "2024-01-01T00:00:01.123456+00:00", "amount": 23.5, '
     '"location": "LON", "device_id": "dev_0a1b2c3d", "injected_anomaly": false}', None),
    ('{"user_id": 7, "timestamp": "2024-01-01T02:00:01+02:00", "amount": 5, "client_version": "1.2"}', None),
    ('{"user_id": " USER_0001 ", "timestamp": "2024-01-01T00:00:01Z", "amount": -3.25}', None),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01.5-05:00", "amount": 1e2, "location": null}', None),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01+00:00", "amount": 30.4', "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ("[1, 2]", "not_json"),
    ('"text"', "not_json"),
    ('{"timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', "no_user"),
    ('{"user_id": null, "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', "no_user"),
    ('{"user_id": 7.5, "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', "no_user"),
    ('{"user_id": true, "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', "no_user"),
    ('{"user_id": "u", "timestamp": "not-a-time", "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-02-30T00:00:01Z", "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-01-01 00:00:01Z", "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01.1234567Z", "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01+0200", "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": null, "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": 1704067201, "amount": 1.0}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": "12.50"}', "bad_amount"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": NaN}', "bad_amount"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": Infinity}', "bad_amount"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": null}', "bad_amount"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z"}', "bad_amount"),
    ('{"user_id": "u", "timestamp": "bad", "amount": "bad"}', "bad_timestamp"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0} trailing', "not_json"),
    ('{"user_id": 7.0, "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', "no_user"),
    ('{"user_id": 12345678901234567890, "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}', None),
    ('  {"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}\n', None),
    # More than one JSON object, or text that only looks like one.
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}' * 2, "not_json"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0} junk }', "not_json"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}, {}', "not_json"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0}] {}', "not_json"),
    ("{'user_id': 'u', 'timestamp': '2024-01-01T00:00:01Z', 'amount': 1.0}", "not_json"),
    ('{"user_id": "u", "timestamp": "2024-01-01T00:00:01Z", "amount": 1.0, "note": ["}]", {"a": [{}]}]}', None),
]


@pytest.fixture()
def messages(spark):
    rows = [
        (i, i % 12, "transactions", b"k", v.encode() if v is not None else None,
         dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0)
        for i, (v, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_reasons(messages):
    got = {r.msg_offset: r.reason for r in ingest.rejected_messages(messages).collect()}
    want = {i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == want


def test_every_record_is_decoded_or_rejected_once(messages):
    decoded = {r.msg_offset for r in ingest.decode_messages(messages).collect()}
    rejected = {r.msg_offset for r in ingest.rejected_messages(messages).collect()}
    assert decoded.isdisjoint(rejected) and decoded | rejected == set(range(len(CASES)))


def test_decoded_values(messages):
    rows = {r.msg_offset: r for r in ingest.decode_messages(messages).select(
        "msg_offset", "user_id", F.unix_micros("event_time").alias("t"), "amount", "location",
        "injected_anomaly").collect()}
    assert rows[0].user_id == "user_0042" and rows[0].t == 1704067201123456 and rows[0].location == "LON"
    assert rows[0].injected_anomaly is False
    assert rows[1].user_id == "7" and rows[1].t == 1704067201000000 and rows[1].amount == 5.0
    assert rows[1].injected_anomaly is None
    assert rows[2].user_id == " USER_0001 " and rows[2].amount == -3.25
    assert rows[3].t == 1704085201500000 and rows[3].amount == 100.0 and rows[3].location is None


def test_publish_then_decode_round_trip(spark, sf001):
    events = tables.events(spark, sf001)
    published = ingest.encode_events(events)
    as_topic = published.select(
        F.col("event_id").alias("msg_offset"), F.lit(0).alias("msg_partition"), F.lit("t").alias("topic"),
        "msg_key", "msg_value", F.current_timestamp().alias("broker_time"), F.lit(0).alias("timestamp_type"),
    )
    decoded = ingest.decode_messages(as_topic).select(
        F.col("msg_offset").alias("event_id"), "user_id", "event_time", "amount", "location", "device_id",
        "injected_anomaly")
    expected = events.where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("amount").isNotNull()
        & ~F.isnan("amount")
    ).select("event_id", "user_id", "event_time", "amount", "location", "device_id", "injected_anomaly")
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0
    keys = published.select(F.col("msg_key").cast("string").alias("k"),
                            F.get_json_object(F.col("msg_value").cast("string"), "$.user_id").alias("u"))
    assert keys.where(F.col("k") != F.col("u")).count() == 0
    nulls = published.where(F.col("msg_value").cast("string").contains('"location":null')).count()
    assert nulls == events.where("location IS NULL AND user_id IS NOT NULL AND event_time IS NOT NULL "
                                 "AND (amount IS NULL OR NOT isnan(amount))").count()
    text = published.select(F.get_json_object(F.col("msg_value").cast("string"), "$.timestamp").alias("t"))
    assert text.where(~F.col("t").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$")).count() == 0


def test_published_messages_keep_each_user_in_one_partition(spark, sf001, workdir):
    import glob
    import os

    import pyarrow.parquet as pq

    from driftline.plans import ingest as ingest_jobs

    out = f"{workdir}/published"
    published = ingest_jobs.publish_events(spark, sf001, out)
    assert published.count() == ingest.encode_events(tables.events(spark, sf001)).count()
    folders_per_key = {}
    for path in glob.glob(f"{out}/topic_partition=*/*.parquet"):
        for key in set(pq.read_table(path, columns=["msg_key"]).column("msg_key").to_pylist()):
            folders_per_key.setdefault(key, set()).add(os.path.dirname(path))
    assert folders_per_key and all(len(folders) == 1 for folders in folders_per_key.values())
