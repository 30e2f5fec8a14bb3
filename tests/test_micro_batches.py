"""How micro-batches spread over cores, and what a compaction task sorts."""

from pyspark.sql import functions as F

from driftline.operators import tables
from driftline.sources import storage

HALF_HOUR = 30 * 60_000_000


def _messages(spark, n=120):
    """Topic records made up for the test, in two half hours."""
    time = F.timestamp_micros(F.lit(967_572 * HALF_HOUR) + (F.col("id") % 2) * F.lit(HALF_HOUR) + F.col("id") * 1_000_000)
    value = F.to_json(F.struct(F.lit("u1").alias("user_id"), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp"),
                               F.lit(5.5).alias("amount")))
    return spark.range(n).select(
        F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"), F.lit("t").alias("topic"),
        F.lit("u1").cast("binary").alias("msg_key"), value.cast("binary").alias("msg_value"),
        time.alias("broker_time"), F.lit(0).alias("timestamp_type"))


def test_a_compaction_task_sorts_128_mb_of_files(spark, workdir, monkeypatch):
    rows = spark.sql("SELECT 'u' AS user_id, timestamp '2024-01-01' AS window_start, date '2024-01-01' AS metric_date")
    storage.append_generation(rows, workdir, "metric_date")
    tasks, clustered = [], storage.clustered
    monkeypatch.setattr(storage, "dated_files", lambda *_: {"2024-01-01": [64 << 20] * 16})
    monkeypatch.setattr(storage, "clustered", lambda *args: tasks.append(args[-1]) or clustered(*args))
    assert tables.compact(workdir, "metric_date", "user_id", "window_start", spark=spark).count() == 1
    assert tasks == [8]
