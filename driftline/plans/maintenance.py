"""Jobs maintaining the stored metric and anomaly tables.

Tables are written under ``table_root`` (default: a new folder under the session's
checkpoint folder) and returned as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.config import RETENTION, as_date
from driftline.functions.time import MICROS_PER_DAY, utc_date, utc_day_start
from driftline.operators import revisions, scoring, tables
from driftline.operators.windows import DEFAULT, usable_events, window_stats
from driftline.plans.clock import newest_instant, resolve_as_of
from driftline.session import job_folder
from driftline.sources import storage
from driftline.sources import tables as stored
from driftline.streaming.source import run_to_completion, stored_stream


def partition_metric_log(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the metric log partitioned by UTC window date, each file sorted by user
    then newest window, for pruned reads."""
    root = table_root or job_folder(spark, "metric_table")
    return tables.partitioned_copy(stored.metric_log(spark, data_dir), root, "window_start", "metric_date")


def partition_anomaly_log(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the anomaly log partitioned by UTC event date, each file sorted by user
    then newest event."""
    root = table_root or job_folder(spark, "anomaly_table")
    return tables.partitioned_copy(stored.anomaly_log(spark, data_dir), root, "event_time", "event_date")


def compact_metric_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Compact the date-partitioned metrics table into few files per partition.

    With no ``table_root`` the metric log is first stored as a partitioned table
    (one file per writing task and date, as many small triggers leave it).
    """
    if table_root is None:
        table_root = job_folder(spark, "metric_table")
        partition_metric_log(spark, data_dir, table_root)
    return tables.compact(table_root, "metric_date", "user_id", "window_start", spark=spark)


def expire_metrics(spark: SparkSession, data_dir: str, as_of=None, keep: dt.timedelta = RETENTION,
                   table_root: str | None = None) -> DataFrame:
    """Apply retention to the metrics table: keep windows starting at or after ``as_of - keep``.

    ``as_of`` defaults to the newest window end of the log.
    """
    log = stored.metric_log(spark, data_dir)
    when = resolve_as_of(as_of, log, "window_end")
    if table_root is None:
        table_root = job_folder(spark, "metric_table")
        partition_metric_log(spark, data_dir, table_root)
    out = tables.expire(table_root, "metric_date", "window_start", when, keep, spark=spark)
    return out.drop("metric_date")


def expire_anomalies(spark: SparkSession, data_dir: str, as_of=None, keep: dt.timedelta = RETENTION,
                     table_root: str | None = None) -> DataFrame:
    """Apply retention to the anomalies table: keep events at or after ``as_of - keep``.

    ``as_of`` defaults to the newest event time of the log.
    """
    log = stored.anomaly_log(spark, data_dir)
    when = resolve_as_of(as_of, log, "event_time")
    if table_root is None:
        table_root = job_folder(spark, "anomaly_table")
        partition_anomaly_log(spark, data_dir, table_root)
    out = tables.expire(table_root, "event_date", "event_time", when, keep, spark=spark)
    return out.drop("event_date")


#: The two tables that streams write: name, date column, time column, value column.
STREAM_TABLES = (("window_metrics", "metric_date", "window_start", "mean_amount"),
                 ("anomalies", "event_date", "event_time", "amount"))


def _stream_log(spark: SparkSession, data_dir: str, log: str, prepare, table: str, date_column: str, time_column: str,
                checkpoint: str) -> None:
    """Stream a stored log into a date table; restarting adds only what is new in the log."""
    schema = stored.read_table(spark, data_dir, log).schema
    rows = stored_stream(spark, data_dir, f"{log}.parquet", schema)
    write = lambda batch, _: tables.append_batches(prepare(batch), table, date_column, time_column)
    run_to_completion(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())


def maintain_stream_tables(spark: SparkSession, data_dir: str, as_of="2025-03-11T00:00:00Z", keep: dt.timedelta = RETENTION,
                           root: str | None = None) -> DataFrame:
    """Maintain the two tables that streams write: expire old rows and merge small files.

    The metric and anomaly logs are streamed into one table each, by ``batch_id``. Rows
    before ``as_of - keep`` then go, and dates of many files are merged. Readers see whole
    tables all the time, and streams can go on writing to ``root``: a batch that the
    tables hold adds nothing when it is delivered again. Returns what is left of both.
    """
    root = root or job_folder(spark, "stream_tables")
    inputs = (("metric_log", tables.first_delivery_metrics), ("anomaly_log", tables.distinct_anomalies))
    left = []
    for (name, date_column, time_column, value), (log, prepare) in zip(STREAM_TABLES, inputs):
        table = f"{root}/{name}"
        _stream_log(spark, data_dir, log, prepare, table, date_column, time_column, f"{root}/_checkpoints/{name}")
        tables.expire(table, date_column, time_column, as_of, keep, spark=spark)
        rows = tables.compact(table, date_column, "user_id", time_column, spark=spark)
        left.append(rows.select(F.lit(name).alias("table_name"), F.col(time_column).alias("time"), "user_id",
                                F.col("batch_id").cast("long").alias("batch_id"), F.col(value).alias("value")))
    return left[0].unionByName(left[1])


def _date_range(spark: SparkSession, data_dir: str, from_date, to_date) -> tuple[dt.date, dt.date]:
    if from_date is None or to_date is None:
        newest = newest_instant(stored.events(spark, data_dir), "event_time")
        day = (newest or dt.datetime.now(dt.timezone.utc)).date()
        return as_date(from_date) if from_date else day, as_date(to_date) if to_date else day
    return as_date(from_date), as_date(to_date)


def _dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _in_dates(column: str, start: dt.date, end: dt.date):
    return (F.col(column) >= F.lit(start)) & (F.col(column) <= F.lit(end))


def backfill_window_metrics(spark: SparkSession, data_dir: str, from_date=None, to_date=None,
                            table: str | None = None) -> DataFrame:
    """Recompute window statistics for a range of UTC dates from landed events and replace
    exactly those date partitions of the stored metrics table.

    Only events from the range's first midnight to one window past its last midnight
    are read (the bound reaches the scan). With no ``table`` a current-value metrics
    table is first built from the metric log. Re-running leaves the table unchanged.
    The range defaults to the newest event date.
    """
    start, end = _date_range(spark, data_dir, from_date, to_date)
    if table is None:
        table = job_folder(spark, "current_metrics")
        current = revisions.resolve_revisions(stored.metric_log(spark, data_dir)).select(
            "window_start", "window_end", "user_id", "event_count", "mean_amount", "stddev_amount", "max_amount"
        )
        storage.write_generations(current.withColumn("metric_date", utc_date(F.col("window_start"))), table,
                                  "metric_date")
    lo = utc_day_start(F.lit(start))
    hi = F.timestamp_micros(F.unix_micros(utc_day_start(F.lit(end))) + F.lit(MICROS_PER_DAY + DEFAULT.window_micros))
    events = stored.events(spark, data_dir).where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    rows = window_stats(usable_events(events)).withColumn("metric_date", utc_date(F.col("window_start")))
    storage.write_generations(rows.where(_in_dates("metric_date", start, end)), table, "metric_date",
                              replace_dates=_dates(start, end))
    return storage.read_dated(spark, table).where(_in_dates("metric_date", start, end))


def rescore_history(spark: SparkSession, data_dir: str, from_date=None, to_date=None,
                    table: str | None = None) -> DataFrame:
    """Recompute current-window flags for a range of UTC event dates and replace exactly
    those date partitions of the stored anomaly table.

    Baselines use all landed events. With no ``table`` the anomaly table is first
    built by scoring every date. Re-running leaves the table unchanged.
    """
    start, end = _date_range(spark, data_dir, from_date, to_date)
    events = stored.events(spark, data_dir)
    if table is None:
        table = job_folder(spark, "scored_anomalies")
        storage.write_generations(_flag_by_date(events, events), table, "event_date")
    lo = utc_day_start(F.lit(start))
    hi = F.timestamp_micros(F.unix_micros(utc_day_start(F.lit(end))) + F.lit(MICROS_PER_DAY))
    in_range = events.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    # The current window of an event in the range starts at most one window before it.
    context = events.where(
        (F.col("event_time") >= F.timestamp_micros(F.unix_micros(lo) - F.lit(DEFAULT.window_micros)))
        & (F.col("event_time") < hi)
    )
    flagged = _flag_by_date(in_range, context)
    storage.write_generations(flagged, table, "event_date", replace_dates=_dates(start, end))
    return storage.read_dated(spark, table).where(_in_dates("event_date", start, end))


def _flag_by_date(events: DataFrame, baseline_events: DataFrame) -> DataFrame:
    scored = scoring.score_event_time(events, "current", baseline_events=baseline_events)
    return scoring.flagged_events(scored).withColumn("event_date", utc_date(F.col("event_time")))
