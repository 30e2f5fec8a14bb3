"""Table-level operations: partitioned rewrites, compaction, retention, idempotent
micro-batch sinks and key-based merges.

Each takes DataFrames and table locations; the table layouts are described in
``sources.storage``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.config import RETENTION, as_utc
from driftline.functions.time import instant, utc_date
from driftline.operators import revisions
from driftline.session import checkpoint_root
from driftline.sources import storage


def partitioned_copy(rows: DataFrame, root: str, time_column: str, date_column: str, key: str = "user_id",
                     partitions: int | None = None) -> DataFrame:
    """Write rows as a date table partitioned by the UTC date of ``time_column``, each
    file sorted by key then newest time; returns the table as read back."""
    dated = rows.withColumn(date_column, utc_date(F.col(time_column)))
    storage.write_generations(storage.clustered(dated, date_column, key, time_column, partitions), root,
                              date_column)
    return storage.read_dated(rows.sparkSession, root)


def compact(root: str, date_column: str, key: str, time_column: str, max_files: int = 1,
            target_file_bytes: int = 128 << 20, spark=None) -> DataFrame:
    """Rewrite the dates of a date table that have more files than their size needs into few large
    files; other dates are left as they are.

    A date needs a file for every ``target_file_bytes``, and ``max_files`` at least. One
    more is accepted, as a date can begin in one task's file and end in the next. A task
    sorts the rows of one file, which take several times their stored size in memory. The
    number of output tasks follows the size of the rewritten dates, from file metadata.
    The new generations become visible together, and batches that a stream adds
    meanwhile stay.
    """
    spark = spark or _active()
    manifest = storage.read_manifest(spark, root)
    files = storage.dated_files(spark, root, manifest)
    needed = {d: max(max_files, -(-sum(sizes) // target_file_bytes)) for d, sizes in files.items()}
    dates = sorted(d for d, sizes in files.items() if len(sizes) > needed[d] + (sum(sizes) > target_file_bytes))
    if dates:
        tasks = max(1, -(-sum(sum(files[d]) for d in dates) // target_file_bytes))
        current = storage.read_dated(spark, root, dates, manifest)
        storage.write_generations(storage.clustered(current, date_column, key, time_column, tasks), root,
                                  date_column, read=manifest)
    return storage.read_dated(spark, root)


def expire(root: str, date_column: str, time_column: str, as_of, keep: dt.timedelta = RETENTION,
           key: str = "user_id", spark=None) -> DataFrame:
    """Retention: keep rows with ``time_column >= as_of - keep``.

    Date partitions wholly before the cutoff are dropped from the table's manifest, and
    the partition holding the cutoff is rewritten if it has expired rows. Later
    partitions are not touched. Re-running with the same ``as_of`` changes nothing.
    """
    spark = spark or _active()
    cutoff = as_utc(as_of) - keep
    day = cutoff.date()
    manifest = storage.read_manifest(spark, root)
    live = sorted(manifest["generations"]) if manifest else []
    expired = [d for d in live if dt.date.fromisoformat(d) < day]
    at_cutoff = storage.read_dated(spark, root, [day], manifest)
    kept = F.col(time_column) >= instant(cutoff)
    trims = str(day) in live and not at_cutoff.where(~kept).isEmpty()
    if trims or expired:
        trimmed = at_cutoff.where(kept if trims else F.lit(False))
        storage.write_generations(storage.clustered(trimmed, date_column, key, time_column), root, date_column,
                                  drop_dates=expired, replace_dates=[day] if trims else [], read=manifest)
    return storage.read_dated(spark, root)


def append_batches(rows: DataFrame, root: str, date_column: str, time_column: str) -> None:
    """Add the micro-batches in ``rows``, told apart by ``batch_id``, to a date table.

    Each batch is stored once: ids that the table holds are left out, also after its files
    have been merged. Only files whose range of ids overlaps with the delivered ones are
    looked at. The whole delivery appears at once. A batch without rows leaves no trace.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(date_column, utc_date(F.col(time_column))).persist()
    try:
        low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
        if low is None and storage.read_manifest(spark, root):
            return
        new = rows
        if low is not None and storage.read_manifest(spark, root):
            stored = storage.read_dated(spark, root).where(F.col("batch_id").between(low, high))
            new = rows.join(stored.select("batch_id").distinct(), "batch_id", "left_anti").select(rows.columns)
        storage.append_generation(new, root, date_column)
    finally:
        rows.unpersist()


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


# --- micro-batch sinks ----------------------------------------------------------------


def split_not_null(rows: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows meeting a table's NOT NULL columns, and the rows that would break them."""
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return rows.where(complete), rows.where(~complete)


def batch_id_ranges(log: DataFrame, chunks: int) -> list[tuple[int, int]]:
    """Split the batch ids of a log into ``chunks`` consecutive inclusive ranges.

    Only the minimum and maximum batch id reach the driver.
    """
    low, high = log.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return []
    step = max(1, -(-(high - low + 1) // chunks))
    return [(start, min(start + step - 1, high)) for start in range(low, high + 1, step)]


#: Batch ids that share one partition of a micro-batch sink.
BATCHES_PER_PARTITION = 1000


def idempotent_write(batch: DataFrame, path: str, partition: str = "batches") -> None:
    """Write rows under their ``batch_id``: a repeated batch id replaces its rows, all other ids stay.

    A partition holds BATCHES_PER_PARTITION consecutive ids, which keeps the number of
    partitions low. Only partitions that the delivered ids fall in are rewritten. Ids are
    the stream's own, so several runs can write to one path.
    """
    spark = batch.sparkSession
    of = F.floor(F.col("batch_id") / BATCHES_PER_PARTITION).cast("long")
    batch = batch.withColumn(partition, of).checkpoint()
    touched = [row[0] for row in batch.select(partition).distinct().collect()]
    stored = storage.read_or_empty(spark, path, batch.schema).where(F.col(partition).isin(touched))
    others = stored.join(batch.select("batch_id").distinct(), "batch_id", "left_anti")
    # What is kept is written elsewhere first, as its partition is about to be replaced.
    storage.write_partitions(batch.unionByName(others.select(batch.columns).checkpoint()), path, [partition])


def first_delivery_metrics(batch: DataFrame) -> DataFrame:
    """One row per (batch_id, user_id, window_start), from the earliest-inserted delivery."""
    first = F.min(F.struct(
        F.unix_micros("inserted_at").alias("k"),
        "window_end", F.col("event_count").cast("long").alias("event_count"),
        "mean_amount", "stddev_amount", "max_amount",
    ))
    return batch.groupBy("batch_id", "user_id", "window_start").agg(first.alias("r")).select(
        "window_start", F.col("r.window_end").alias("window_end"), "user_id",
        F.col("r.event_count").alias("event_count"), F.col("r.mean_amount").alias("mean_amount"),
        F.col("r.stddev_amount").alias("stddev_amount"), F.col("r.max_amount").alias("max_amount"), "batch_id",
    )


ANOMALY_SINK_COLUMNS = ["event_time", "user_id", "amount", "z_score", "window_mean", "window_stddev",
                        "location", "device_id", "batch_id"]


def distinct_anomalies(batch: DataFrame) -> DataFrame:
    """Each distinct anomaly row of a delivery once (insert time dropped, NULLs equal)."""
    return batch.select(*ANOMALY_SINK_COLUMNS).dropDuplicates()


def merge_revisions(batch: DataFrame, table: str) -> None:
    """Merge a micro-batch of metric revisions into a current-value table keyed by
    (user_id, window_start), partitioned by the UTC date of window_start and, inside
    each date, by its hour.

    Only the hours the batch touches are read (partition pruning through a semi-join
    on the small set of touched hours), merged with the batch by the revision order,
    materialised with ``checkpoint()`` and written back with dynamic partition
    overwrite, so a 10-second trigger rewrites an hour, not a day. Re-applying a
    batch leaves the table unchanged.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    incoming = _with_hour(batch)
    touched = incoming.select("metric_date", "metric_hour").distinct()
    merged_input = incoming.select(*_MERGE_COLUMNS)
    if storage.has_data(spark, table):
        stored = spark.read.parquet(table).join(touched, ["metric_date", "metric_hour"], "left_semi")
        merged_input = stored.select(*_MERGE_COLUMNS).unionByName(merged_input)
    merged = _with_hour(revisions.resolve_revisions(merged_input).select(*_MERGE_COLUMNS[:-2])).checkpoint()
    storage.write_partitions(merged, table, ["metric_date", "metric_hour"])


def merged_table_schema(log: DataFrame):
    """Schema of the merged current-value table built from a metric log."""
    return _with_hour(revisions.resolve_revisions(log.withColumn("metric_date", F.lit(None)).withColumn(
        "metric_hour", F.lit(None)).select(*_MERGE_COLUMNS)).select(*_MERGE_COLUMNS[:-2])).schema


def _with_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("metric_date", utc_date(F.col("window_start"))).withColumn(
        "metric_hour", (F.pmod(F.unix_micros("window_start"), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    )


_MERGE_COLUMNS = ["window_start", "window_end", "user_id", "event_count", "mean_amount", "stddev_amount",
                  "max_amount", "batch_id", "inserted_at", "metric_date", "metric_hour"]


def upsert_baselines(batch: DataFrame, snapshot_root: str) -> DataFrame:
    """Merge a micro-batch of metric rows into a one-row-per-user baseline snapshot.

    A row replaces the user's baseline when its window end is greater, or equal with a
    greater batch id, or equal batch id with a later insert. The merge is associative
    and idempotent, so replays change nothing. Each merge commits a new snapshot
    version; the snapshot's size follows the number of users, not the log.
    """
    spark = batch.sparkSession
    rows = batch.select("user_id", "window_start", "window_end", "event_count", "mean_amount",
                        "stddev_amount", "batch_id", "inserted_at")
    if storage.current_path(spark, snapshot_root):
        rows = storage.read_current(spark, snapshot_root).unionByName(
            rows.withColumn("event_count", F.col("event_count").cast("long"))
        )
    merged = revisions.newest_per_user(rows)
    storage.write_version(merged, snapshot_root)
    return storage.read_current(spark, snapshot_root)
