"""Partitioned layouts, compaction, retention, backfills and idempotent sinks."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from driftline.operators import tables as ops
from driftline.plans import maintenance
from driftline.sources import storage
from driftline.sources import tables


def _files(root):
    import glob

    return sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))


def _file_counts(spark, root):
    return {d: len(sizes) for d, sizes in storage.dated_files(spark, root, storage.read_manifest(spark, root)).items()}


def test_partitioned_files_are_sorted_by_user_then_newest(spark, sf001, workdir):
    root = f"{workdir}/metrics"
    out = maintenance.partition_metric_log(spark, sf001, root)
    assert out.count() == tables.metric_log(spark, sf001).count()
    manifest = storage.read_manifest(spark, root)
    paths = storage.dated_paths(root, manifest)
    assert len(paths) == len(storage.live_dates(spark, root)) > 1
    for path in [f for p in paths for f in _files(p)]:
        t = pq.read_table(path, columns=["user_id", "window_start"]).to_pylist()
        keys = [(r["user_id"], -r["window_start"].timestamp()) for r in t]
        assert keys == sorted(keys)


def test_compaction_keeps_rows_and_cuts_files(spark, sf001, workdir):
    root = f"{workdir}/metrics"
    before = sorted(tuple(r) for r in maintenance.partition_metric_log(spark, sf001, root).collect())
    files_before = _file_counts(spark, root)
    after = sorted(tuple(r) for r in maintenance.compact_metric_table(spark, sf001, root).collect())
    files_after = _file_counts(spark, root)
    assert before == after
    assert sum(files_after.values()) < sum(files_before.values())
    assert max(files_after.values()) == 1
    assert storage.read_manifest(spark, root)["version"] == 2


def test_retention_drops_old_partitions_and_is_repeatable(spark, sf001, workdir):
    root = f"{workdir}/metrics"
    maintenance.partition_metric_log(spark, sf001, root)
    as_of = dt.datetime(2025, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
    first = maintenance.expire_metrics(spark, sf001, as_of, table_root=root)
    cutoff = as_of - dt.timedelta(days=7)
    assert first.where(F.col("window_start") < F.lit(cutoff)).count() == 0
    rows = sorted(tuple(r) for r in first.collect())
    assert min(storage.live_dates(spark, root)) == "2025-03-03"
    second = maintenance.expire_metrics(spark, sf001, as_of, table_root=root)
    assert sorted(tuple(r) for r in second.collect()) == rows


def test_backfill_replaces_only_its_dates(spark, sf001, workdir):
    table = f"{workdir}/current"
    first = sorted(tuple(r) for r in maintenance.backfill_window_metrics(
        spark, sf001, "2025-03-09", "2025-03-09", table=_seeded(spark, sf001, table)).collect())
    other = storage.read_dated(spark, table).where("metric_date = '2025-03-05'").count()
    again = sorted(tuple(r) for r in maintenance.backfill_window_metrics(
        spark, sf001, "2025-03-09", "2025-03-09", table=table).collect())
    assert first == again and len(first) > 0
    assert storage.read_dated(spark, table).where("metric_date = '2025-03-05'").count() == other > 0


def _seeded(spark, sf001, table):
    from driftline.functions.time import utc_date
    from driftline.operators import revisions

    current = revisions.resolve_revisions(tables.metric_log(spark, sf001)).select(
        "window_start", "window_end", "user_id", "event_count", "mean_amount", "stddev_amount", "max_amount")
    storage.write_generations(current.withColumn("metric_date", utc_date(F.col("window_start"))), table, "metric_date")
    return table


def test_replayed_micro_batch_adds_nothing(spark, sf001, workdir):
    path = f"{workdir}/sink"
    log = tables.anomaly_log(spark, sf001)
    batch = ops.distinct_anomalies(log.where("batch_id < 40000"))
    ops.idempotent_write(batch, path)
    n = spark.read.parquet(path).count()
    ops.idempotent_write(batch, path)
    assert spark.read.parquet(path).count() == n > 0


def test_sink_keeps_the_rows_of_earlier_runs(spark, workdir):
    path = f"{workdir}/sink"
    rows = lambda *ids: spark.createDataFrame([(i, f"value {i}") for i in ids], "batch_id long, value string")
    ops.idempotent_write(rows(5, 6, 8, 1500), path)
    ops.idempotent_write(rows(6, 9, 2500), path)
    assert sorted(r.batch_id for r in spark.read.parquet(path).collect()) == [5, 6, 8, 9, 1500, 2500]


def test_rescoring_and_backfill_empty_dates_without_results(spark, sf001, workdir):
    # No events are landed on this date, so whatever the tables hold for it is stale.
    day = dt.date(2025, 1, 1)
    for job, column in ((maintenance.rescore_history, "event_date"), (maintenance.backfill_window_metrics, "metric_date")):
        table = f"{workdir}/{column}"
        first = job(spark, sf001, "2025-03-10", "2025-03-10", table=_with_manifest(spark, table, column))
        stale = first.limit(3).withColumn(column, F.lit(day))
        storage.write_generations(stale.checkpoint(), table, column)
        assert storage.read_dated(spark, table, [day]).count() == 3
        assert job(spark, sf001, str(day), str(day), table=table).count() == 0
        assert storage.live_dates(spark, table) == ["2025-03-10"]


def _with_manifest(spark, table, column):
    storage.write_generations(spark.createDataFrame([], f"unused int, {column} date"), table, column)
    return table


def test_merge_is_idempotent(spark, sf001, workdir):
    path = f"{workdir}/merged"
    log = tables.metric_log(spark, sf001)
    ops.merge_revisions(log.where("batch_id < 30000"), path)
    ops.merge_revisions(log.where("batch_id >= 30000"), path)
    before = spark.read.parquet(path)
    rows = sorted(tuple(r) for r in before.collect())
    ops.merge_revisions(log.where("batch_id >= 30000"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == rows


def test_readers_of_the_old_version_survive_compaction(spark, sf001, workdir):
    root = f"{workdir}/metrics"
    total = maintenance.partition_metric_log(spark, sf001, root).count()
    reader = storage.read_dated(spark, root)
    maintenance.compact_metric_table(spark, sf001, root)
    assert reader.count() == total == storage.read_dated(spark, root).count()


def test_rescore_replaces_only_its_dates(spark, sf001, workdir):
    table = f"{workdir}/scored"
    first = sorted(tuple(r) for r in maintenance.rescore_history(spark, sf001, "2025-03-10", "2025-03-10",
                                                                 table=None).collect())
    from driftline.functions.time import utc_date
    from driftline.operators import scoring

    events = tables.events(spark, sf001)
    flagged = scoring.flagged_events(scoring.score_event_time(events, "current")).withColumn(
        "event_date", utc_date(F.col("event_time")))
    storage.write_generations(flagged, table, "event_date")
    other = sorted(tuple(r) for r in storage.read_dated(spark, table).where("event_date = '2025-03-09'").collect())
    again = sorted(tuple(r) for r in maintenance.rescore_history(spark, sf001, "2025-03-10", "2025-03-10",
                                                                 table=table).collect())
    assert again == first
    assert sorted(tuple(r) for r in storage.read_dated(spark, table).where("event_date = '2025-03-09'").collect()) == other
