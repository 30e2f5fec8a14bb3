"""Tables that streams append to while maintenance expires and merges them."""

from pyspark.sql import functions as F

from driftline.operators import tables
from driftline.plans import maintenance
from driftline.sources import storage
from driftline.sources import tables as stored
from tests.helpers import at


def _rows(spark, *batches):
    """Made-up metric rows: (batch id, 'start', user)."""
    return spark.createDataFrame([(b, at(start), user) for b, start, user in batches],
                                 "batch_id long, window_start timestamp, user_id string")


def _held(spark, root):
    return sorted((r.batch_id, r.user_id) for r in storage.read_dated(spark, root).collect())


def _append(rows, root):
    tables.append_batches(rows, root, "metric_date", "window_start")


def test_streams_write_on_after_maintenance(spark, workdir):
    root = f"{workdir}/table"
    for b in range(1, 6):
        _append(_rows(spark, (b, "2025-03-01 10:00:00", f"old{b}"), (b, "2025-03-09 10:00:00", f"new{b}")), root)
    cutoff = at("2025-03-10 00:00:00")
    tables.expire(root, "metric_date", "window_start", cutoff, spark=spark)
    merged = tables.compact(root, "metric_date", "user_id", "window_start", spark=spark)
    kept = [(b, f"new{b}") for b in range(1, 6)]
    assert sorted((r.batch_id, r.user_id) for r in merged.collect()) == kept
    assert [len(f) for f in storage.dated_files(spark, root, storage.read_manifest(spark, root)).values()] == [1]
    assert len(storage.superseded_paths(spark, root)) == 10

    version = storage.read_manifest(spark, root)["version"]
    tables.expire(root, "metric_date", "window_start", cutoff, spark=spark)
    tables.compact(root, "metric_date", "user_id", "window_start", spark=spark)
    assert storage.read_manifest(spark, root)["version"] == version

    # Batches 2 and 3 are delivered again, together with a new one.
    again = [(b, "2025-03-09 10:00:00", f"new{b}") for b in (2, 3)]
    _append(_rows(spark, *again, (6, "2025-03-09 11:00:00", "late")), root)
    assert _held(spark, root) == [*kept, (6, "late")]


def test_rewriting_keeps_what_a_stream_adds_meanwhile(spark, workdir):
    root = f"{workdir}/table"
    _append(_rows(spark, (1, "2025-03-09 10:00:00", "a")), root)
    read = storage.read_manifest(spark, root)
    rewritten = storage.read_dated(spark, root, manifest=read)
    _append(_rows(spark, (2, "2025-03-09 10:00:00", "b")), root)
    storage.write_generations(rewritten, root, "metric_date", read=read)
    assert _held(spark, root) == [(1, "a"), (2, "b")]


def test_a_taken_manifest_version_is_not_overwritten(spark, workdir):
    root = f"{workdir}/table"
    _append(_rows(spark, (1, "2025-03-09 10:00:00", "a")), root)
    assert not storage._publish(spark, root, 1, {"generations": {}})
    assert _held(spark, root) == [(1, "a")]


def test_maintaining_the_logs_again_changes_nothing(spark, tiny, workdir):
    first = sorted(map(tuple, maintenance.maintain_stream_tables(spark, tiny, root=workdir).collect()))
    again = sorted(map(tuple, maintenance.maintain_stream_tables(spark, tiny, root=workdir).collect()))
    assert first == again and {r[0] for r in first} == {"window_metrics", "anomalies"}

    log = tables.first_delivery_metrics(stored.metric_log(spark, tiny))
    recent = log.where(F.col("window_start") >= F.lit(at("2025-03-04 00:00:00")))
    assert sum(r[0] == "window_metrics" for r in first) == recent.count() < log.count()
    one = recent.where(F.col("batch_id") == recent.agg(F.max("batch_id")).first()[0])
    table = f"{workdir}/window_metrics"
    _append(one, table)
    assert storage.read_dated(spark, table).count() == recent.count()
    _append(one.withColumn("batch_id", F.col("batch_id") + 1), table)
    assert storage.read_dated(spark, table).count() == recent.count() + one.count()
