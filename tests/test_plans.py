"""Physical plans: pushed-down look-backs, top-k without a global sort, no Python in
batch plans, and partial aggregation before every shuffle of the window statistics."""

import contextlib
import datetime as dt
import io

from driftline.plans import baselines, detection, evaluation, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


AS_OF = dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc)


def test_look_back_reaches_the_scan(spark, sf001):
    text = _formatted(reports.live_anomalies(spark, sf001, as_of=AS_OF))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text


def test_top_k_avoids_a_global_sort(spark, sf001):
    text = _plan(reports.recent_metrics(spark, sf001, as_of=AS_OF))
    assert "TakeOrderedAndProject" in text


def test_batch_plans_have_no_python(spark, sf001):
    for df in [detection.score_events_current(spark, sf001), detection.batch_score_messages(spark, sf001),
               baselines.resolve_revisions(spark, sf001)]:
        text = _formatted(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_window_statistics_aggregate_before_the_shuffle(spark, sf001):
    text = _formatted(baselines.window_metrics(spark, sf001))
    assert "Generate" in text and "partial_var_pop" in text
    assert text.count("partial_sum") >= 2 and "hashpartitioning(user_id" in text
    assert "ReadSchema: struct<user_id:string,event_time:timestamp,amount:double>" in text


def test_streaming_window_statistics_keep_the_watermarked_window(spark, sf001):
    from driftline.operators import ingest, windows
    from driftline.sources import tables

    events = ingest.decode_messages(tables.messages(spark, sf001))
    stats = windows.window_stats(events.withWatermark("event_time", "1 minute"), streaming=True)
    text = _formatted(stats)
    assert "Expand" in text and "window" in text


def test_hot_user_spreads_over_all_shuffle_partitions(spark):
    from pyspark.sql import functions as F

    from driftline.operators import windows

    # Made-up events for the test: user "hot" holds a third of 30,000 rows.
    events = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 97).cast("string")))
        .alias("user_id"),
        F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 1_000_000).alias("event_time"),
        (F.col("id") % 50).cast("double").alias("amount"),
    )
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stats = windows.window_stats(events).where("user_id = 'hot'").select(F.spark_partition_id().alias("p"))
        used = {r.p for r in stats.distinct().collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert len(used) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_the_topic_is_decoded_once_for_all_scores(spark, tiny):
    for job in (detection.flag_corrections, evaluation.tune_detectors):
        assert "from_json" not in job(spark, tiny)._jdf.queryExecution().toString()
