"""Window statistics, window edges, Z-score guards and baseline modes on small inputs."""

import math

import pytest
from pyspark.sql import functions as F

from driftline.config import WEEKLY, DetectorConfig
from driftline.functions.scoring import guarded_zscore, is_outlier
from driftline.operators import scoring, windows
from tests.helpers import at, aware, events_df


def _stats(spark, rows, cfg=DetectorConfig()):
    df = windows.window_stats(windows.usable_events(events_df(spark, rows), cfg), cfg)
    return {aware(r.window_start): r for r in df.collect()}


def test_three_events_give_31_windows(spark):
    stats = _stats(spark, [(1, "u", "2024-01-01 00:00:01", 10.0), (2, "u", "2024-01-01 00:00:05", 20.0),
                           (3, "u", "2024-01-01 00:00:12", 60.0)])
    assert len(stats) == 31
    first = stats[at("2023-12-31 23:55:10")]
    assert (first.event_count, first.mean_amount, first.max_amount) == (2, 15.0, 20.0)
    assert math.isclose(first.stddev_amount, 7.0710678, rel_tol=1e-6)
    middle = [r for s, r in stats.items() if at("2023-12-31 23:55:20") <= s <= at("2024-01-01 00:00:00")]
    assert len(middle) == 29
    assert all(r.event_count == 3 and r.mean_amount == 30.0 for r in middle)
    last = stats[at("2024-01-01 00:00:10")]
    assert (last.event_count, last.stddev_amount, last.max_amount) == (1, None, 60.0)


def test_window_edges_are_half_open(spark):
    stats = _stats(spark, [(1, "u", "2024-01-01 00:05:00", 1.0)])
    assert len(stats) == 30
    assert min(stats) == at("2024-01-01 00:00:10") and max(stats) == at("2024-01-01 00:05:00")


def test_null_and_nan_amounts(spark):
    stats = _stats(spark, [(1, "u", "2024-01-01 00:00:01", None), (2, "u", "2024-01-01 00:00:02", float("nan")),
                           (3, None, "2024-01-01 00:00:03", 5.0), (4, "u", None, 5.0)])
    row = stats[at("2024-01-01 00:00:00")]
    assert (row.event_count, row.mean_amount, row.stddev_amount, row.max_amount) == (1, None, None, None)


def test_weekly_windows_start_at_utc_midnight(spark):
    stats = _stats(spark, [(1, "u", "2024-01-03 23:59:59", 1.0)], WEEKLY)
    assert sorted(stats) == [at(f"2023-12-{d} 00:00:00") for d in range(28, 32)] + [
        at(f"2024-01-0{d} 00:00:00") for d in range(1, 4)]


@pytest.mark.parametrize("amount,stddev,z,flag", [
    (130.0, 10.0, 3.0, False), (131.0, 10.0, 3.1, True), (69.0, 10.0, -3.1, True),
    (999.0, 0.0, 0.0, False), (999.0, None, 0.0, False), (None, 10.0, None, False),
])
def test_guarded_zscore(spark, amount, stddev, z, flag):
    row = spark.createDataFrame([(amount, 100.0, stddev)], "a double, m double, s double").select(
        guarded_zscore(F.col("a"), F.col("m"), F.col("s")).alias("z")
    ).select("z", is_outlier(F.col("z"), 3.0).alias("f")).first()
    assert (row.z is None and z is None) or math.isclose(row.z, z, abs_tol=1e-9)
    assert row.f is flag


def _outlier_case(spark, normal_count):
    rows = [(i, "u", f"2024-01-01 00:00:0{i % 9}", 10.0) for i in range(normal_count)]
    rows.append((99, "u", "2024-01-01 00:00:09", 1000.0))
    return events_df(spark, rows)


def test_outlier_masks_itself_below_eleven_values(spark):
    nine = scoring.score_event_time(_outlier_case(spark, 9), "current").where("event_id = 99").first()
    ten = scoring.score_event_time(_outlier_case(spark, 10), "current").where("event_id = 99").first()
    assert math.isclose(nine.z_score, 2.8460, abs_tol=1e-4) and not nine.flagged
    assert math.isclose(ten.z_score, 3.0151, abs_tol=1e-4) and ten.flagged


def test_prior_mode_excludes_own_pane_and_cold_start(spark):
    rows = [(i, "u", "2024-01-01 00:00:01", 10.0 + i % 2) for i in range(12)]
    rows += [(50, "u", "2024-01-01 00:00:15", 1000.0), (51, "v", "2024-01-01 00:00:15", 5.0)]
    scored = scoring.score_event_time(events_df(spark, rows), "prior")
    got = {r.event_id: r for r in scored.collect()}
    assert 51 not in got and 0 not in got
    assert got[50].flagged and got[50].window_count == 12


def test_constant_history_never_flags(spark):
    rows = [(i, "u", "2024-01-01 00:00:01", 10.01) for i in range(40)] + [(99, "u", "2024-01-01 00:00:12", 10.01)]
    scored = scoring.score_event_time(events_df(spark, rows), "prior").collect()
    assert all(r.z_score == 0.0 and not r.flagged for r in scored)


def test_scaling_amounts_keeps_zscores(spark, sf001):
    from driftline.sources import tables

    events = tables.events(spark, sf001)
    base = scoring.score_event_time(events, "current").select("event_id", "event_time", "z_score")
    scaled = scoring.score_event_time(events.withColumn("amount", F.col("amount") * 7.5), "current").select(
        "event_id", "event_time", F.col("z_score").alias("z2"))
    diff = base.join(scaled, ["event_id", "event_time"]).where(F.abs(F.col("z_score") - F.col("z2")) > 1e-6)
    assert diff.count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from driftline.sources import tables

    events = tables.events(spark, sf001)
    cols = ["event_id", "event_time", "z_score", "flagged"]
    one = sorted(tuple(r) for r in scoring.score_event_time(events.coalesce(1), "current").select(*cols).collect())
    many = sorted(tuple(r) for r in scoring.score_event_time(events.repartition(13), "current").select(*cols).collect())
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:2] == b[:2] and a[3] == b[3] and math.isclose(a[2], b[2], abs_tol=1e-9)


def test_pane_moments_match_direct_statistics(spark, sf001, odd):
    import dataclasses

    from driftline.sources import tables
    from driftline.testing import match_rows

    for folder in (sf001, odd):
        events = windows.usable_events(tables.events(spark, folder))
        for base in (DetectorConfig(), WEEKLY):
            direct = dataclasses.replace(base, pane_preaggregation=False)
            panes = dataclasses.replace(base, pane_preaggregation=True)
            a = [tuple(r) for r in windows.window_stats(events, direct).collect()]
            b = [tuple(r) for r in windows.window_stats(events, panes).collect()]
            assert match_rows(b, a, 1e-9) == ([], [])


def test_deviation_keeps_its_digits_and_ignores_infinite_amounts(spark):
    import datetime as dt
    import statistics

    from driftline.operators.scoring import flagged_events, score_event_time
    from driftline.operators.windows import window_stats

    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    for base in (1e6, 1e7):
        amounts = [base + 0.01 * (i % 2) for i in range(20)]
        events = spark.createDataFrame([("u", start + dt.timedelta(seconds=12 * i), a) for i, a in enumerate(amounts)],
                                       "user_id string, event_time timestamp, amount double")
        widest = max(window_stats(events).collect(), key=lambda r: r.event_count)
        assert widest.event_count == 20
        assert abs(widest.stddev_amount - statistics.stdev(amounts)) < 1e-6
    odd = spark.createDataFrame(
        [(i, "u", start + dt.timedelta(seconds=i), a, "NYC", "d", False, start) for i, a in enumerate([1.0, 2.0, float("inf")])],
        "event_id long, user_id string, event_time timestamp, amount double, location string, device_id string,"
        " injected_anomaly boolean, received_at timestamp")
    assert flagged_events(score_event_time(odd, "current")).count() == 0
