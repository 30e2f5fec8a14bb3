"""Revision resolution, newest baselines, dedupe and read queries on small inputs."""

import datetime as dt

import pytest

from driftline.operators import dedupe, revisions, scoring
from tests.helpers import anomaly_log_df, at, aware, events_df, metric_log_df


def test_resolution_ties_prefer_smallest_statistics_nulls_first(spark):
    log = metric_log_df(spark, [
        ("u", "2024-01-01 00:00:00", 2, 15.0, 1.0, 20.0, "2024-01-01 00:00:10", 4),
        ("u", "2024-01-01 00:00:00", 2, 15.0, None, 20.0, "2024-01-01 00:00:10", 4),
    ])
    assert revisions.resolve_revisions(log).first().stddev_amount is None


def test_cold_start_users_are_unscored(spark):
    events = events_df(spark, [(1, "u", "2024-01-01 00:00:01", 10.0), (2, "U", "2024-01-01 00:00:01", 10.0),
                               (3, " u", "2024-01-01 00:00:01", 10.0)])
    log = metric_log_df(spark, [("u", "2024-01-01 00:00:00", 1, 10.0, None, 10.0, "2024-01-01 00:00:10", 0)])
    assert sorted(r.event_id for r in scoring.unscored_events(events, log).collect()) == [2, 3]


def test_dedupe_events_keeps_first_received(spark):
    from driftline.schemas import LANDED_EVENT

    rows = [(1, "u", at("2024-01-01 00:00:00"), 5.0, "NYC", "d", False, at("2024-01-02 00:00:00")),
            (1, "u", at("2024-01-01 00:00:00"), 5.0, "NYC", "d", False, at("2024-01-01 00:00:01")),
            (2, "u", at("2024-01-01 00:00:00"), float("nan"), None, "d", None, at("2024-01-01 00:00:01")),
            (2, "u", at("2024-01-01 00:00:00"), 3.0, None, "d", None, at("2024-01-01 00:00:01"))]
    got = {r.event_id: r for r in dedupe.dedupe_events(spark.createDataFrame(rows, LANDED_EVENT)).collect()}
    assert aware(got[1].received_at) == at("2024-01-01 00:00:01") and got[1].copies == 2
    assert got[2].amount == 3.0 and got[2].copies == 2


def test_dedupe_anomalies_breaks_ties(spark):
    log = anomaly_log_df(spark, [
        ("2024-01-01 00:00:00", "u", 50.0, 3.5, 10.0, 2.0, "2024-01-01 00:00:05", 7),
        ("2024-01-01 00:00:00", "u", 50.0, -4.0, 9.0, 2.0, "2024-01-01 00:00:05", 7),
        ("2024-01-01 00:00:00", "u", 50.0, 3.5, 10.0, 2.0, "2024-01-01 03:00:00", 7),
    ])
    row = dedupe.dedupe_anomalies(log).first()
    assert (row.z_score, row.window_mean, row.flags) == (-4.0, 9.0, 3)
