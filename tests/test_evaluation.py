"""Medians, outlier injection and detection quality."""

import math

from pyspark.sql import functions as F

from driftline.operators import evaluation
from driftline.sources import tables
from tests.helpers import events_df


def test_lower_median_in_cents(spark):
    events = events_df(spark, [(i, "u", "2024-01-01 00:00:01", v) for i, v in
                               enumerate([5.0, 1.1, 3.0, 2.0, 4.0, 6.0, None, float("nan")])])
    row = evaluation.user_median_amount(events).first()
    assert (row.n_amounts, row.median_amount) == (6, 3.0)


def test_approximate_median_rank_bound(spark, sf001):
    events = tables.events(spark, sf001)
    approx = evaluation.approx_user_median_amount(events).collect()
    valued = events.where("user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)")
    cents = valued.select("user_id", F.round(F.col("amount") * 100).cast("long").alias("c"))
    by_user = {}
    for r in cents.collect():
        by_user.setdefault(r.user_id, []).append(r.c)
    for row in approx:
        values = sorted(by_user[row.user_id])
        n = len(values)
        assert row.n_amounts == n
        target = math.ceil(n / 2)
        m = round(row.approx_median * 100)
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_injection_is_deterministic_and_scaled(spark):
    rows = [(i, "u", "2024-01-01 00:00:01", float(i % 5 + 1)) for i in range(1, 300)]
    rows.append((407, None, "2024-01-01 00:00:01", 1.0))
    labelled = {r.event_id: r for r in evaluation.inject_outliers(events_df(spark, rows)).collect()}
    assert len(labelled) == 300
    assert labelled[107].injected_anomaly and labelled[107].amount == 3.0 * (40 + 107 % 81)
    assert labelled[107].location == "SF"
    assert labelled[207].amount == 3.0 * (40 + 207 % 81) and labelled[207].location == "LON"
    assert labelled[407].injected_anomaly and labelled[407].amount == 1.0
    assert not labelled[108].injected_anomaly and labelled[108].amount == 108 % 5 + 1


def test_threshold_sweep_is_monotonic(spark, sf001):
    labelled = evaluation.inject_outliers(tables.events(spark, sf001))
    rows = evaluation.threshold_sweep(labelled, (1.0, 2.0, 3.0, 4.0, 8.0)).collect()
    assert [r.threshold for r in rows] == [1.0, 2.0, 3.0, 4.0, 8.0]
    for a, b in zip(rows, rows[1:]):
        assert b.tp <= a.tp and b.fp <= a.fp and b.fn >= a.fn
    single = evaluation.precision_recall(labelled).first()
    three = rows[2]
    assert (single.tp, single.fp, single.fn) == (three.tp, three.fp, three.fn)


def test_precision_recall_on_empty_input(spark):
    empty = events_df(spark, [])
    row = evaluation.precision_recall(evaluation.inject_outliers(empty)).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, None, None)]
