"""The topic's health and the best thresholds against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.functions.decode import REASONS
from driftline.operators import evaluation, ingest
from driftline.plans import ingest as ingest_jobs
from driftline.sources import tables

PERIOD, MINUTE = 300_000_000, 60_000_000


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_topic_health(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = tables.messages(spark, data)
    reasons = ingest.classify_messages(raw, keep=("broker_time", "msg_value"))
    rows = reasons.selectExpr("unix_micros(broker_time) b", "msg_offset o", "reason", "unix_micros(event_time) t", "sha2(msg_value, 256) v")
    found, delays, seen, newest = defaultdict(Counter), defaultdict(list), set(), -math.inf
    for r in sorted(rows.collect(), key=lambda r: (r.b, r.o)):
        counts = found[r.b // PERIOD]
        counts.update(["records", r.reason or "valid"])
        if r.reason is None:
            counts["resent"] += r.v in seen
            counts["late"] += r.t < newest - MINUTE
            delays[r.b // PERIOD].append((r.b - r.t) / 1e6)
            newest = max(newest, r.t)
            seen.add(r.v)
    want = {}
    for p in range(min(found), max(found) + 1):
        d, n = sorted(delays[p]), len(delays[p])
        at = [d[-(-n // 2) - 1], d[-(-99 * n // 100) - 1]] if n else [None, None]
        want[p * PERIOD] = (*[found[p][c] for c in ("records", "valid", *REASONS, "resent", "late")], *at)
    got = ingest_jobs.topic_health(spark, data).select(F.unix_micros("period_start"), "*").drop("period_start").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert sum(w[7] for w in want.values()) > 0


def _best(scores, planted):
    """Threshold, tp, fp, fn and F1 by trying every candidate on (score, label) pairs."""
    tried = []
    for threshold in {3.0, *(abs(s) for s, _ in scores if not math.isnan(s))}:
        tp = sum(label for s, label in scores if abs(s) > threshold)
        fp = sum(not label for s, label in scores if abs(s) > threshold)
        whole = 2 * tp + fp + planted - tp
        tried.append((2 * tp / whole if whole else 0.0, threshold, tp, fp, planted - tp))
    return max(tried), next(t[0] for t in tried if t[1] == 3.0)


def test_best_thresholds(spark):
    # Made-up scores with ties, a missing score, one that is no number and an infinite one.
    scores = [(4.0, True), (-4.0, False), (5.0, True), (5.0, True), (0.0, False), (0.5, True), (3.0, False),
              (float("nan"), True), (float("inf"), False), (2.9999, True)]
    rows = spark.createDataFrame([("a", *s) for s in scores] + [("a", None, True), ("b", 1.0, False)],
                                 "detector string, score double, injected boolean")
    got = {r.detector: r for r in evaluation.best_thresholds(rows, 8, ["a", "b", "c"]).collect()}
    for name, known in (("a", scores), ("b", [(1.0, False)])):
        best, usual = _best(known, 8)
        r = got[name]
        assert ((r.f1, r.threshold, r.tp, r.fp, r.fn), r.f1_at_usual) == (best, usual)
    assert (got["c"].threshold, got["c"].fn, got["c"].f1) == (3.0, 8, 0.0)
    assert got["b"].precision is None and got["b"].recall == 0.0
