"""Labelled-outlier injection and detection quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.config import LOCATIONS, DetectorConfig
from driftline.functions.scoring import is_outlier
from driftline.operators.joins import join_per_key
from driftline.operators.scoring import score_event_time
from driftline.operators.windows import DEFAULT

#: Candidate thresholds of a sweep.
DEFAULT_THRESHOLDS = (2.0, 2.5, 3.0, 3.5)


def _cents(amount):
    """Whole cents of an amount; NULL when out of range rather than an error."""
    return F.round(amount * F.lit(100)).try_cast("long")


def _valued(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))


def user_median_amount(events: DataFrame) -> DataFrame:
    """Each user's lower median amount (1-based position ceil(n / 2)), exact in cents.

    ``percentile_disc`` keeps one counter per distinct cent value and merges partial
    aggregates, so its memory grows with the distinct amounts of a user, not its rows.
    """
    return (
        _valued(events)
        .withColumn("cents", _cents(F.col("amount")))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_amounts"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cents)").alias("median_cents"),
        )
        .select("user_id", "n_amounts", (F.col("median_cents") / F.lit(100.0)).alias("median_amount"))
    )


def approx_user_median_amount(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Each user's median amount from a mergeable quantile sketch (rank error about n / accuracy)."""
    return (
        _valued(events)
        .withColumn("cents", _cents(F.col("amount")))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_amounts"),
            F.percentile_approx("cents", 0.5, accuracy).alias("median_cents"),
        )
        .select("user_id", "n_amounts", (F.col("median_cents") / F.lit(100.0)).alias("approx_median"))
    )


def is_selected(event_id) -> F.Column:
    """Deterministic selector of the events that become planted outliers."""
    return (event_id % F.lit(100)) == F.lit(7)


def inject_outliers(events: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Plant labelled outliers: selected events get 40..120 x their user's median amount.

    The factor is ``40 + event_id % 81``; the new location is entry
    ``(event_id div 100) % 8`` of the city list. Selected events of users without a
    median keep amount and location. The label is set for selected events only.
    """
    medians = medians if medians is not None else user_median_amount(events)
    per_user = medians.select(
        "user_id", F.round(F.col("median_amount") * F.lit(100)).cast("long").alias("_median_cents")
    )
    cities = F.array(*[F.lit(c) for c in LOCATIONS])
    selected = is_selected(F.col("event_id"))
    planted = selected & F.col("_median_cents").isNotNull()
    factor = F.lit(40) + F.col("event_id") % F.lit(81)
    city = F.element_at(cities, F.expr("CAST(event_id DIV 100 % 8 + 1 AS INT)"))
    return (
        join_per_key(events, per_user, "user_id", "left")
        .select(
            "event_id", "user_id", "event_time",
            F.when(planted, (F.col("_median_cents") * factor) / F.lit(100.0)).otherwise(F.col("amount")).alias("amount"),
            F.when(planted, city).otherwise(F.col("location")).alias("location"),
            "device_id",
            F.coalesce(selected, F.lit(False)).alias("injected_anomaly"),
            "received_at",
        )
    )


def label_detections(labelled: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Each scored row with its label and whether the detector flags it."""
    scored = score_event_time(labelled, "current", cfg)
    return scored.select(
        "event_id", "user_id", "event_time", "amount",
        F.col("injected_anomaly").alias("injected"), "z_score", "flagged",
    )


def _quality(rows: DataFrame, thresholds) -> DataFrame:
    """tp, fp, fn, precision and recall per threshold from one global aggregation.

    Each threshold is a set of conditional counts in the same partial/final
    aggregate, so the rows are read once and never multiplied; every threshold
    yields a row even on empty input.
    """
    injected = F.col("injected")
    counts = []
    for i, t in enumerate(thresholds):
        flags = is_outlier(F.col("z_score"), float(t))
        counts += [
            F.count_if(injected & flags).alias(f"tp{i}"),
            F.count_if(~injected & flags).alias(f"fp{i}"),
            F.count_if(injected & ~flags).alias(f"fn{i}"),
        ]
    per_threshold = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
        )
        for i, t in enumerate(thresholds)
    ])
    return rows.agg(*counts).select(F.inline(per_threshold)).select(
        "threshold", "tp", "fp", "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def threshold_sweep(labelled: DataFrame, thresholds=DEFAULT_THRESHOLDS, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Precision and recall per candidate threshold, from a single scoring pass.

    Rows without a label are left out; labelled rows the scorer cannot score count
    as missed when injected.
    """
    scored = score_event_time(labelled, "current", cfg, keep_unscored=True)
    rows = scored.select(F.col("injected_anomaly").alias("injected"), "z_score").where("injected IS NOT NULL")
    return _quality(rows, thresholds).orderBy("threshold")


def precision_recall(labelled: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Exactly one row of tp, fp, fn, precision and recall at the configured threshold."""
    return threshold_sweep(labelled, (cfg.threshold,), cfg).drop("threshold")


def best_thresholds(scores: DataFrame, planted: int, detectors: Sequence[str], usual: float = 3.0) -> DataFrame:
    """For each of the ``detectors`` the threshold with the highest F1, the largest one on a tie.

    ``scores`` has a ``detector``, a ``score`` and the label ``injected`` of each scored
    event; ``planted`` is the number of all planted outliers, scored or not. Candidates are
    ``usual``, whose F1 is given too, and every absolute score. Equal scores are counted
    first. What lies above a score is then summed up within and over ranges of scores, so
    no task sorts all scores of a detector.
    """
    size = F.abs("score")
    counted = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).groupBy("detector", size.alias("threshold")).agg(
        F.count_if("injected").alias("hits"), F.count_if(~F.col("injected")).alias("alarms"))
    none = F.lit(0).cast("long")
    usual_one = scores.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, detectors))), F.lit(float(usual)), none, none)
    scale = F.floor(F.ln(1 + F.least("threshold", F.lit(1e300))) * 256)
    rows = counted.union(usual_one).groupBy("detector", "threshold").agg(
        F.sum("hits").alias("hits"), F.sum("alarms").alias("alarms")).withColumn("range", scale)

    higher = Window.partitionBy("detector").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("detector", "range").agg(F.sum("hits").alias("h"), F.sum("alarms").alias("a")).select(
        "detector", "range", F.sum("h").over(higher).alias("hits_over"), F.sum("a").over(higher).alias("alarms_over"))
    above = Window.partitionBy("detector", "range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda inside, outside: F.coalesce(F.sum(inside).over(above), none) + F.coalesce(outside, none)
    flagged = rows.join(ranges, ["detector", "range"]).select(
        "detector", "threshold", total("hits", F.col("hits_over")).alias("tp"), total("alarms", F.col("alarms_over")).alias("fp"))
    missed = F.lit(planted) - F.col("tp")
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + missed), F.lit(0.0))
    judged = flagged.select("*", missed.alias("fn"), f1.alias("f1"))
    best = F.max(F.struct("f1", "threshold", "tp", "fp", "fn")).alias("best")
    at_usual = F.max(F.when(F.col("threshold") == usual, F.col("f1"))).alias("f1_at_usual")
    return judged.groupBy("detector").agg(best, at_usual).select(
        "detector", "best.threshold", "best.tp", "best.fp", "best.fn",
        F.try_divide("best.tp", F.col("best.tp") + F.col("best.fp")).alias("precision"),
        F.try_divide("best.tp", F.col("best.tp") + F.col("best.fn")).alias("recall"), "best.f1", "f1_at_usual")
