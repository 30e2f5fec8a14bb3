"""Jobs measuring detection quality against planted or recorded outlier labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import evaluation, ingest, profiles, revisions, scoring
from driftline.session import checkpoint_root
from driftline.sources import tables


def user_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's typical (lower median) amount, exact to the cent."""
    return evaluation.user_median_amount(tables.events(spark, data_dir))


def approx_user_median_amount(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Each user's median amount from a bounded-memory sketch with bounded rank error."""
    return evaluation.approx_user_median_amount(tables.events(spark, data_dir), accuracy)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events with deterministically planted, labelled outliers."""
    return evaluation.inject_outliers(tables.events(spark, data_dir))


def label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planted-outlier labels next to the detector's flags, misses and false alarms alike."""
    return evaluation.label_detections(inject_outliers(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of planted outliers at the default threshold (one row)."""
    return evaluation.precision_recall(inject_outliers(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=evaluation.DEFAULT_THRESHOLDS) -> DataFrame:
    """Precision and recall of planted outliers for each candidate threshold."""
    return evaluation.threshold_sweep(inject_outliers(spark, data_dir), thresholds)


def label_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=evaluation.DEFAULT_THRESHOLDS) -> DataFrame:
    """Detection quality against the producer's own labels carried in the landed events."""
    return evaluation.threshold_sweep(tables.events(spark, data_dir), thresholds)


def tune_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold that best separates planted outliers from normal spending on the topic,
    for three detectors: each user's ``latest`` stored window, the ``prior`` five minutes, and
    the long-term spending ``profile``."""
    # Each detector reads the events, and decoding costs more than scoring.
    checkpoint_root(spark)
    events = ingest.decode_messages(tables.messages(spark, data_dir)).select(
        "msg_offset", "event_time", "user_id", "amount", "injected_anomaly").checkpoint()
    latest = scoring.score_against_baseline(events, revisions.latest_baseline(tables.metric_log(spark, data_dir)))
    profile = profiles.profile_scores(events, profiles.spending_profiles(tables.events(spark, data_dir)))
    found = None
    for detector, scored, score in (("latest", latest, "z_score"), ("prior", scoring.score_event_time(events, "prior"), "z_score"),
                                    ("profile", profile, "log_z")):
        rows = scored.where("injected_anomaly IS NOT NULL").select(
            F.lit(detector).alias("detector"), F.col(score).alias("score"), F.col("injected_anomaly").alias("injected"))
        found = rows if found is None else found.unionByName(rows)
    planted = events.agg(F.count_if("injected_anomaly")).first()[0]
    return evaluation.best_thresholds(found, planted, ["latest", "prior", "profile"]).withColumnRenamed("f1_at_usual", "f1_at_3")
