"""Resolving the append-only metrics change log.

A streaming job appends a window again each trigger it changes, and replays repeat
rows. These operators pick current values with aggregations over a total order
(``min`` of a struct), which combine map-side before the shuffle instead of
sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ["event_count", "mean_amount", "stddev_amount", "max_amount"]


def _revision_order(log: DataFrame) -> list:
    """Sort key whose minimum is the current revision: greatest batch id, then latest
    insert, then smallest statistics with NULLs first."""
    return [
        (-F.col("batch_id")).alias("neg_batch"),
        (-F.unix_micros("inserted_at")).alias("neg_inserted"),
        F.col("event_count").cast("long").alias("event_count"),
        F.col("mean_amount"),
        F.col("stddev_amount"),
        F.col("max_amount"),
        F.col("window_end"),
        F.col("batch_id"),
        F.col("inserted_at"),
    ]


def resolve_revisions(log: DataFrame) -> DataFrame:
    """One row per (user_id, window_start): its current revision, plus ``revisions``,
    the number of stored rows of that window."""
    best = F.min(F.struct(*_revision_order(log)))
    return (
        log.groupBy("user_id", "window_start")
        .agg(best.alias("r"), F.count(F.lit(1)).alias("revisions"))
        .select(
            "window_start",
            F.col("r.window_end").alias("window_end"),
            "user_id",
            F.col("r.event_count").alias("event_count"),
            F.col("r.mean_amount").alias("mean_amount"),
            F.col("r.stddev_amount").alias("stddev_amount"),
            F.col("r.max_amount").alias("max_amount"),
            F.col("r.batch_id").alias("batch_id"),
            F.col("r.inserted_at").alias("inserted_at"),
            "revisions",
        )
    )


def _baseline_order(columns: list[str]) -> list:
    """Sort key whose minimum is a user's newest baseline row."""
    stats = [c for c in ["event_count", "mean_amount", "stddev_amount", "max_amount"] if c in columns]
    return [
        (-F.unix_micros("window_end")).alias("neg_end"),
        (-F.unix_micros("window_start")).alias("neg_start"),
        (-F.col("batch_id")).alias("neg_batch"),
        (-F.unix_micros("inserted_at")).alias("neg_inserted"),
        *[F.col(c).cast("long").alias(c) if c == "event_count" else F.col(c) for c in stats],
        F.col("window_start").alias("start"),
        F.col("window_end").alias("end"),
        F.col("batch_id").alias("batch"),
        F.col("inserted_at").alias("inserted"),
    ]


BASELINE_COLUMNS = ["user_id", "window_start", "window_end", "event_count", "mean_amount", "stddev_amount", "batch_id"]


def newest_per_user(rows: DataFrame) -> DataFrame:
    """Each user's row with the greatest window end (ties: greatest batch id, then latest insert).

    Works on raw log rows or on resolved rows and is associative, so applying it to
    micro-batches one after another gives the same result as applying it once.
    """
    best = F.min(F.struct(*_baseline_order(rows.columns)))
    return rows.groupBy("user_id").agg(best.alias("r")).select(
        "user_id",
        F.col("r.start").alias("window_start"),
        F.col("r.end").alias("window_end"),
        F.col("r.event_count").alias("event_count"),
        F.col("r.mean_amount").alias("mean_amount"),
        F.col("r.stddev_amount").alias("stddev_amount"),
        F.col("r.batch").alias("batch_id"),
        F.col("r.inserted").alias("inserted_at"),
    )


def latest_baseline(log: DataFrame) -> DataFrame:
    """One baseline per user: the current value of the user's newest stored window.

    The per-user order (newest window, then the revision order) picks the same row
    as resolving every window first, in one aggregation over the raw log.
    """
    return newest_per_user(log).select(*BASELINE_COLUMNS)


def latest_baseline_raw(log: DataFrame) -> DataFrame:
    """Every stored row (revisions and replays) of each user's newest window.

    The per-user maximum is a small aggregate joined back on (user_id, window_end),
    so a hot user's rows are spread by window end rather than sent to one task.
    """
    newest = log.groupBy("user_id").agg(F.max("window_end").alias("window_end"))
    return log.join(newest, ["user_id", "window_end"], "inner").select(
        "user_id", "mean_amount", "stddev_amount"
    )
