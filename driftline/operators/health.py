"""How healthy the topic feed is, by period of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.config import DetectorConfig, parse_duration
from driftline.functions.decode import REASONS
from driftline.operators.ingest import classify_messages
from driftline.operators.windows import DEFAULT
from driftline.session import checkpoint_root

_SECOND = 1_000_000
_EARLIER = (Window.unboundedPreceding, -1)


def _late(valid: DataFrame, allowed: int) -> DataFrame:
    """Valid records more than ``allowed`` behind the newest event time of all earlier ones.

    The newest event time so far comes in three steps: of earlier periods, of earlier
    seconds in the period, and of earlier records in the second. So no task sees them all.
    """
    seconds = valid.groupBy("period", "second").agg(F.max("event").alias("top"))
    periods = seconds.groupBy("period").agg(F.max("top").alias("top"))
    before = periods.select("period", F.max("top").over(Window.orderBy("period").rowsBetween(*_EARLIER)).alias("before"))
    in_period = F.max("top").over(Window.partitionBy("period").orderBy("second").rowsBetween(*_EARLIER))
    known = seconds.select("period", "second", in_period.alias("near")).join(before, "period").select(
        "second", F.greatest("near", "before").alias("known"))
    in_second = F.max("event").over(Window.partitionBy("second").orderBy("place").rowsBetween(*_EARLIER))
    return valid.withColumn("running", in_second).join(known, "second").where(
        F.col("event") < F.greatest("known", "running") - F.lit(allowed))


def _delays(valid: DataFrame) -> DataFrame:
    """The delays at positions ceil(n / 2) and ceil(99 n / 100) of each period's n sorted delays.

    Delays are counted by the second first, and only those of the seconds with a wanted
    position are sorted.
    """
    size = valid.withColumn("whole", F.floor(F.col("delay") / F.lit(_SECOND)))
    counts = size.groupBy("period", "whole").agg(F.count(F.lit(1)).alias("n"))
    period = Window.partitionBy("period")
    placed = counts.select(
        "period", "whole", "n", F.sum("n").over(period).alias("total"),
        F.coalesce(F.sum("n").over(period.orderBy("whole").rowsBetween(*_EARLIER)), F.lit(0)).alias("before"))
    wanted = placed.select("period", "whole", "n", "before", F.expr(
        "stack(2, 'median_delay', (total + 1) div 2, 'p99_delay', (99 * total + 99) div 100) AS (name, target)"))
    wanted = wanted.where("before < target AND target <= before + n").drop("n")
    place = F.row_number().over(Window.partitionBy("period", "name").orderBy("delay"))
    found = size.drop("place").join(wanted, ["period", "whole"]).withColumn("place", place + F.col("before")).where("place = target")
    pick = lambda name: F.max(F.when(F.col("name") == name, F.col("delay") / F.lit(float(_SECOND)))).alias(name)
    return found.groupBy("period").agg(pick("median_delay"), pick("p99_delay"))


def topic_health(messages: DataFrame, minutes: int = 5, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """One row for each period of arrival, from the first to the last with a record.

    Counts all ``records``, the ``valid`` ones, the others by reason, and of the valid ones
    those ``resent`` (an earlier record has the same bytes) and ``late`` (behind the
    watermark when they arrived). Delays run from event to arrival, in seconds. Silent
    periods have counts of 0 and no delays. Each record is decoded once.
    """
    checkpoint_root(messages.sparkSession)
    step = minutes * 60 * _SECOND
    arrived = F.unix_micros("broker_time")
    records = classify_messages(messages.withColumn("digest", F.sha2("msg_value", 256)), keep=("broker_time", "digest")).select(
        F.floor(arrived / F.lit(step)).alias("period"), F.floor(arrived / F.lit(_SECOND)).alias("second"),
        F.struct(arrived.alias("arrived"), "msg_offset").alias("place"), "reason", "digest",
        F.unix_micros("event_time").alias("event"), (arrived - F.unix_micros("event_time")).alias("delay")).checkpoint()
    valid = records.where("reason IS NULL")

    repeated = valid.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    resent = valid.join(repeated, "digest").where(F.col("place") > F.col("first"))
    late = _late(valid, parse_duration(cfg.watermark))
    per_period = lambda rows, name: rows.groupBy("period").agg(F.count(F.lit(1)).alias(name))

    counts = records.groupBy("period").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS])
    every = records.agg(F.min("period").alias("low"), F.max("period").alias("high")).select(
        F.explode(F.sequence("low", "high")).alias("period"))
    for part in (counts, per_period(resent, "resent"), per_period(late, "late"), _delays(valid)):
        every = every.join(part, "period", "left")
    names = ["records", "valid", *REASONS, "resent", "late"]
    return every.select(F.timestamp_micros(F.col("period") * F.lit(step)).alias("period_start"),
                        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names], "median_delay", "p99_delay")
