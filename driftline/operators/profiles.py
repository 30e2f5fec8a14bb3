"""Long-term spending profiles: how far an amount lies outside a user's usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.scoring import is_outlier
from driftline.operators.dedupe import dedupe_events
from driftline.operators.joins import join_per_key
from driftline.operators.windows import exact_flat_stddev


def spending_profiles(events: DataFrame) -> DataFrame:
    """Mean ``mu`` and sample deviation ``sigma`` of the logarithm of each user's amounts.

    Redelivered events count once. Only finite amounts above zero count. Users with one
    amount, or only equal ones, have no spread to measure against and get no profile.
    """
    amount = F.col("amount")
    usable = dedupe_events(events).where(
        F.col("user_id").isNotNull() & (amount > 0) & (amount < F.lit(float("inf"))))
    spread = exact_flat_stddev(F.stddev_samp(F.ln(amount)), F.min(amount), F.max(amount))
    return usable.groupBy("user_id").agg(
        F.avg(F.ln(amount)).alias("mu"), spread.alias("sigma"), F.count(F.lit(1)).alias("history_count"),
    ).where("sigma > 0")


def profile_scores(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events with ``log_z``, the deviations between their amount and their user's typical one
    on a logarithmic scale. Amounts up to zero and users without a profile give nothing."""
    return join_per_key(events.where("amount > 0"), profiles, "user_id").withColumn(
        "log_z", (F.ln("amount") - F.col("mu")) / F.col("sigma"))


def profile_outliers(events: DataFrame, profiles: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Events whose amount lies more than ``threshold`` deviations from their user's
    typical amount on a logarithmic scale."""
    return profile_scores(events, profiles).where(is_outlier(F.col("log_z"), threshold)).select(
        "msg_offset", "event_time", "user_id", "amount", "log_z", F.exp("mu").alias("typical_amount"), "history_count")
