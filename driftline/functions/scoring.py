"""Column expressions for Z-score scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev when stddev > 0; 0.0 otherwise, including a NULL or NaN stddev.

    A NULL value gives NULL: it is not scored.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when((stddev > 0) & ~F.isnan(stddev), (value - mean) / stddev)
        .otherwise(F.lit(0.0))
    )


def is_outlier(z: Column, threshold: float | Column) -> Column:
    """Two-sided, strict threshold test; NULL and NaN scores are never outliers."""
    limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce((F.abs(z) > limit) & ~F.isnan(z), F.lit(False))


def usable_event(user: Column, time: Column, amount: Column) -> Column:
    """Rows that count towards baselines: a user, an event time and no NaN amount.

    NULL amounts count as events but carry no value.
    """
    return user.isNotNull() & time.isNotNull() & (amount.isNull() | ~F.isnan(amount))
