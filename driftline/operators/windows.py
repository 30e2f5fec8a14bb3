"""Per-key sliding-window statistics.

Windows are half-open ``[start, start + size)`` and start at every epoch-aligned
multiple of the slide, so an event belongs to ``size / slide`` windows. A window
produces a row only if it holds at least one of the key's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.config import DetectorConfig
from driftline.functions.scoring import usable_event
from driftline.functions.time import shift

DEFAULT = DetectorConfig()


def usable_events(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Rows that count towards baselines (see ``functions.scoring.usable_event``)."""
    return events.where(usable_event(F.col(cfg.key), F.col(cfg.time), F.col(cfg.value)))


def window_stats(events: DataFrame, cfg: DetectorConfig = DEFAULT, streaming: bool = False) -> DataFrame:
    """Count, mean, sample standard deviation and maximum per key and sliding window.

    ``event_count`` counts rows, NULL values included; the other statistics skip
    NULLs (all NULL when a window has no value; the deviation is NULL for one value).
    A window whose values are all equal gets a deviation of exactly 0: merging
    partial moments leaves rounding residue (about 1e-15) that would otherwise turn
    a flat history into an arbitrary Z-score.

    Plans as Expand -> partial HashAggregate -> one shuffle -> final HashAggregate,
    so a hot key is spread over many windows and partitions. In batch the key is
    (key, window_end), so the output is already partitioned for a join on it. A
    stream groups by the window column itself: it carries the event-time watermark,
    which closes windows, drops late rows for them and evicts their state.
    """
    if cfg.pane_preaggregation and not streaming:
        return pane_window_stats(events, cfg)
    win = F.window(F.col(cfg.time), cfg.window, cfg.slide)
    stats = [
        F.count(F.lit(1)).alias("event_count"),
        F.avg(cfg.value).alias("mean_amount"),
        F.stddev_samp(cfg.value).alias("_stddev"),
        F.min(cfg.value).alias("_min"),
        F.max(cfg.value).alias("max_amount"),
    ]
    if streaming:
        grouped = events.groupBy(win.alias("window"), F.col(cfg.key)).agg(*stats).withColumn(
            "window_end", F.col("window.end"))
    else:
        expanded = events.select(F.col(cfg.key), F.col(cfg.value), win["end"].alias("window_end"))
        grouped = expanded.groupBy(F.col(cfg.key), F.col("window_end")).agg(*stats)
    return grouped.select(
        shift(F.col("window_end"), -cfg.window_micros).alias("window_start"),
        F.col("window_end"),
        F.col(cfg.key),
        "event_count",
        "mean_amount",
        exact_flat_stddev(F.col("_stddev"), F.col("_min"), F.col("max_amount")).alias("stddev_amount"),
        "max_amount",
    )


def pane_window_stats(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The same statistics as ``window_stats``, computed from per-pane moments.

    Each (key, pane) is aggregated once (count, value count, sum, minimum, maximum
    and the pane's sum of squared deviations M2), and only these pane rows are
    expanded to the ``size / slide`` windows that hold them. A window's M2 is the
    sum of its panes' M2 plus ``n_i * (mean_i - mean)^2`` over its panes, at most
    ``size / slide`` of them, so large amounts that lie close together keep their
    digits. Flat windows are still exactly 0.

    With about k events per key and pane this expands N / k rows instead of N, at
    the price of one more shuffle (of pane rows).
    """
    offsets = F.sequence(F.lit(1), F.lit(cfg.panes_per_window))
    expanded = pane_moments(events, cfg).select("*", F.explode(offsets).alias("_offset")).withColumn(
        "window_end", F.timestamp_micros((F.col("_pane") + F.col("_offset")) * F.lit(cfg.slide_micros))
    )
    merged = [total.alias(name) for name, total in _merged().items()]
    grouped = expanded.groupBy(F.col(cfg.key), "window_end").agg(*merged)
    return grouped.select(
        shift(F.col("window_end"), -cfg.window_micros).alias("window_start"),
        F.col("window_end"),
        F.col(cfg.key),
        *_statistics(),
    )


def pane_of(time: Column, cfg: DetectorConfig = DEFAULT) -> Column:
    """Number of the slide-long pane that holds an instant, counted from the epoch."""
    return F.floor(F.unix_micros(time) / F.lit(cfg.slide_micros)).cast("long")


def pane_moments(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Row count, value count, sum, squared deviations, minimum and maximum per (key, pane)."""
    value = F.col(cfg.value)
    return events.groupBy(F.col(cfg.key), pane_of(F.col(cfg.time), cfg).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_n"),
        F.sum(value).alias("_s"),
        (F.var_pop(value) * F.count(value)).alias("_m2"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )


def _merged() -> dict[str, Column]:
    """Aggregates that merge the moments of a window's panes."""
    moments = F.struct("_n", (F.col("_s") / F.col("_n")).alias("_mean"), "_m2")
    return {
        "event_count": F.sum("_rows"),
        "_count": F.sum("_n"),
        "_total": F.sum("_s"),
        "_panes": F.collect_list(F.when(F.col("_n") > 0, moments)),
        "_low": F.min("_min"),
        "max_amount": F.max("_max"),
    }


def _statistics() -> list[Column]:
    """The window statistics from merged moments."""
    n, total = F.col("_count"), F.col("_total")
    m2 = F.aggregate("_panes", F.lit(0.0), lambda sum_, pane: sum_ + pane["_m2"] + pane["_n"] * F.pow(
        pane["_mean"] - total / n, F.lit(2.0)))
    stddev = F.when(n > 1, F.sqrt(m2 / (n - 1)))
    return [
        F.col("event_count"),
        F.when(n > 0, total / n).alias("mean_amount"),
        exact_flat_stddev(stddev, F.col("_low"), F.col("max_amount")).alias("stddev_amount"),
        F.col("max_amount"),
    ]


def stats_of_windows(events: DataFrame, windows: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """``window_stats`` of just the distinct (key, ``window_end``) rows of ``windows``.

    Only events of panes in these windows are aggregated.
    """
    last = F.floor(F.unix_micros("window_end") / F.lit(cfg.slide_micros)).cast("long") - 1
    panes = windows.select(cfg.key, F.explode(F.sequence(last - cfg.panes_per_window + 1, last)).alias("_pane")).distinct()
    near = events.withColumn("_pane", pane_of(F.col(cfg.time), cfg)).join(panes, [cfg.key, "_pane"], "left_semi")
    return window_stats(near.drop("_pane"), cfg).join(windows, [cfg.key, "window_end"], "left_semi")


def windows_of(events: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The distinct (key, ``window_end``) of all windows that hold one of the events."""
    panes = events.select(cfg.key, pane_of(F.col(cfg.time), cfg).alias("_pane")).distinct()
    ends = panes.select(cfg.key, F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + cfg.panes_per_window)).alias("_end"))
    return ends.distinct().select(cfg.key, F.timestamp_micros(F.col("_end") * F.lit(cfg.slide_micros)).alias("window_end"))


#: Newest pane of the window an event is scored against, relative to the event's own pane.
NEWEST_PANE = {"current": 0, "prior": -1}


def over_trailing_panes(panes: DataFrame, totals: dict[str, Column], mode: str = "current",
                        cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Add aggregates over the panes of the window that each (key, pane) row is scored against.

    ``current``: the window ends with the row's pane. ``prior``: it ends where that pane
    starts. Time is cut into buckets one window long. A pane is copied to its own bucket
    and the next one, so a bucket holds all that its panes look back on: two copies
    instead of one per window, and a heavy key spreads over its buckets.
    """
    if mode not in NEWEST_PANE:
        raise ValueError(f"unknown baseline mode {mode!r}; use 'current' or 'prior'")
    width, newest = cfg.panes_per_window, NEWEST_PANE[mode]
    copies = panes.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_ahead")).withColumn(
        "_bucket", F.floor(F.col("_pane") / F.lit(width)) + F.col("_ahead"))
    trailing = Window.partitionBy(cfg.key, "_bucket").orderBy("_pane").rangeBetween(newest - width + 1, newest)
    return (
        copies.select(*panes.columns, "_ahead", *[total.over(trailing).alias(name) for name, total in totals.items()])
        .where("_ahead = 0").drop("_ahead")
    )


def trailing_stats(events: DataFrame, mode: str = "current", cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Statistics of the one window that each (key, pane) holding events is scored against.

    Columns: the key, ``_pane`` and the statistics of ``window_stats``. Panes whose
    window holds no event are left out.
    """
    merged = over_trailing_panes(pane_moments(events, cfg), _merged(), mode, cfg)
    return merged.where("event_count > 0").select(cfg.key, "_pane", *_statistics())


def exact_flat_stddev(stddev: Column, low: Column, high: Column) -> Column:
    """The sample deviation, pinned to 0.0 when every value is equal."""
    return F.when(stddev.isNotNull() & (low == high), F.lit(0.0)).otherwise(stddev)

