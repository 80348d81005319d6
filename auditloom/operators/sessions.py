"""Sessionize events by inactivity gap and measure session concurrency.

A *span* is an activity interval with ``session_start``, ``session_end`` and ``event_count``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from auditloom.functions.times import slot_start

SESSION_GAP = timedelta(minutes=30)
_SWEEP_BUCKET_DURATION = timedelta(minutes=1)


def build_activity_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of length ``gap``.

    Events in a bucket are less than ``gap`` apart, so they belong to the same session. Partial
    aggregation runs before the shuffle, and even a hot key produces only one row per bucket.
    """
    return (
        events.groupBy(*keys, slot_start("start_time", gap).alias("_slot"))
        .agg(
            F.min("start_time").alias("session_start"),
            F.max("start_time").alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_follows_pause", col("session_start") > max_previous_end + lit(gap)
        )
        .withColumn("_session", count_if("_follows_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *aggregates,
        )
        .drop("_session")
    )


def compute_peak_overlap(sessions: DataFrame, key: str) -> DataFrame:
    """Return ``session_count``, concurrent ``peak_sessions`` and earliest ``peak_time`` per key.

    Session bounds are inclusive. A sweep line over starts and ends runs within each one-minute
    bucket. A second sweep across buckets adds the sessions that were already open.
    """

    def build_endpoint(time_col: str, opened: int, closed: int) -> Column:
        return struct(
            col(time_col).alias("time"),
            lit(opened).alias("opened"),
            lit(closed).alias("closed"),
        )

    endpoint_counts = (
        sessions.select(
            key,
            inline(
                array(
                    build_endpoint("session_start", 1, 0),
                    build_endpoint("session_end", 0, 1),
                )
            ),
        )
        .groupBy(key, "time")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("slot", slot_start("time", _SWEEP_BUCKET_DURATION))
    )
    net_change = col("opened") - col("closed")
    bucket_window = Window.partitionBy(key, "slot").orderBy("time")
    bucket_peaks = _find_earliest_peak(
        endpoint_counts.withColumn(
            "active", F.sum(net_change).over(bucket_window) + col("closed")
        ),
        [key, "slot"],
    )
    already_open = (
        F.sum(net_change).over(Window.partitionBy(key).orderBy("slot")) - net_change
    )
    return _find_earliest_peak(
        bucket_peaks.withColumn("active", col("active") + already_open), [key]
    ).select(
        key,
        col("opened").alias("session_count"),
        col("active").alias("peak_sessions"),
        col("time").alias("peak_time"),
    )


def _find_earliest_peak(session_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``opened`` and ``closed``, and keep the maximum ``active`` with its earliest ``time``."""
    peak = F.min(struct((-col("active")).alias("rank"), "time"))
    return session_counts.groupBy(*keys).agg(
        F.sum("opened").alias("opened"),
        F.sum("closed").alias("closed"),
        (-peak["rank"]).alias("active"),
        peak["time"].alias("time"),
    )
