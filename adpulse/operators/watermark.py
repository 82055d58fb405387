"""Batch audit of an event-time watermark over a stored topic.

A stream with tumbling windows of ``size`` and a watermark ``delay`` behind the
largest event time closes window ``W`` once an event with
``event_ms >= W.end + delay`` has arrived; events of ``W`` arriving after that
are late. This module answers, per record, what an ideal watermark would have
done: when each window closed and which events came too late.

Scale: an event with time ``e`` closes every window ending at or before
``E(e) = floor((e - delay) / size) * size``. The earliest arrival per ``E`` is a
grouped minimum (map-side combined), and a window's close time is the minimum
of those over all ``E >= W.end`` - a suffix minimum over one row per window.
The suffix minimum runs per day of windows in parallel and is completed with a
running minimum over one row per day, so no task ever sees more than a day of
windows. Events are then labelled by a join with the per-window close table,
whose size is bounded by the time span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import ctr, floor_div, interval_ms, window_end_ms
from adpulse.operators.ctr import WATERMARK_DELAY, WINDOW_SIZE
from adpulse.session import materialize, stored

DAY_MS = 86_400_000


def _suffix_min(keyed: DataFrame, key: str, val: str, out: str, keep=(), block: int = DAY_MS) -> DataFrame:
    """``out`` = minimum of ``val`` over all rows with ``key >= `` this row's key."""
    blocked = keyed.withColumn("_blk", floor_div(key, block))
    inside = Window.partitionBy("_blk").orderBy(F.desc(key)).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    within = blocked.withColumn("_in", F.min(val).over(inside))
    # One row per block: the running minimum over later blocks needs no partitioning.
    later_blocks = Window.orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocked.groupBy("_blk").agg(F.min(val).alias("_bmin"))
              .withColumn("_later", F.min("_bmin").over(later_blocks)))
    return (within.join(blocks.select("_blk", "_later"), "_blk")
            .select(key, *keep, F.least("_in", "_later").alias(out)))


def window_closes(events: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
                  arrival: str = "timestamp") -> DataFrame:
    """One row per occupied window: ``window_end_ms`` and ``close_time`` (NULL if it never closes).

    ``events`` needs ``event_time_ns`` and the arrival timestamp column.
    """
    size_ms, delay_ms = interval_ms(size), interval_ms(delay)
    timed = events.where(F.col("event_time_ns").isNotNull())
    end_ms = window_end_ms("event_time_ns", size_ms)
    closes_upto = floor_div(floor_div("event_time_ns", 1_000_000) - F.lit(delay_ms), size_ms) * F.lit(size_ms)
    none = F.lit(None).cast("timestamp")
    keyed = (timed.select(F.explode(F.array(
                F.struct(end_ms.alias("k"), none.alias("a"), F.lit(True).alias("o")),
                F.struct(closes_upto.alias("k"), F.col(arrival).alias("a"), F.lit(False).alias("o")))).alias("_x"))
             .groupBy(F.col("_x.k").alias("window_end_ms"))
             .agg(F.min("_x.a").alias("_first_arrival"), F.max("_x.o").alias("_occupied")))
    # One row per window: materialized so the suffix minimum's branches share one scan.
    closes = _suffix_min(materialize(keyed), "window_end_ms", "_first_arrival", "close_time", ("_occupied",))
    # Read back from files, the table is as small as it looks: events are joined without a shuffle.
    return stored(closes.where(F.col("_occupied")).drop("_occupied"), "window-closes")


def label_late(events: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
               arrival: str = "timestamp") -> DataFrame:
    """Events with a time, each with ``window_end_ms``, ``close_time``, ``late`` and ``lateness_ms``."""
    size_ms = interval_ms(size)
    closes = window_closes(events, size, delay, arrival)
    timed = (events.where(F.col("event_time_ns").isNotNull())
             .withColumn("window_end_ms",
                         window_end_ms("event_time_ns", size_ms)))
    a = F.col(arrival)
    late = F.coalesce(a > F.col("close_time"), F.lit(False))
    lateness = floor_div(F.unix_micros(a) - F.unix_micros("close_time"), 1000)
    return (timed.join(closes, "window_end_ms", "left")
            .withColumn("late", late)
            .withColumn("lateness_ms", F.when(late, lateness)))


def watermark_audit(events: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
                    keep=("topic", "partition", "offset"), arrival: str = "timestamp") -> DataFrame:
    """Per event: its window end, that window's close time, whether it was late and by how much."""
    return label_late(events, size, delay, arrival).select(
        *keep, F.timestamp_millis("window_end_ms").alias("window_end"), "close_time", "late", "lateness_ms")


def on_time_ctr(events: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
                on_zero_views: str = "null", arrival: str = "timestamp") -> DataFrame:
    """What the stream should have emitted: CTR over on-time events of closed windows,
    stamped with the close time (``close_ms``)."""
    size_ms = interval_ms(size)
    kept = label_late(events, size, delay, arrival).where(F.col("close_time").isNotNull() & ~F.col("late"))
    counts = kept.groupBy("campaign_id", "window_end_ms").agg(
        F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
        F.count_if(F.col("event_type") == F.lit("click")).alias("clicks"),
        F.min("insertion_time_ms").alias("min_insertion_time_ms"),
        F.min("close_time").alias("_close"))
    return counts.select(
        "campaign_id",
        F.timestamp_millis(F.col("window_end_ms") - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "views", "clicks", ctr("clicks", "views", on_zero_views).alias("ctr"),
        "min_insertion_time_ms", F.unix_millis("_close").alias("close_ms"))


def late_events_by_window(events: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY,
                          arrival: str = "timestamp") -> DataFrame:
    """Events lost to the watermark per campaign and window, with the worst lateness."""
    late = label_late(events, size, delay, arrival).where(F.col("late"))
    return late.groupBy("campaign_id", "window_end_ms").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_if(F.col("event_type") == F.lit("view")).alias("late_views"),
        F.count_if(F.col("event_type") == F.lit("click")).alias("late_clicks"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    ).select("campaign_id", F.timestamp_millis("window_end_ms").alias("window_end"),
             "late_events", "late_views", "late_clicks", "max_lateness_ms")
