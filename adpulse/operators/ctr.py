"""Click-through rate per campaign and tumbling event-time window.

One definition serves batch tables and watermarked streams: the same grouping
over ``window(event_time)`` and ``campaign_id`` with three mergeable aggregates
(two conditional counts and a minimum). Spark plans it as a partial hash
aggregate before the shuffle and a final one after it, so a campaign holding a
large share of events is combined map-side and never skews a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import ctr, millis, tumbling_window, window_time

WINDOW_SIZE = "10 seconds"
WATERMARK_DELAY = "5 seconds"

COUNT_COLUMNS = ("views", "clicks", "min_insertion_time_ms")


def count_aggregates() -> list[Column]:
    """views and clicks count exact, case-sensitive types; the minimum insertion
    time is taken over every event of the group, whatever its type."""
    return [
        F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
        F.count_if(F.col("event_type") == F.lit("click")).alias("clicks"),
        F.min("insertion_time_ms").alias("min_insertion_time_ms"),
    ]


def with_window_time(events: DataFrame, ns: str = "event_time_ns", out: str = "window_time") -> DataFrame:
    """Add the microsecond timestamp that windows are assigned from."""
    return events.withColumn(out, window_time(ns))


def window_counts(events: DataFrame, size: str = WINDOW_SIZE, time_col: str | None = None) -> DataFrame:
    """views, clicks and earliest insertion time per (campaign_id, window).

    ``events`` holds decoded ad events. When ``time_col`` is given it must be a
    timestamp column (a watermarked one in a stream); otherwise the window time is
    derived from ``event_time_ns``. Events without a time belong to no window.
    """
    if time_col is None:
        events = with_window_time(events)
        time_col = "window_time"
    return (events
            .groupBy(tumbling_window(time_col, size).alias("window"), F.col("campaign_id"))
            .agg(*count_aggregates())
            .select("campaign_id",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    *COUNT_COLUMNS))


def with_ctr(counts: DataFrame, on_zero_views: str = "null") -> DataFrame:
    """Add ``ctr`` = clicks / views (NULL or 0.0 without views), placed before the minimum."""
    cols = [c for c in counts.columns if c != "min_insertion_time_ms"]
    rest = [c for c in counts.columns if c == "min_insertion_time_ms"]
    return counts.select(*cols, ctr("clicks", "views", on_zero_views).alias("ctr"), *rest)


def windowed_ctr(events: DataFrame, size: str = WINDOW_SIZE, on_zero_views: str = "null",
                 time_col: str | None = None) -> DataFrame:
    """The flagship query: CTR per campaign and tumbling window."""
    return with_ctr(window_counts(events, size, time_col), on_zero_views)


def merge_counts(partials: DataFrame, keys=("campaign_id", "window_start", "window_end"),
                 on_zero_views: str = "null") -> DataFrame:
    """Combine partial window counts (sum, sum, min) and recompute CTR.

    Merging any split of the events gives the same table as counting them whole.
    """
    merged = partials.groupBy(*keys).agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.min("min_insertion_time_ms").alias("min_insertion_time_ms"))
    return with_ctr(merged, on_zero_views)


def stamp_results(results: DataFrame, clock: Column | None = None, precision: str = "ms") -> DataFrame:
    """Add ``result_generation_time_ms``: the emission clock in epoch ms.

    ``precision="s"`` cuts it to whole seconds, as the first job published it.
    The clock defaults to the query's current timestamp.
    """
    clock = F.current_timestamp() if clock is None else clock
    stamp = millis(clock) if precision == "ms" else F.unix_seconds(clock) * F.lit(1000)
    return results.withColumn("result_generation_time_ms", stamp.cast("long"))


def format_results(results: DataFrame, style: str = "snake") -> DataFrame:
    """Project CTR rows onto one of the two result wire formats.

    ``snake``: window end as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone.
    ``camel``: window end as epoch milliseconds.
    """
    if style == "snake":
        return results.select(
            "campaign_id",
            F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end_time"),
            "views", "clicks", "ctr", "result_generation_time_ms", "min_insertion_time_ms")
    if style == "camel":
        return results.select(
            F.col("campaign_id").alias("campaignId"),
            millis("window_end").alias("windowEndTime"),
            "views", "clicks", "ctr",
            F.col("result_generation_time_ms").alias("resultGenerationTimeMs"),
            F.col("min_insertion_time_ms").alias("minInsertionTimeMs"))
    raise ValueError("style is 'snake' or 'camel'")


def to_messages(df: DataFrame) -> DataFrame:
    """Encode each row as one JSON ``value``; NULL fields are left out."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))
