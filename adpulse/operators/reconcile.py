"""Checking CTR results: a stream against a full recount, one decoder against the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import ctr, decode_event_struct, expand_once, interval_ms, message_text, tumbling_window, window_time
from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode


def reconcile(streamed: DataFrame, events: DataFrame, size: str = ctr_ops.WINDOW_SIZE,
              delay: str = ctr_ops.WATERMARK_DELAY) -> DataFrame:
    """One row per campaign and window of ``events``, with the stream's counts and the full ones.

    ``status`` is ``open`` while the watermark hasn't passed the window's end, ``lost`` if the stream
    emitted nothing, ``short`` if it emitted too few views or clicks, else ``equal``.
    """
    full = ctr_ops.windowed_ctr(events, size).select(
        "campaign_id", "window_end", F.col("views").alias("full_views"), F.col("clicks").alias("full_clicks"),
        F.col("ctr").alias("full_ctr"), "min_insertion_time_ms")
    mine = streamed.select(F.col("campaign_id").alias("_campaign"), F.col("window_end").alias("_end"),
                           F.col("views").alias("stream_views"), F.col("clicks").alias("stream_clicks"))
    largest = events.agg(F.max(F.unix_micros(window_time("event_time_ns")))).first()[0] or 0
    status = (F.when(F.unix_micros("window_end") > largest - 1000 * interval_ms(delay), "open")
              .when(F.col("stream_views").isNull(), "lost")
              .when((F.col("stream_views") < F.col("full_views")) | (F.col("stream_clicks") < F.col("full_clicks")), "short")
              .otherwise("equal"))
    return (full.join(mine, F.col("campaign_id").eqNullSafe(F.col("_campaign")) & (F.col("window_end") == F.col("_end")), "left")
            .select("campaign_id", "window_end", "stream_views", "stream_clicks", "full_views", "full_clicks", "full_ctr",
                    status.alias("status"), "min_insertion_time_ms"))


def corrections(checked: DataFrame, style: str = "snake") -> DataFrame:
    """One result message with the full counts for each window that the stream lost or cut short."""
    wrong = checked.where(F.col("status").isin("lost", "short")).select(
        "campaign_id", "window_end", F.col("full_views").alias("views"), F.col("full_clicks").alias("clicks"),
        F.col("full_ctr").alias("ctr"), "min_insertion_time_ms")
    return ctr_ops.to_messages(ctr_ops.format_results(ctr_ops.stamp_results(wrong), style))


def compare_decoders(messages: DataFrame, size: str = ctr_ops.WINDOW_SIZE) -> DataFrame:
    """What each campaign and window holds by the permissive and by the strict decoder.

    One row per window of the permissive count. ``status`` is ``missing`` if the strict decoder keeps
    none of its events, ``differ`` if views or clicks change, else ``equal``. Both counts come
    from one aggregation over one scan.
    """
    lenient = messages.select("value", expand_once(F.struct(decode_event_struct(message_text("value")).alias("event"))))
    both = decode.classify_events(lenient, keep=("event",)).select("event.*", F.col("reason").isNull().alias("kept"))

    def counts(side: str, when) -> list:
        return [F.count_if(when).alias(f"{side}_events"), F.count_if(when & (F.col("event_type") == "view")).alias(f"{side}_views"),
                F.count_if(when & (F.col("event_type") == "click")).alias(f"{side}_clicks")]

    found = (both.withColumn("window_time", window_time("event_time_ns"))
             .groupBy("campaign_id", tumbling_window("window_time", size).alias("window"))
             .agg(*counts("lenient", F.lit(True)), *counts("strict", F.col("kept"))))
    same = (F.col("strict_views") == F.col("lenient_views")) & (F.col("strict_clicks") == F.col("lenient_clicks"))
    return found.select(
        "campaign_id", F.col("window.end").alias("window_end"), "lenient_events", "lenient_views", "lenient_clicks",
        ctr("lenient_clicks", "lenient_views").alias("lenient_ctr"), "strict_events", "strict_views", "strict_clicks",
        F.when(F.col("strict_events") > 0, ctr("strict_clicks", "strict_views", "zero")).alias("strict_ctr"),
        F.when(F.col("strict_events") == 0, "missing").when(same, "equal").otherwise("differ").alias("status"))
