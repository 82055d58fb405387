"""Pauses in a series of times, and the runs between them.

A pause longer than ``gap`` can't lie within a slot of that length. So each group's rows are
first combined into one row per occupied slot, and only these are put in order: the work of one
task follows the time span, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import decode_event_struct, expand_once, floor_div, message_text
from adpulse.operators.latency import latency_stats
from adpulse.session import materialize

#: Silences and events meet by slots of event time of this length.
JOIN_SLOT_US = 600_000_000


def occupied_slots(rows: DataFrame, by: Sequence[str], time: str, gap: int) -> DataFrame:
    """One row per group and occupied slot of an integer ``time``: ``slot``, its ``first`` and
    ``last`` time, the last time ``before`` it, and whether it is ``apart``: the group's first
    slot, or more than ``gap`` after the one before."""
    slots = rows.groupBy(*by, floor_div(time, gap).alias("slot")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    slots = slots.withColumn("before", F.lag("last").over(Window.partitionBy(*by).orderBy("slot")))
    # Times too far apart for a 64-bit difference are apart as well.
    return slots.withColumn("apart", F.coalesce(F.try_subtract("first", "before") > gap, F.lit(True)))


def silences(messages: DataFrame, gap_ms: int = 1000, delay_ms: int = 5000) -> DataFrame:
    """Every pause of more than ``gap_ms`` in a topic partition, with the events it held up.

    Any message is a sign of life. A partition that stops before the latest message of all has a
    last silence without ``resumed_at``. ``delayed_events`` counts the partition's events of the
    time of the silence that arrived more than ``delay_ms`` after their event time.
    """
    partition, gap = ["topic", "partition"], gap_ms * 1000
    timed = messages.select(*partition, "value", F.unix_micros("timestamp").alias("at"))
    slots = materialize(occupied_slots(timed, partition, "at", gap))
    latest = slots.agg(F.max("last")).first()[0] or 0
    ended = slots.where(F.col("apart") & F.col("before").isNotNull()).select(*partition, F.col("before").alias("since"), F.col("first").alias("until"))
    lasting = (slots.groupBy(*partition).agg(F.max("last").alias("since")).where(F.lit(latest) - F.col("since") > gap)
               .withColumn("until", F.lit(None).cast("long")))

    event = timed.select(*partition, "at", expand_once(decode_event_struct(message_text("value"))))
    late = (event.select(*partition, "at", F.call_function("div", F.col("event_time_ns"), F.lit(1000)).alias("event_us"))
            .where(F.col("at") - F.col("event_us") > delay_ms * 1000)
            .withColumn("slot", floor_div("event_us", JOIN_SLOT_US)))
    spans = ended.withColumn("slot", F.explode(F.sequence(floor_div("since", JOIN_SLOT_US), floor_div(F.col("until") - 1, JOIN_SLOT_US))))
    held_up = (late.join(spans, [*partition, "slot"]).where((F.col("event_us") >= F.col("since")) & (F.col("event_us") < F.col("until")))
               .groupBy(*partition, "since").agg(F.count("*").alias("delayed")))
    return (ended.unionByName(lasting).join(held_up, [*partition, "since"], "left")
            .select(*partition, F.timestamp_micros("since").alias("silent_from"), F.timestamp_micros("until").alias("resumed_at"),
                    F.coalesce("delayed", F.lit(0)).cast("long").alias("delayed_events")))


def run_reports(samples: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Latency of each benchmark run in a result topic.

    ``samples`` holds ``topic``, ``generation_ms``, ``insertion_ms`` and ``latency_ms``. A new run
    starts where a topic has no result for more than ``gap_ms``. Results whose earliest event is as
    old as the run before come from windows left open between runs: they are ``carried``, and stay
    out of the latency.
    """
    slots = occupied_slots(samples, ["topic"], "generation_ms", gap_ms)
    order = Window.partitionBy("topic").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = materialize(slots.withColumn("run", F.sum(F.col("apart").cast("long")).over(order)))
    runs = (slots.groupBy("topic", "run").agg(F.min("first").alias("start_ms"), F.max("last").alias("end_ms"))
            .withColumn("ended_before", F.lag("end_ms").over(Window.partitionBy("topic").orderBy("run"))))
    is_carried = F.coalesce(F.col("insertion_ms") <= F.col("ended_before"), F.lit(False))
    of_run = materialize(samples.withColumn("slot", floor_div("generation_ms", gap_ms)).join(slots.select("topic", "slot", "run"), ["topic", "slot"])
                         .join(runs.select("topic", "run", "ended_before"), ["topic", "run"])
                         .select("topic", "run", "latency_ms", is_carried.alias("is_carried")))
    carried = of_run.where("is_carried").groupBy("topic", "run").agg(F.count("*").alias("carried"))
    latency = latency_stats(of_run.where("not is_carried"), ["topic", "run"], index=(50, 95, 99))
    return (runs.join(carried, ["topic", "run"], "left").join(latency, ["topic", "run"], "left")
            .select("topic", "run", "start_ms", "end_ms", F.coalesce("carried", F.lit(0)).alias("carried"),
                    F.coalesce("n", F.lit(0)).alias("sample_count"), "mean", "min", "max", "p50", "p95", "p99"))
