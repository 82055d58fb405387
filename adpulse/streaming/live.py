"""Latency of the CTR job under a live load.

Spark's ``rate`` source creates events in real time. Each becomes the JSON message that a producer
would send, and the CTR job decodes, counts and publishes as it does on a topic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import EVENT_FIELDS
from adpulse.operators.latency import latency_stats
from adpulse.operators.synth import uniform, uuid_text
from adpulse.streaming import ctr as ctr_jobs

#: Ads are numbered in this many parts, so that no task puts the whole catalogue in order.
PARTS = 64


def numbered(catalog: DataFrame) -> DataFrame:
    """The catalogue's ads, numbered from 0 without gaps in ``ad_no``."""
    part = F.pmod(F.xxhash64("ad_id"), F.lit(PARTS))
    ads = catalog.select("ad_id", "campaign_id", part.alias("part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = ads.groupBy("part").agg(F.count("*").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("ad_id")) - 1
    return ads.withColumn("place", place).join(first, "part").select("ad_id", "campaign_id", (F.col("first") + F.col("place")).alias("ad_no"))


def live_messages(catalog: DataFrame, ads: int, rate: int, view_share: float = 0.9, click_share: float = 0.09) -> DataFrame:
    """``rate`` event messages a second, each for a random one of the ``ads`` numbered ads."""
    ticks = catalog.sparkSession.readStream.format("rate").option("rowsPerSecond", rate).load()
    key, kind = F.lit(rate), uniform(F.lit(rate), "type", F.col("value"))
    events = ticks.select(
        "timestamp", F.col("value").alias("offset"), uuid_text(key, F.lit("user"), F.col("value")).alias("user_id"),
        F.floor(uniform(key, "ad", F.col("value")) * ads).alias("ad_no"),
        F.when(kind < view_share, "view").when(kind < view_share + click_share, "click").otherwise("purchase").alias("event_type"),
        (F.unix_micros("timestamp") * 1000).alias("event_time_ns"), F.unix_millis("timestamp").alias("insertion_time_ms"))
    return events.join(catalog, "ad_no").select(
        F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("value"), F.lit("ad-events").alias("topic"),
        F.lit(0).alias("partition"), "offset", "timestamp")


def measure(catalog: DataFrame, rates: Sequence[int], seconds: int, folder: str) -> DataFrame:
    """Run one CTR job per rate for ``seconds`` and summarise the latency of its results.

    The emission clock is the start of the micro-batch that emits a result.
    """
    spark, ads, queries = catalog.sparkSession, catalog.count(), []
    try:
        for rate in rates:
            queries.append(ctr_jobs.start_ctr_job(live_messages(catalog, ads, rate), f"{folder}/{rate}/sink", f"{folder}/{rate}/checkpoint",
                                                  "camel", trigger={"processingTime": "1 second"}))
        queries[0].awaitTermination(seconds)
    finally:
        for query in queries:
            query.stop()
    samples = reduce(DataFrame.unionByName, [
        ctr_jobs.read_result_sink(spark, f"{folder}/{rate}/sink", "camel").select(
            F.lit(rate).cast("long").alias("events_per_second"), "windowEndTime",
            (F.col("resultGenerationTimeMs") - F.col("minInsertionTimeMs")).alias("latency_ms")) for rate in rates])
    windows = samples.groupBy("events_per_second").agg(F.count_distinct("windowEndTime").alias("window_count"))
    return (latency_stats(samples, ["events_per_second"], index=(50, 95, 99), median=True).join(windows, "events_per_second")
            .select("events_per_second", F.col("n").alias("sample_count"), "window_count", "mean", "median", "stdev",
                    "min", "max", "p50", "p95", "p99"))
