"""Synthetic loads described by the ``load_scenarios`` table: catalogues and event
streams, published as JSON messages to a folder (or a Kafka topic)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.events import EVENT_FIELDS
from adpulse.operators import synth
from adpulse.session import run_folder, use_utc
from adpulse.sources.tables import read_table


def gen_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable catalogue of campaigns and ads for every scenario, written as a table."""
    use_utc(spark)
    out = run_folder(spark, "catalog") + "/catalog"
    synth.catalog(read_table(spark, tables_dir, "load_scenarios")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def scenario_events(spark: SparkSession, scenarios: DataFrame, kind: str,
                    start_ms: int = synth.DEFAULT_START_MS) -> DataFrame | None:
    """Events of every scenario of one kind (``steady`` or ``alternating``)."""
    loads = []
    # One row per scenario: load parameters, not data.
    for s in scenarios.where(F.col("kind") == F.lit(kind)).orderBy("scenario_id").collect():
        if kind == "steady":
            times = synth.arrivals(spark, s.scenario_id, s.draw_key, s.duration_s, s.rate, start_ms=start_ms)
        else:
            times = synth.arrivals(spark, s.scenario_id, s.draw_key, s.duration_s, s.low_rate, s.high_rate,
                                   s.switch_interval_s, start_ms=start_ms)
        loads.append(synth.ad_events(times, s.draw_key, s.campaigns, s.ads_per_campaign,
                                     s.view_share, s.click_share))
    return reduce(DataFrame.unionByName, loads) if loads else None


def event_messages(events: DataFrame, topic: str = "ad-events") -> DataFrame:
    """Generated events as topic messages: JSON ``value``, one partition per scenario,
    ``offset`` = ``seq`` and the broker time set to the producer's insertion time."""
    return events.select(
        F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("scenario_id").cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        F.timestamp_millis("insertion_time_ms").alias("timestamp"))


def publish_events(events: DataFrame, sink) -> None:
    """Publish each event as one JSON message with the six fields.

    ``sink`` is a folder (newline-delimited JSON, one folder per scenario) or Kafka
    options including ``topic``.
    """
    messages = events.select("scenario_id", F.to_json(F.struct(*EVENT_FIELDS)).alias("value"))
    if isinstance(sink, dict):
        messages.select("value").write.format("kafka").options(**sink).save()
    else:
        messages.write.mode("errorifexists").partitionBy("scenario_id").option("lineSep", "\n").text(sink)


def _load(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    use_utc(spark)
    run = run_folder(spark, f"{kind}-load")
    events = scenario_events(spark, read_table(spark, tables_dir, "load_scenarios"), kind)
    if events is None:
        return spark.createDataFrame([], "scenario_id bigint, seq bigint, user_id string, ad_id string, "
                                         "campaign_id string, event_type string, event_time_ns bigint, "
                                         "insertion_time_ms bigint")
    events.write.mode("errorifexists").parquet(f"{run}/events")
    stored = spark.read.parquet(f"{run}/events")
    publish_events(stored, f"{run}/topic")
    return stored


def steady_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A steady Poisson load of ad events for each steady scenario, published as JSON."""
    return _load(spark, tables_dir, "steady")


def alternating_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alternating-rate load of ad events for each alternating scenario, published as JSON."""
    return _load(spark, tables_dir, "alternating")
