"""Jobs over whole topics: snapshots, previews, duplicates, load and mix profiles,
catalogue checks and comparisons of the two engines' result topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import profiles
from adpulse.operators import results as res
from adpulse.operators.gaps import silences
from adpulse.plans.ctr import decoded_events
from adpulse.plans.latency import MESSAGE_ROW, normalized_results
from adpulse.session import use_utc
from adpulse.sources import topics
from adpulse.sources.tables import read_messages, read_table

SPARK_RESULTS = "ctr-results-spark"
FLINK_RESULTS = "ctr-results-flink"


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic and both result topics as one message table."""
    return read_messages(spark, tables_dir, "ad_messages").unionByName(
        read_messages(spark, tables_dir, "result_messages"))


def input_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All input topics as one message table."""
    return read_messages(spark, tables_dir, "ad_messages").unionByName(
        read_messages(spark, tables_dir, "regional_messages"))


def topic_snapshot(spark: SparkSession, tables_dir: str, end_offsets: Mapping | None = None) -> DataFrame:
    """Result topics from the beginning as a bounded table, below optional end offsets."""
    use_utc(spark)
    return topics.snapshot(read_messages(spark, tables_dir, "result_messages"), end_offsets)


def topic_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five messages of every topic, numbered from 0."""
    use_utc(spark)
    return profiles.preview(all_messages(spark, tables_dir), n)


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered more than once within a topic."""
    use_utc(spark)
    return profiles.duplicate_messages(all_messages(spark, tables_dir))


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per topic, partition and second of broker time."""
    use_utc(spark)
    return profiles.load_profile(all_messages(spark, tables_dir))


def event_mix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type mix per campaign in the input topic."""
    use_utc(spark)
    return profiles.event_mix(decoded_events(spark, tables_dir))


def catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input events whose ad is missing, unknown or owned by another campaign."""
    use_utc(spark)
    return profiles.catalog_check(decoded_events(spark, tables_dir), read_table(spark, tables_dir, "ad_catalog"))


def result_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic, campaign and window from at-least-once result messages."""
    use_utc(spark)
    return res.dedup_results(normalized_results(spark, tables_dir, MESSAGE_ROW, noise_filter=False))


def engine_result_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which windows each engine emitted and whether their counts agree."""
    use_utc(spark)
    return res.compare_engines(normalized_results(spark, tables_dir, MESSAGE_ROW, noise_filter=False),
                               SPARK_RESULTS, FLINK_RESULTS)


def ad_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every ad of the catalogue performs, ads without events included."""
    use_utc(spark)
    return profiles.ad_performance(decoded_events(spark, tables_dir), read_table(spark, tables_dir, "ad_catalog"))


def partition_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each input partition fell silent, and how many of its events came in too late for it."""
    use_utc(spark)
    return silences(input_messages(spark, tables_dir))
