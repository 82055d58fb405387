"""Batch CTR jobs over the stored input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode
from adpulse.operators.reconcile import compare_decoders
from adpulse.session import use_utc
from adpulse.sources.tables import read_messages


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input message, permissively decoded."""
    return decode.parse_events(read_messages(spark, tables_dir, "ad_messages"))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input message, bad ones included, with the six fields and event time."""
    use_utc(spark)
    return decoded_events(spark, tables_dir).drop("timestamp")


def parse_events_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the messages that are complete, well-typed ad events."""
    use_utc(spark)
    return decode.parse_events_strict(read_messages(spark, tables_dir, "ad_messages")).drop("timestamp")


def window_counts(spark: SparkSession, tables_dir: str, size: str = ctr_ops.WINDOW_SIZE) -> DataFrame:
    """views, clicks and earliest insertion per campaign and window over the whole topic."""
    use_utc(spark)
    return ctr_ops.window_counts(decoded_events(spark, tables_dir), size)


def windowed_ctr(spark: SparkSession, tables_dir: str, size: str = ctr_ops.WINDOW_SIZE) -> DataFrame:
    """CTR per campaign and window, NULL where a window has no views."""
    use_utc(spark)
    return ctr_ops.windowed_ctr(decoded_events(spark, tables_dir), size, "null")


def windowed_ctr_zero(spark: SparkSession, tables_dir: str, size: str = ctr_ops.WINDOW_SIZE) -> DataFrame:
    """CTR per campaign and window, 0.0 where a window has no views."""
    use_utc(spark)
    return ctr_ops.windowed_ctr(decoded_events(spark, tables_dir), size, "zero")


def engine_switch_check(spark: SparkSession, tables_dir: str, size: str = ctr_ops.WINDOW_SIZE) -> DataFrame:
    """Which campaign windows change when the strict CTR job replaces the permissive one."""
    use_utc(spark)
    return compare_decoders(read_messages(spark, tables_dir, "ad_messages"), size)
