"""Batch jobs that replay the input topic against an ideal 5-second watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import ctr as ctr_ops
from adpulse.operators import latency
from adpulse.operators import watermark as wm
from adpulse.plans.ctr import decoded_events
from adpulse.session import run_folder, use_utc


def watermark_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message with an event time: window end, the window's close time and lateness."""
    use_utc(spark)
    return wm.watermark_audit(decoded_events(spark, tables_dir))


def late_events_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events lost to the watermark, per campaign and window."""
    use_utc(spark)
    return wm.late_events_by_window(decoded_events(spark, tables_dir))


def backfill_ctr(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Recompute the stream's CTR results in batch and write them to ``output``.

    Late events are dropped and only closed windows are kept, each stamped with its
    close time. The table is replaced on every run, so re-running never appends.
    """
    use_utc(spark)
    wm.on_time_ctr(decoded_events(spark, tables_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def ctr_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`backfill_ctr` into a fresh folder below the shared checkpoint root."""
    return backfill_ctr(spark, tables_dir, run_folder(spark, "ctr-backfill") + "/results")


def replay_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of a replayed stream: each closed window's close time minus its earliest
    insertion time, summarised over all windows in one row."""
    use_utc(spark)
    samples = (wm.on_time_ctr(decoded_events(spark, tables_dir))
               .where(F.col("min_insertion_time_ms").isNotNull())
               .select((F.col("close_ms") - F.col("min_insertion_time_ms")).alias("latency_ms")))
    stats = latency.latency_stats(samples, [], "latency_ms", index=(50, 95, 99), linear=(95, 99), median=True)
    return stats.select(F.col("n").alias("sample_count"), "mean", "median", "stdev", "min", "max",
                        "p50", "p95", "p99", "lin_p95", "lin_p99")


def window_close_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each occupied 10-second window closed under the 5-second watermark (NULL if never)."""
    use_utc(spark)
    closes = wm.window_closes(decoded_events(spark, tables_dir))
    return closes.select(F.timestamp_millis("window_end_ms").alias("window_end"), "close_time")


def _backfill_messages(spark: SparkSession, tables_dir: str, style: str) -> DataFrame:
    rows = wm.on_time_ctr(decoded_events(spark, tables_dir), on_zero_views="zero" if style == "camel" else "null")
    clock = F.timestamp_millis("close_ms")
    return ctr_ops.format_results(ctr_ops.stamp_results(rows, clock, "s" if style == "snake" else "ms"), style)


def results_snake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's results rebuilt in batch, in the first engine's snake wire format.

    Each closed window is stamped with its close time (whole seconds, as that engine
    publishes it) and its window end is UTC text.
    """
    use_utc(spark)
    return _backfill_messages(spark, tables_dir, "snake")


def results_camel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's results rebuilt in batch, in the second engine's camel wire format
    (epoch-ms window end and clocks, 0.0 CTR without views)."""
    use_utc(spark)
    return _backfill_messages(spark, tables_dir, "camel")
