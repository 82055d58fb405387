"""Saving, loading and listing nested latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.gaps import run_reports
from adpulse.plans.latency import full_reports, samples
from adpulse.session import checkpoint_root, materialize, run_folder, use_utc
from adpulse.sources.reports import compare_engines, read_reports, summarize_reports, write_reports, write_run_reports
from adpulse.sources.tables import read_table


def save_full_reports(spark: SparkSession, tables_dir: str, folder: str, first: int = 1000,
                      collection_duration_s: int = 45) -> DataFrame:
    """Compute the nested report of each result topic and save it as an indented JSON document.

    The report rows are checkpointed before writing so the returned rows carry the
    same run clock as the saved documents.
    """
    use_utc(spark)
    checkpoint_root(spark)
    reports = full_reports(spark, tables_dir, first, collection_duration_s).checkpoint()
    write_reports(reports, folder)
    return reports


def latency_report_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested latency report per result topic from its first 1000 messages, saved as JSON."""
    return save_full_reports(spark, tables_dir, run_folder(spark, "latency-reports") + "/reports")


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each topic's nested report and load the saved documents back with the nested schema."""
    folder = run_folder(spark, "latency-reports") + "/reports"
    save_full_reports(spark, tables_dir, folder)
    return read_reports(spark, folder)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name, sample count, mean and p99 of each saved report; unreadable ones flagged."""
    use_utc(spark)
    return summarize_reports(read_table(spark, tables_dir, "saved_reports"))


def engine_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two engines' latency load by load, from the saved benchmark reports."""
    use_utc(spark)
    return compare_engines(read_table(spark, tables_dir, "saved_reports"))


def save_run_reports(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Compute the latency report of each benchmark run and save it as a JSON document."""
    use_utc(spark)
    reports = materialize(run_reports(samples(spark, tables_dir, ("topic", "generation_ms", "insertion_ms"))))
    write_run_reports(reports, folder)
    return reports


def run_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of each benchmark run held in a result topic, apart from earlier runs."""
    return save_run_reports(spark, tables_dir, run_folder(spark, "run-reports") + "/reports")
