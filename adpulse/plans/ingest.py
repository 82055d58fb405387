"""Landing the input topic as clean tables, and captured lines as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.streams import FILE_OFFSETS, replay_topic
from adpulse.session import run_folder, use_utc
from adpulse.sources.tables import read_messages, read_table
from adpulse.sources.text import scan_lines, write_line_files
from adpulse.sources.topics import broker_time_range, read_stream
from adpulse.streaming import ingest
from adpulse.streaming.ctr import run


def ingest_topic(spark: SparkSession, tables_dir: str, folder: str) -> tuple[str, str]:
    """Ingest the input topic into ``folder/events`` and ``folder/quarantine``.

    The topic arrives in two halves and the ingestion stream is stopped and
    resumed from its checkpoint in between.
    """
    topic, checkpoint = f"{folder}/topic", f"{folder}/checkpoint"
    events, quarantine = f"{folder}/events", f"{folder}/quarantine"
    first, last = broker_time_range(read_messages(spark, tables_dir, "ad_messages"))
    middle = first + (last - first) / 2
    for start, stop in ((None, middle), (middle, None)):
        replay_topic(spark, tables_dir, "ad_messages", topic, slice_by="60 seconds", start=start, stop=stop,
                     max_offsets=FILE_OFFSETS)
        run(ingest.start_ingest(read_stream(spark, topic, max_per_trigger=4), events, quarantine, checkpoint))
    return events, quarantine


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land valid events in an hourly-partitioned table; return the quarantined messages."""
    use_utc(spark)
    _, quarantine = ingest_topic(spark, tables_dir, run_folder(spark, "ingest"))
    return ingest.read_quarantine(spark, quarantine).select("topic", "partition", "offset", "value", "reason")


def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write captured lines as one text file per capture and scan them back with file names."""
    use_utc(spark)
    folder = run_folder(spark, "jsonl") + "/files"
    write_line_files(read_table(spark, tables_dir, "capture_lines"), folder)
    return scan_lines(spark, folder)
