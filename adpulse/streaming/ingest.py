"""Clean ingestion of the input topic.

Each micro-batch is validated strictly once: valid events are decoded into an
event table partitioned by event-time hour, every other message goes to a
quarantine table with the first check it failed. Both writes overwrite only the
partitions of their own batch (dynamic partition overwrite keyed by batch id),
so a batch replayed after a failure replaces its earlier output instead of
duplicating it, and the checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.events import EVENT_FIELDS
from adpulse.operators import decode
from adpulse.session import conf_override

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp")


def _write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def ingest_batch(batch: DataFrame, batch_id: int, events_path: str, quarantine_path: str) -> None:
    """Split one batch of classified messages into the event and quarantine tables."""
    # A decoded event takes the place of its text, so the text of valid messages isn't kept. The batch
    # is read again at once and then let go: compressing it costs more than it saves.
    text = F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value")
    tagged = batch.select(*MESSAGE_COLUMNS, text, "reason", *EVENT_FIELDS, "event_time", F.lit(batch_id).alias("batch_id"))
    with conf_override(batch.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}):
        tagged.persist()
    try:
        valid = tagged.where(F.col("reason").isNull()).select(
            *MESSAGE_COLUMNS, *EVENT_FIELDS, "event_time",
            F.date_trunc("hour", "event_time").alias("event_hour"), "batch_id")
        _write_partitions(valid, events_path, "event_hour", "batch_id")
        invalid = tagged.where(F.col("reason").isNotNull()).select(
            *MESSAGE_COLUMNS, "value", "reason", "batch_id")
        _write_partitions(invalid, quarantine_path, "batch_id")
    finally:
        tagged.unpersist()


def start_ingest(messages: DataFrame, events_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the ingestion stream (``availableNow`` by default)."""
    classified = decode.classify_events(messages, MESSAGE_COLUMNS)
    return (classified.writeStream
            .foreachBatch(lambda df, bid: ingest_batch(df, bid, events_path, quarantine_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected messages with the reason; none if all were valid."""
    return spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp, value string, "
                             "reason string, batch_id bigint").parquet(quarantine_path)
