"""Which events did the watermarked CTR stream drop as too late?

Spark drops late rows inside the stateful aggregation and reports how many, not which. But it also
reports the watermark of every micro-batch in the query's progress. A file topic read one file per
micro-batch tells which messages each batch read, so a plain filter finds the dropped events: those
whose window had ended by their own batch's watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.events import interval_ms, window_end_ms
from adpulse.operators import decode
from adpulse.operators.ctr import WINDOW_SIZE
from adpulse.sources.tables import MESSAGE_SCHEMA

#: Settings for a query whose late events are wanted: late rows are judged by the watermark that the
#: batch reports, not by the one before it, and the progress of all batches is kept.
AUDITED = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
           "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)}

LATE_COLUMNS = ("topic", "partition", "offset", "campaign_id", "event_type", "event_time", "window_end",
                "batch_id", "watermark")


def batch_watermarks(query: StreamingQuery) -> list[tuple[int, int, str]]:
    """Number, id and watermark of each micro-batch that read messages, in order."""
    read = [p for p in query.recentProgress if p["numInputRows"] > 0]
    return [(k, p["batchId"], p["eventTime"]["watermark"]) for k, p in enumerate(read)]


def late_events(spark: SparkSession, query: StreamingQuery, topic: str, size: str = WINDOW_SIZE) -> DataFrame:
    """The events of a file topic that ``query`` dropped.

    The query started with the settings ``AUDITED``, read the topic from its first file on, one
    file per micro-batch, and has ended.
    """
    marks = spark.createDataFrame(batch_watermarks(query), "number int, batch_id bigint, mark string")
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(topic).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed"))
    # One row per file: its place in the order in which the stream reads files.
    files = (messages.groupBy("file").agg(F.min("landed").alias("landed"))
             .select("file", (F.row_number().over(Window.orderBy("landed", "file")) - 1).alias("number")))
    batches = files.join(marks, "number").select("file", "batch_id", F.to_timestamp("mark").alias("watermark"))
    events = decode.parse_events(messages, ("topic", "partition", "offset", "file")).where(F.col("event_time_ns").isNotNull())
    end_ms = window_end_ms("event_time_ns", interval_ms(size))
    return (events.join(F.broadcast(batches), "file").where(end_ms <= F.unix_millis("watermark"))
            .withColumn("window_end", F.timestamp_millis(end_ms)).select(*LATE_COLUMNS))
