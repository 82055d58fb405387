"""The streaming CTR job.

Messages are decoded, a watermark ``delay`` behind the largest event time is set,
and the same windowed aggregation as the batch job runs in append mode: each
(campaign, window) is emitted once, after the watermark passes the window's end.
Offsets and open windows live in the checkpoint, so a stopped query resumes
without losing or re-counting input. Results are published as JSON messages,
either ``snake`` (first engine's format) or ``camel`` (second engine's format).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.events import window_time
from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode
from adpulse.session import conf_override, state_partitions

SNAKE_RESULT_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("window_end_time", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("result_generation_time_ms", T.LongType()),
    T.StructField("min_insertion_time_ms", T.LongType()),
])

CAMEL_RESULT_SCHEMA = T.StructType([
    T.StructField("campaignId", T.StringType()),
    T.StructField("windowEndTime", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("resultGenerationTimeMs", T.LongType()),
    T.StructField("minInsertionTimeMs", T.LongType()),
])


def ctr_stream(messages: DataFrame, size: str = ctr_ops.WINDOW_SIZE, delay: str = ctr_ops.WATERMARK_DELAY,
               strict: bool = False, on_zero_views: str = "null") -> DataFrame:
    """Watermarked CTR per campaign and window over a message stream (or table)."""
    events = decode.parse_events_strict(messages) if strict else decode.parse_events(messages)
    timed = (events.withColumn("window_time", window_time("event_time_ns"))
             .withWatermark("window_time", delay))
    return ctr_ops.windowed_ctr(timed, size, on_zero_views, time_col="window_time")


#: Setting for queries with several watermarks: the one that is farthest ahead counts.
FARTHEST_WATERMARK = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def partitioned_ctr_stream(partitions: Sequence[DataFrame], size: str = ctr_ops.WINDOW_SIZE,
                           delay: str = ctr_ops.WATERMARK_DELAY) -> DataFrame:
    """CTR per campaign and window over streams of a topic's single partitions.

    Each has a watermark of its own. By default Spark waits for the one farthest behind, and a
    partition that falls silent stops all results. Started with ``FARTHEST_WATERMARK``, windows
    close by the partition that is farthest ahead.
    """
    timed = [decode.parse_events(p).withColumn("window_time", window_time("event_time_ns")).withWatermark("window_time", delay)
             for p in partitions]
    return ctr_ops.windowed_ctr(reduce(DataFrame.unionByName, timed), size, time_col="window_time")


def trusted_ctr_stream(messages: DataFrame, catalog: DataFrame, size: str = ctr_ops.WINDOW_SIZE,
                       delay: str = ctr_ops.WATERMARK_DELAY) -> DataFrame:
    """CTR per campaign and window in which an event counts once, for the campaign that owns its ad.

    Messages of the same bytes are one event. They share their event time, so Spark forgets
    an event as soon as the watermark has passed it. Events of ads that ``catalog`` lacks
    move the watermark on but belong to no campaign.
    """
    events = decode.parse_events(messages, keep=("value",)).withColumn("window_time", window_time("event_time_ns"))
    once = (events.where(F.col("window_time").isNotNull()).withWatermark("window_time", delay)
            .withColumn("bytes_sha256", F.sha2("value", 256)).drop("value", "campaign_id")
            .dropDuplicates(["bytes_sha256", "window_time"]))
    owned = once.join(catalog.select("ad_id", "campaign_id"), "ad_id")
    return ctr_ops.windowed_ctr(owned, size, time_col="window_time")


def result_messages(results: DataFrame, style: str = "snake") -> DataFrame:
    """Stamp results with the emission clock and encode them as JSON ``value`` messages.

    ``snake`` keeps the first engine's whole-second emission clock; ``camel`` uses ms.
    NULL fields (a missing CTR) are left out of the JSON.
    """
    stamped = ctr_ops.stamp_results(results, precision="s" if style == "snake" else "ms")
    return ctr_ops.to_messages(ctr_ops.format_results(stamped, style))


def start_stream(writer, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a stream whose state (if any) is spread over ``partitions`` partitions
    (default: one per core); the count is fixed in the checkpoint on first start."""
    with conf_override(spark, {"spark.sql.shuffle.partitions": partitions or state_partitions(spark)}):
        return writer.start()


def _writer(df: DataFrame, sink, checkpoint: str, trigger: dict | None, fmt: str = "text",
            query_name: str | None = None):
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if isinstance(sink, Mapping):
        w = w.format("kafka").options(**sink)
    else:
        w = w.format(fmt).option("path", sink)
        if fmt == "text":
            w = w.option("lineSep", "\n")
    return w.trigger(**(trigger or {"availableNow": True}))


def start_ctr_job(messages: DataFrame, sink, checkpoint: str, style: str = "snake", strict: bool = False,
                  on_zero_views: str | None = None, size: str = ctr_ops.WINDOW_SIZE,
                  delay: str = ctr_ops.WATERMARK_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Start the CTR job: decode, watermark, aggregate, publish one JSON message per closed window.

    ``sink`` is Kafka options (with ``topic``) or a folder for newline-delimited JSON
    files (exactly-once through the file sink's log). ``trigger`` defaults to
    ``availableNow``; pass e.g. ``{"processingTime": "1 second"}`` for a live job.
    """
    if on_zero_views is None:
        on_zero_views = "zero" if style == "camel" else "null"
    results = ctr_stream(messages, size, delay, strict, on_zero_views)
    return start_stream(_writer(result_messages(results, style), sink, checkpoint, trigger), messages.sparkSession)


def start_ctr_table(messages: DataFrame, sink: str, checkpoint: str, size: str = ctr_ops.WINDOW_SIZE,
                    delay: str = ctr_ops.WATERMARK_DELAY, trigger: dict | None = None,
                    on_zero_views: str = "null") -> StreamingQuery:
    """Start the CTR stream into a Parquet table of typed rows (append mode)."""
    return start_table(ctr_stream(messages, size, delay, False, on_zero_views), sink, checkpoint, trigger)


def start_table(results: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start streamed CTR results into a Parquet table (append mode)."""
    rows = results.select("campaign_id", "window_end", "views", "clicks", "ctr", "min_insertion_time_ms")
    return start_stream(_writer(rows, sink, checkpoint, trigger, fmt="parquet"), results.sparkSession)


#: Setting for the session while a stream reads a file topic. By default Spark gives a task at
#: least 4 MB, so one core decodes the whole file of a micro-batch while the others wait.
SMALL_SPLITS = {"spark.sql.files.openCostInBytes": 256 << 10}


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (``availableNow``) query to finish and surface its failure."""
    with conf_override(SparkSession.active(), SMALL_SPLITS):
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_result_sink(spark: SparkSession, folder: str, style: str = "snake") -> DataFrame:
    """Read published result messages back as typed rows."""
    schema = SNAKE_RESULT_SCHEMA if style == "snake" else CAMEL_RESULT_SCHEMA
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.from_json("value", schema).alias("r")).select("r.*")
