"""Live latency monitor over the result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.events import epoch_millis_time, message_text
from adpulse.operators import results as res
from adpulse.streaming.ctr import start_stream


def latency_per_minute_stream(messages: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Per (topic, minute of emission): sample count and mean latency, emitted once the
    watermark on emission time passes the minute's end."""
    text = F.col("_text")
    decoded = res.decode_results(messages.withColumn("_text", message_text("value"))
                                 .where(res.is_result_line(text)), text, ("topic",))
    samples = res.latency_samples(res.normalize_results(decoded, ("topic",)), ("topic", "generation_ms"))
    timed = (samples.withColumn("emitted_at", epoch_millis_time("generation_ms"))
             .withWatermark("emitted_at", delay))
    return (timed.groupBy("topic", F.window("emitted_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("latency_ms").alias("mean"))
            .select("topic", F.col("w.start").alias("minute"), "sample_count", "mean"))


def start_latency_monitor(messages: DataFrame, sink: str, checkpoint: str, delay: str = "60 seconds",
                          trigger: dict | None = None) -> StreamingQuery:
    """Append each closed minute once to a Parquet sink."""
    writer = (latency_per_minute_stream(messages, delay).writeStream.outputMode("append")
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return start_stream(writer, messages.sparkSession)
