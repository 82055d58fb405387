"""Delivering and archiving topic messages as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.events import message_text

#: Begins an archived line that holds its value in hexadecimal: the record separator of ASCII.
ENCODED = "\x1e"


def start_delivery(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every message of a stream once, unchanged, to a Parquet table."""
    return (messages.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_capture(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive new messages verbatim as text files, one line per message, per topic.

    NULL values are not archived. The checkpoint records the archived offsets, so
    each run on it picks up only what arrived since the previous run. Values are
    written exactly (no trimming), but for those that a line can't hold as they are: a
    value with a newline, or one that begins with ``ENCODED``, is written as that mark
    and its bytes in hexadecimal. :func:`read_capture` turns them back.
    """
    text = message_text("value")
    plain = ~text.contains("\n") & ~text.startswith(ENCODED)
    lines = (messages.where(F.col("value").isNotNull())
             .select(F.when(plain, text).otherwise(F.concat(F.lit(ENCODED), F.hex("value"))).alias("value"), "topic"))
    return (lines.writeStream.format("text").option("path", folder).option("lineSep", "\n")
            .partitionBy("topic").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Archived messages, one row each, with their topic."""
    lines = spark.read.schema("value string, topic string").option("lineSep", "\n").text(folder)
    encoded = F.unhex(F.substring("value", len(ENCODED) + 1, 2**31 - 1)).cast("string")
    return lines.select("topic", F.when(F.col("value").startswith(ENCODED), encoded).otherwise(F.col("value")).alias("value"))
