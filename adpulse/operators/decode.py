"""Decoding raw topic messages into ad events.

Two decoders mirror the two deployed CTR jobs:

* permissive - every message yields a row; bad or missing fields are NULL and
  extra keys are ignored (what a ``from_json`` based job sees);
* strict - only complete, well-typed events survive; everything else is dropped
  or, with :func:`classify_events`, routed to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.events import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    decode_event_struct,
    event_time,
    expand_once,
    json_objects,
    message_text,
)

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp")

# campaign_id is read as a variant so its JSON type can be checked; the clocks are
# read as longs, which leaves them NULL unless the token is a 64-bit JSON integer.
_STRICT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("campaign_id", T.VariantType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time_ns", T.LongType()),
    T.StructField("insertion_time_ms", T.LongType()),
])

# Failure reasons of strict validation, in the order they are checked.
REASONS = (
    "value is NULL",
    "not one JSON object",
    "unexpected key",
    "campaign_id is not a string",
    "event_time_ns is not a 64-bit integer",
    "insertion_time_ms is not a 64-bit integer",
)


def parse_events(messages: DataFrame, keep=MESSAGE_COLUMNS) -> DataFrame:
    """Permissive decode: one row per message with the six event fields and ``event_time``."""
    return (messages.select(*keep, expand_once(decode_event_struct(message_text("value"))))
            .withColumn("event_time", event_time("event_time_ns")))


def classify_events(messages: DataFrame, keep=MESSAGE_COLUMNS) -> DataFrame:
    """Strict validation of every message.

    Returns ``keep`` columns, the message ``value`` as text, ``reason`` (NULL when
    the message is a valid event, else the first failed check) and the decoded
    event fields with ``event_time``. Each message is parsed once for its fields
    and once for its key list.
    """
    text = message_text("value")
    parsed = messages.select(*keep, expand_once(F.struct(
        text.alias("value_text"), json_objects(text, _STRICT_SCHEMA).alias("_j"),
        F.json_object_keys(text).alias("_keys"))))
    j, keys = F.col("_j"), F.col("_keys")
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in EVENT_FIELDS])))
    reason = (F.when(F.col("value_text").isNull(), REASONS[0])
              .when(keys.isNull() | j.isNull(), REASONS[1])
              .when(unknown > 0, REASONS[2])
              .when(F.coalesce(F.schema_of_variant(j["campaign_id"]), F.lit("")) != "STRING", REASONS[3])
              .when(j["event_time_ns"].isNull(), REASONS[4])
              .when(j["insertion_time_ms"].isNull(), REASONS[5]))
    fields = [F.variant_get(j["campaign_id"], "$", "string").alias(f) if f == "campaign_id" else j[f].alias(f)
              for f in EVENT_FIELDS]
    return (parsed.select(*keep, "value_text", reason.alias("reason"), *fields)
            .withColumn("event_time", event_time("event_time_ns")))


def parse_events_strict(messages: DataFrame, keep=MESSAGE_COLUMNS) -> DataFrame:
    """Strict decode: only messages that are complete, well-typed ad events."""
    return (classify_events(messages, keep)
            .where(F.col("reason").isNull())
            .drop("reason", "value_text"))


def all_fields_null() -> Column:
    """True when none of the six event fields could be decoded."""
    return F.coalesce(*[F.col(f).cast("string") for f in EVENT_FIELDS]).isNull()


__all__ = ["MESSAGE_COLUMNS", "REASONS", "EVENT_SCHEMA", "parse_events", "parse_events_strict",
           "classify_events", "all_fields_null"]
