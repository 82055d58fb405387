"""Result records of the CTR jobs, in either wire format.

The first job publishes ``snake`` records (window end as UTC text, emission time
cut to whole seconds); the second publishes ``camel`` records (window end and
clocks in epoch ms). Consumers read them from topics or from captured console
output, where they are mixed with status lines, blanks and truncated JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.events import epoch_millis_time, expand_once, json_objects

SNAKE_FIELDS = ("campaign_id", "window_end_time", "views", "clicks", "ctr",
                "result_generation_time_ms", "min_insertion_time_ms")
CAMEL_FIELDS = ("campaignId", "windowEndTime", "resultGenerationTimeMs", "minInsertionTimeMs")
RESULT_FIELDS = SNAKE_FIELDS + CAMEL_FIELDS

# String fields are read as variants so that a value of another JSON type is NULL.
_STRING_FIELDS = ("campaign_id", "window_end_time", "campaignId")
_RESULT_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.VariantType()),
    T.StructField("window_end_time", T.VariantType()),
    T.StructField("views", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("result_generation_time_ms", T.LongType()),
    T.StructField("min_insertion_time_ms", T.LongType()),
    T.StructField("campaignId", T.VariantType()),
    T.StructField("windowEndTime", T.LongType()),
    T.StructField("resultGenerationTimeMs", T.LongType()),
    T.StructField("minInsertionTimeMs", T.LongType()),
])

SNAKE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_ANY_OBJECT = T.StructType([T.StructField("campaign_id", T.VariantType())])


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (white space around it allowed)."""
    return json_objects(text, _ANY_OBJECT).isNotNull()


def is_result_line(text: Column) -> Column:
    """Console noise filter: drops NULL, blank lines, lines starting with ``[``, lines
    mentioning ``Processed`` and anything that is not one JSON object."""
    return (text.isNotNull()
            & ~text.rlike(r"^\s*$")
            & ~text.startswith("[")
            & ~text.contains("Processed")
            & is_json_object(text))


def decode_results(df: DataFrame, text: Column, keep) -> DataFrame:
    """Decode the fields of both wire formats; absent, null or wrongly typed keys are NULL."""
    parsed = df.select(*keep, expand_once(F.struct(json_objects(text, _RESULT_SCHEMA).alias("_r"))))
    r = F.col("_r")
    cols = []
    for f in RESULT_FIELDS:
        if f in _STRING_FIELDS:
            cols.append(F.when(F.schema_of_variant(r[f]) == F.lit("STRING"),
                               F.variant_get(r[f], "$", "string")).alias(f))
        else:
            cols.append(r[f].alias(f))
    return parsed.select(*keep, *cols)


def _missing_if(col: str, empty) -> Column:
    return F.when(F.col(col) != F.lit(empty), F.col(col))


def snake_window_end(col: str = "window_end_time") -> Column:
    """Snake window end text read as a UTC timestamp; unreadable text is NULL."""
    return F.try_to_timestamp(F.col(col), F.lit(SNAKE_TIME_FORMAT))


def normalized_columns() -> list[Column]:
    """Canonical result columns: the snake key, else the camel key; a snake 0 or
    empty text counts as missing."""
    return [
        F.coalesce(_missing_if("campaign_id", ""), F.col("campaignId")).alias("campaign_id"),
        F.coalesce(F.when(F.col("window_end_time") != F.lit(""), snake_window_end()),
                   epoch_millis_time("windowEndTime")).alias("window_end"),
        F.col("views"), F.col("clicks"), F.col("ctr"),
        F.coalesce(_missing_if("result_generation_time_ms", 0), F.col("resultGenerationTimeMs"))
         .alias("generation_ms"),
        F.coalesce(_missing_if("min_insertion_time_ms", 0), F.col("minInsertionTimeMs")).alias("insertion_ms"),
    ]


def normalize_results(decoded: DataFrame, keep) -> DataFrame:
    """One canonical row per decoded record (see :func:`normalized_columns`)."""
    return decoded.select(*keep, *normalized_columns())


def latency_samples(normalized: DataFrame, keep) -> DataFrame:
    """One latency sample per record holding both clocks; 0 counts as missing.

    ``latency_ms`` = generation minus earliest insertion; negative values are kept, and
    clocks too far apart for a 64-bit difference give no sample.
    """
    gen = F.when(F.col("generation_ms") != 0, F.col("generation_ms"))
    ins = F.when(F.col("insertion_ms") != 0, F.col("insertion_ms"))
    return normalized.select(*keep, F.try_subtract(gen, ins).alias("latency_ms")).where(F.col("latency_ms").isNotNull())


def snake_samples(decoded: DataFrame, keep) -> DataFrame:
    """Samples of snake records only: both snake clocks present (zero allowed)."""
    gen, ins = F.col("result_generation_time_ms"), F.col("min_insertion_time_ms")
    return decoded.select(*keep, F.try_subtract(gen, ins).alias("latency_ms")).where(F.col("latency_ms").isNotNull())


def dedup_results(normalized: DataFrame) -> DataFrame:
    """Collapse at-least-once deliveries: one row per (topic, campaign_id, window_end).

    Fields come from the key's earliest message; ``copies`` counts its messages.
    ``min_by`` is a mergeable aggregate, so a key delivered many times is combined
    map-side before the shuffle.
    """
    keyed = normalized.where(F.col("campaign_id").isNotNull() & F.col("window_end").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    first = F.min_by(F.struct("views", "clicks", "ctr", "generation_ms", "insertion_ms"), order)
    return (keyed.groupBy("topic", "campaign_id", "window_end")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("topic", "campaign_id", "window_end", "_f.*", "copies"))


def compare_engines(normalized: DataFrame, left_topic: str, right_topic: str,
                    left: str = "spark", right: str = "flink") -> DataFrame:
    """Compare two result topics window by window in one aggregation (no join).

    Each topic's earliest message per (campaign_id, window_end) is picked with a
    conditional ``min_by``; ``status`` is ``{left}_only``, ``{right}_only``, ``equal``
    (views and clicks match) or ``differ``.
    """
    keyed = normalized.where(F.col("campaign_id").isNotNull() & F.col("window_end").isNotNull()
                             & F.col("topic").isin(left_topic, right_topic))
    order = F.struct("timestamp", "partition", "offset")
    counts = F.struct("views", "clicks")

    def side(topic: str) -> Column:
        return F.min_by(counts, F.when(F.col("topic") == F.lit(topic), order))

    agg = keyed.groupBy("campaign_id", "window_end").agg(
        side(left_topic).alias("_l"), side(right_topic).alias("_r"),
        F.count_if(F.col("topic") == F.lit(left_topic)).alias("_nl"),
        F.count_if(F.col("topic") == F.lit(right_topic)).alias("_nr"))
    same = F.col("_l.views").eqNullSafe(F.col("_r.views")) & F.col("_l.clicks").eqNullSafe(F.col("_r.clicks"))
    status = (F.when(F.col("_nr") == 0, F.lit(f"{left}_only"))
              .when(F.col("_nl") == 0, F.lit(f"{right}_only"))
              .when(same, F.lit("equal")).otherwise(F.lit("differ")))
    return agg.select("campaign_id", "window_end",
                      F.col("_l.views").alias(f"{left}_views"), F.col("_l.clicks").alias(f"{left}_clicks"),
                      F.col("_r.views").alias(f"{right}_views"), F.col("_r.clicks").alias(f"{right}_clicks"),
                      status.alias("status"))
