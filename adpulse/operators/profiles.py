"""Profiles of topics: delivery duplicates, arrival rate, event mix, catalogue checks
and a preview of the first messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import ctr, message_text
from adpulse.operators.decode import all_fields_null
from adpulse.operators.ordering import first_rows


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values delivered more than once within a topic, compared byte for byte.

    One row per (topic, value) group with ``copies > 1``; the first copy is the
    earliest by (timestamp, partition, offset) and ``span_ms`` is last minus first.

    Most messages are unique, so the first pass shuffles only a 64-bit hash and a
    count per (topic, hash); only messages whose hash repeats are shuffled whole
    and grouped by their exact bytes (which also separates hash collisions).
    """
    valued = messages.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    repeated = (valued.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("topic", "_h"))
    candidates = valued.join(repeated, ["topic", "_h"], "left_semi")
    order = F.struct("timestamp", "partition", "offset")
    groups = (candidates
              .groupBy("topic", "value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min_by(F.struct("partition", "offset"), order).alias("_first"),
                   F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")))
    span = F.call_function("div", F.unix_micros("_t1") - F.unix_micros("_t0"), F.lit(1000))
    return (groups.where(F.col("copies") > 1)
            .select("topic", message_text("value").alias("value"), "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), span.alias("span_ms")))


def load_profile(messages: DataFrame) -> DataFrame:
    """Messages and bytes per (topic, partition, second of broker time); every message counts."""
    return (messages.groupBy("topic", "partition", F.date_trunc("second", "timestamp").alias("second"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes")))


def event_mix(events: DataFrame) -> DataFrame:
    """Event-type mix per campaign; messages that decode to nothing are ignored."""
    t = F.col("event_type")
    counted = events.where(~all_fields_null()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == F.lit("view")).alias("views"),
        F.count_if(t == F.lit("click")).alias("clicks"),
        F.count_if(t == F.lit("purchase")).alias("purchases"))
    other = F.col("events") - F.col("views") - F.col("clicks") - F.col("purchases")
    return counted.select("campaign_id", "events", "views", "clicks", "purchases", other.alias("other"),
                          (F.col("clicks") / F.col("events")).alias("click_share"))


def catalog_check(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events whose ad is missing, unknown to the catalogue or owned by another campaign.

    The catalogue is joined on ``ad_id``; Spark broadcasts it while it is small. Passing
    events give no row.
    """
    ads = catalog.select("ad_id", F.col("campaign_id").alias("_owner")).dropDuplicates(["ad_id"])
    decoded = events.where(~all_fields_null())
    joined = decoded.join(ads, "ad_id", "left")
    status = (F.when(F.col("campaign_id").isNull() | F.col("ad_id").isNull(), F.lit("missing"))
              .when(F.col("_owner").isNull(), F.lit("unknown_ad"))
              .when(F.col("_owner") != F.col("campaign_id"), F.lit("wrong_campaign")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("topic", "partition", "offset", "campaign_id", "ad_id", "status"))


def ad_performance(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views, clicks, purchases, users and CTR of every ad in the catalogue, shown or not.

    An event counts for the ad it names, whatever campaign it names. Users are distinct ids over
    all of an ad's events. Events are added up per ad and user first, so the events and users of a
    busy ad are spread over all tasks.
    """
    def counted(kind: str):
        return F.count_if(F.col("event_type") == F.lit(kind)).alias(f"{kind}s")

    kinds = ("view", "click", "purchase")
    by_user = events.where(F.col("ad_id").isNotNull()).groupBy("ad_id", "user_id").agg(*map(counted, kinds))
    by_ad = by_user.groupBy("ad_id").agg(*(F.sum(f"{k}s").alias(f"{k}s") for k in kinds), F.count("user_id").alias("users"))
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("views", "clicks", "purchases", "users")]
    return (catalog.select("campaign_id", "ad_id").dropDuplicates(["ad_id"]).join(by_ad, "ad_id", "left")
            .select("campaign_id", "ad_id", *numbers).withColumn("ctr", ctr()))


def preview(messages: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` messages of each topic by (timestamp, partition, offset), numbered from 0."""
    return (first_rows(messages, n, number="msg_no")
            .select("topic", "msg_no", "partition", "offset", message_text("value").alias("value")))
