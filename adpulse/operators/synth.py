"""Repeatable synthetic ad-event loads.

Every random draw is a hash of ``(draw_key, purpose, index)`` (xxhash64 on the JVM),
so the same scenario gives the same rows whatever the partitioning. Arrivals come
from a unit-rate Poisson process - independent exponential gaps, summed - mapped
through the inverse of the load's cumulative rate: a steady load divides by its
rate, an alternating load switches between two rates exactly on interval
boundaries. Gaps are integral (1e-9 of an expected event), so running sums are
exact in any order; they are summed per block of indices in parallel and the
block totals are carried forward with a running sum over one row per block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNIT = 1_000_000_000  # gap resolution: one expected event = 1e9 units
BLOCK = 1 << 16       # indices summed together in one task
DEFAULT_START_MS = 1_772_442_000_000  # 2026-03-02 09:00:00 UTC


def uniform(draw_key: Column, purpose: str, index: Column) -> Column:
    """A uniform draw in (0, 1) from a 53-bit slice of a 64-bit hash."""
    h = F.xxhash64(draw_key.cast("string"), F.lit(purpose), index.cast("string"))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def uuid_text(*parts: Column) -> Column:
    """A UUID-shaped id (36 chars, lowercase hex 8-4-4-4-12) from an md5 of the parts."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def campaign_id(draw_key: Column, c: Column) -> Column:
    return uuid_text(draw_key, F.lit("campaign"), c)


def ad_id(draw_key: Column, c: Column, a: Column) -> Column:
    return uuid_text(draw_key, F.lit("ad"), c, a)


def catalog(scenarios: DataFrame) -> DataFrame:
    """Campaign and ad ids of each scenario: ``campaigns`` x ``ads_per_campaign`` rows."""
    key = F.col("draw_key")
    return (scenarios
            .select("scenario_id", "draw_key",
                    F.explode(F.sequence(F.lit(0), F.col("campaigns") - 1)).alias("c"), "ads_per_campaign")
            .select("scenario_id", "draw_key", "c",
                    F.explode(F.sequence(F.lit(0), F.col("ads_per_campaign") - 1)).alias("a"))
            .select("scenario_id", campaign_id(key, F.col("c")).alias("campaign_id"),
                    ad_id(key, F.col("c"), F.col("a")).alias("ad_id")))


def expected_events(duration_s: float, low: float, high: float, interval_s: float | None) -> float:
    """Expected arrivals of a load (cumulative rate at its end)."""
    if not interval_s:
        return low * duration_s
    cycle = interval_s * (low + high)
    full, rest = divmod(duration_s, 2 * interval_s)
    tail = rest * low if rest <= interval_s else interval_s * low + (rest - interval_s) * high
    return full * cycle + tail


def arrivals(spark: SparkSession, scenario_id: int, draw_key: int, duration_s: float, low: float,
             high: float | None = None, interval_s: float | None = None,
             start_ms: int = DEFAULT_START_MS, slack_sigmas: float = 8.0) -> DataFrame:
    """Arrival times (``event_time_ns``) of one load, numbered ``seq`` in time order.

    Steady when ``high``/``interval_s`` are unset; otherwise ``low`` for the first
    interval, ``high`` for the next, and so on. Enough gaps are drawn for the
    expected count plus ``slack_sigmas`` standard deviations; arrivals at or after
    ``duration_s`` are dropped, and if the draws fall short more are drawn.
    """
    high = low if high is None else high
    mean = expected_events(duration_s, low, high, interval_s)
    n = int(mean + slack_sigmas * math.sqrt(mean) + 16)
    while True:
        times = _arrival_times(spark, scenario_id, draw_key, n, low, high, interval_s, start_ms)
        last = times.agg(F.max("event_time_ns")).first()[0]
        if last is None or last >= start_ms * 1_000_000 + int(duration_s * 1e9):
            break
        n *= 2
    return times.where(F.col("event_time_ns") < F.lit(start_ms * 1_000_000 + int(duration_s * 1e9)))


def _arrival_times(spark, scenario_id, draw_key, n, low, high, interval_s, start_ms) -> DataFrame:
    key = F.lit(draw_key)
    idx = spark.range(n).withColumnRenamed("id", "seq")
    gap = F.round(-F.log(uniform(key, "gap", F.col("seq"))) * F.lit(float(UNIT))).cast("long")
    blocked = idx.select("seq", F.call_function("div", F.col("seq"), F.lit(BLOCK)).alias("_blk"), gap.alias("_gap"))
    within = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy("_blk").agg(F.sum("_gap").alias("_tot"))
               .withColumn("_before", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))))
    units = (blocked.withColumn("_in", F.sum("_gap").over(within))
             .join(F.broadcast(offsets.select("_blk", "_before")), "_blk")
             .select("seq", (F.col("_in") + F.col("_before")).alias("_s")))
    s = F.col("_s").cast("double") / F.lit(float(UNIT))
    if not interval_s or low == high:
        t = s / F.lit(float(low))
    else:
        lo_units, hi_units = interval_s * low, interval_s * high
        cycle = lo_units + hi_units
        k = F.floor(s / F.lit(cycle))
        r = s - k * F.lit(cycle)
        t = k * F.lit(2.0 * interval_s) + F.when(r < F.lit(lo_units), r / F.lit(float(low))).otherwise(
            F.lit(float(interval_s)) + (r - F.lit(lo_units)) / F.lit(float(high)))
    return units.select(F.lit(scenario_id).cast("long").alias("scenario_id"), "seq",
                        (F.lit(start_ms * 1_000_000) + F.round(t * F.lit(1e9)).cast("long")).alias("event_time_ns"))


def ad_events(times: DataFrame, draw_key: int, campaigns: int, ads_per_campaign: int,
              view_share: float, click_share: float) -> DataFrame:
    """Draw a campaign, one of its ads, an event type and a new user for each arrival."""
    key, seq = F.lit(draw_key), F.col("seq")
    c = F.least(F.floor(uniform(key, "campaign", seq) * campaigns), F.lit(campaigns - 1)).cast("long")
    a = F.least(F.floor(uniform(key, "ad", seq) * ads_per_campaign), F.lit(ads_per_campaign - 1)).cast("long")
    u = uniform(key, "type", seq)
    kind = (F.when(u < F.lit(view_share), F.lit("view"))
            .when(u < F.lit(view_share + click_share), F.lit("click")).otherwise(F.lit("purchase")))
    return times.select(
        "scenario_id", "seq",
        uuid_text(key, F.lit("user"), seq).alias("user_id"),
        ad_id(key, c, a).alias("ad_id"),
        campaign_id(key, c).alias("campaign_id"),
        kind.alias("event_type"),
        "event_time_ns",
        F.call_function("div", F.col("event_time_ns"), F.lit(1_000_000)).alias("insertion_time_ms"))
