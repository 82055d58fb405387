"""Synthetic loads: sizes, mixes and repeatability."""

import math
import re

from pyspark.sql import functions as F

from adpulse.operators import synth
from adpulse.plans import loads
from tests.conftest import tables_dir

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_catalog_shape_and_repeatability(spark):
    scenarios = spark.read.parquet(f"{tables_dir('sf0.001')}/load_scenarios.parquet")
    cat = loads.gen_catalog(spark, tables_dir("sf0.001"))
    rows = cat.collect()
    params = {s.scenario_id: s for s in scenarios.collect()}
    for sid, s in params.items():
        mine = [r for r in rows if r.scenario_id == sid]
        assert len({r.ad_id for r in mine}) == s.campaigns * s.ads_per_campaign == len(mine)
        assert len({r.campaign_id for r in mine}) == s.campaigns
    assert all(UUID.match(r.ad_id) and UUID.match(r.campaign_id) for r in rows)
    again = synth.catalog(scenarios.repartition(5)).collect()
    assert sorted(again) == sorted(rows)


def _check_counts(n, expected):
    assert abs(n - expected) <= 4 * math.sqrt(expected) + 1, (n, expected)


def test_steady_arrivals_and_mix(spark):
    times = synth.arrivals(spark, 1, 42, 60, 500.0)
    ev = synth.ad_events(times, 42, 5, 20, 0.9, 0.08)
    n = ev.count()
    _check_counts(n, 500 * 60)
    seqs = ev.select(F.min("seq"), F.max("seq")).first()
    assert seqs[0] == 0 and seqs[1] == n - 1
    mix = {r.event_type: r["count"] for r in ev.groupBy("event_type").count().collect()}
    for kind, share in (("view", 0.9), ("click", 0.08), ("purchase", 0.02)):
        assert abs(mix.get(kind, 0) - n * share) <= 4 * math.sqrt(n * share * (1 - share))
    ordered = ev.orderBy("seq").select("event_time_ns").collect()
    assert all(a[0] <= b[0] for a, b in zip(ordered, ordered[1:]))
    assert ev.where(F.col("insertion_time_ms") != F.expr("event_time_ns div 1000000")).count() == 0


def test_alternating_rates_per_interval(spark):
    times = synth.arrivals(spark, 2, 7, 120, 100.0, 1000.0, 30)
    start = synth.DEFAULT_START_MS * 1_000_000
    per = {r[0]: r[1] for r in times.groupBy(((F.col("event_time_ns") - start) / 30e9).cast("int")).count().collect()}
    for interval, rate in ((0, 100), (1, 1000), (2, 100), (3, 1000)):
        _check_counts(per.get(interval, 0), rate * 30)


def test_same_rows_at_any_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = synth.ad_events(synth.arrivals(spark, 3, 99, 20, 300.0), 99, 4, 10, 0.9, 0.09).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = synth.ad_events(synth.arrivals(spark, 3, 99, 20, 300.0), 99, 4, 10, 0.9, 0.09).collect()
    assert sorted(a) == sorted(b)
    c = synth.ad_events(synth.arrivals(spark, 3, 98, 20, 300.0), 98, 4, 10, 0.9, 0.09).limit(5).collect()
    assert {r.user_id for r in c}.isdisjoint({r.user_id for r in a})
