"""Operators on small inputs built here, with hand-checked expectations."""

import json
import math

import pytest
from pyspark.sql import functions as F

from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode, latency, quantiles, results
from adpulse.operators import watermark as wm

BASE_NS = 1_700_000_000 * 10**9  # a window boundary


def _messages(spark, values):
    rows = [(None if v is None else v.encode(), "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")


def _event(campaign, kind, event_ms, insert_ms):
    return json.dumps({"user_id": "u", "ad_id": "a", "campaign_id": campaign, "event_type": kind,
                       "event_time_ns": BASE_NS + event_ms * 10**6, "insertion_time_ms": insert_ms})


def test_window_counts_and_ctr_small_case(spark):
    msgs = _messages(spark, [
        _event("A", "view", 0, 100), _event("A", "purchase", 10, 50), _event("A", "view", 4000, 4100),
        _event("A", "click", 9999, 10050), _event("A", "view", 10000, 10100), _event("B", "click", 3000, 3100),
        _event("C", "purchase", 5000, 5100)])
    events = decode.parse_events(msgs)
    base_ms = BASE_NS // 10**6
    got = {(r.campaign_id, r.window_end.timestamp() * 1000 - base_ms): r
           for r in ctr_ops.windowed_ctr(events).collect()}
    assert set(got) == {("A", 10000), ("A", 20000), ("B", 10000), ("C", 10000)}
    a1 = got[("A", 10000)]
    assert (a1.views, a1.clicks, a1.ctr, a1.min_insertion_time_ms) == (2, 1, 0.5, 50)
    a2 = got[("A", 20000)]
    assert (a2.views, a2.clicks, a2.ctr, a2.min_insertion_time_ms) == (1, 0, 0.0, 10100)
    assert got[("B", 10000)].ctr is None and got[("C", 10000)].ctr is None
    zero = {r.campaign_id: r.ctr for r in ctr_ops.windowed_ctr(events, on_zero_views="zero").collect()}
    assert zero["B"] == 0.0 and zero["C"] == 0.0


def test_nanosecond_before_boundary_stays_in_earlier_window(spark):
    msgs = _messages(spark, [json.dumps({"campaign_id": "A", "event_type": "view",
                                         "event_time_ns": BASE_NS + 9_999_999_999, "insertion_time_ms": 1})])
    row = ctr_ops.window_counts(decode.parse_events(msgs)).first()
    assert row.window_end.timestamp() == 1_700_000_010


# Made-up messages for the test: status text, scalars and malformed events.
DECODE_CASES = [
    (_event("A", "view", 0, 1), True, None),
    ("status: producer ready", False, "not one JSON object"),
    ("", False, "not one JSON object"),
    ("null", False, "not one JSON object"),
    ("42", False, "not one JSON object"),
    ("[]", False, "not one JSON object"),
    (None, False, "value is NULL"),
    (json.dumps({"campaign_id": "A", "event_time_ns": 5, "insertion_time_ms": 1, "extra": 1}), True,
     "unexpected key"),
    ('{"campaign_id": "A", "event_time_ns": "5", "insertion_time_ms": 1}', True,
     "event_time_ns is not a 64-bit integer"),
    ('{"campaign_id": "A", "event_time_ns": 5.0, "insertion_time_ms": 1}', True,
     "event_time_ns is not a 64-bit integer"),
    ('{"campaign_id": "A", "event_time_ns": 5}', True, "insertion_time_ms is not a 64-bit integer"),
    ('{"event_time_ns": 5, "insertion_time_ms": 1}', True, "campaign_id is not a string"),
    ('{"campaign_id": 7, "event_time_ns": 5, "insertion_time_ms": 1}', True, "campaign_id is not a string"),
    ('{"campaign_id": "A", "event_type": "VIEW", "event_time_ns": 5, "insertion_time_ms": 1}', True, None),
]


def test_permissive_and_strict_decoding(spark):
    msgs = _messages(spark, [c[0] for c in DECODE_CASES])
    permissive = {r.offset: r for r in decode.parse_events(msgs).collect()}
    strict = {r.offset: r for r in decode.classify_events(msgs).collect()}
    assert len(permissive) == len(DECODE_CASES)
    for i, (_, has_fields, reason) in enumerate(DECODE_CASES):
        fields = [permissive[i][f] for f in ("campaign_id", "event_time_ns", "insertion_time_ms", "event_type")]
        assert any(v is not None for v in fields) == has_fields, i
        assert strict[i].reason == reason, (i, strict[i].reason)
    assert permissive[8].event_time_ns is None and permissive[8].campaign_id == "A"
    assert permissive[12].campaign_id == "7"
    kept = decode.parse_events_strict(msgs).collect()
    assert sorted(r.offset for r in kept) == [0, 13]
    assert [r.event_type for r in kept if r.offset == 13] == ["VIEW"]


@pytest.mark.parametrize("n,index,median,linear,stdev", [
    (1, (1, 1, 1), 1, (1, 1), 0.0),
    (2, (2, 2, 2), 1.5, (1.95, 1.99), 0.707107),
    (20, (11, 20, 20), 10.5, (19.05, 19.81), 5.916080),
    (21, (11, 20, 21), 11, (20, 20.8), 6.204837),
    (100, (51, 96, 100), 50.5, (95.05, 99.01), 29.011492),
    (101, (51, 96, 100), 51, (96, 100), 29.300171),
    (200, (101, 191, 199), 100.5, (190.05, 198.01), 57.879185),
])
def test_percentile_rules_on_one_to_n(spark, n, index, median, linear, stdev):
    # Shuffled, with a NULL that must be ignored.
    rows = [(i,) for i in range(n, 0, -1)] + [(None,)]
    samples = spark.createDataFrame(rows, "latency_ms bigint")
    got = latency.latency_stats(samples, [], index=(50, 95, 99), linear=(95, 99), median=True).first()
    assert (got.p50, got.p95, got.p99) == index
    assert got.median == pytest.approx(median)
    assert (got.lin_p95, got.lin_p99) == (pytest.approx(linear[0]), pytest.approx(linear[1]))
    assert got.stdev == pytest.approx(stdev, abs=1e-6)
    assert (got.n, got.min, got.max) == (n, 1, n)


def test_ranks_cross_value_buckets_and_negatives(spark):
    width = 1 << quantiles.BUCKET_BITS
    values = [-5 * width, -3, -3, 0, 7, width - 1, width, 3 * width + 11, 3 * width + 11, 10 * width]
    samples = spark.createDataFrame([("g", v) for v in values] + [("h", 42)], "topic string, latency_ms bigint")
    ranks = {f"r{i}": (lambda i: (lambda n: F.lit(i)))(i) for i in range(len(values))}
    counts = quantiles.value_counts(samples, ["topic"], "latency_ms")
    row = quantiles.values_at_ranks(counts, ["topic"], ranks).where("topic = 'g'").first()
    assert [row[f"r{i}"] for i in range(len(values))] == sorted(values)


def test_approx_percentiles_rank_error(spark):
    import random

    rng = random.Random(7)
    values = [rng.randint(-1000, 200000) for _ in range(20000)] + [5] * 3000
    samples = spark.createDataFrame([(v,) for v in values], "latency_ms bigint")
    got = latency.approx_percentiles(samples, []).first()
    ordered = sorted(values)
    n = len(ordered)
    for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        v = got[name]
        lo = ordered.index(v) + 1
        hi = n - ordered[::-1].index(v)
        target = min(max(p * n, 1), n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_result_normalization_and_latency(spark):
    # Made-up result lines of both wire formats and console noise.
    lines = [
        '{"campaign_id":"c1","window_end_time":"2026-03-02 09:00:10","views":3,"clicks":1,"ctr":0.3333,'
        '"result_generation_time_ms":17000,"min_insertion_time_ms":1000}',
        '{"campaignId":"c2","windowEndTime":1772442010000,"views":2,"clicks":0,"ctr":0.0,'
        '"resultGenerationTimeMs":16500,"minInsertionTimeMs":1000}',
        '{"campaign_id":"c3","window_end_time":"2026-03-02 09:00:10","views":0,"clicks":0,'
        '"result_generation_time_ms":17000,"min_insertion_time_ms":0}',
        '{"campaign_id":"c4","window_end_time":"2026-03-02 09:00:20","views":1,"clicks":1,"ctr":1.0,'
        '"result_generation_time_ms":1000,"min_insertion_time_ms":1400}\r',
        "", "[warn] retrying fetch", "Processed 5 records", '{"campaign_id":"c5","views":', "﻿{}",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "offset bigint, text string")
    decoded = results.decode_results(df.where(results.is_result_line(F.col("text"))), F.col("text"), ("offset",))
    assert sorted(r.offset for r in decoded.collect()) == [0, 1, 2, 3]
    norm = {r.offset: r for r in results.normalize_results(decoded, ("offset",)).collect()}
    assert norm[1].campaign_id == "c2" and norm[1].generation_ms == 16500
    assert norm[0].window_end == norm[1].window_end
    samples = {r.offset: r.latency_ms for r in results.latency_samples(
        results.normalize_results(decoded, ("offset",)), ("offset",)).collect()}
    assert samples == {0: 16000, 1: 15500, 3: -400}
    snake = {r.offset: r.latency_ms for r in results.snake_samples(decoded, ("offset",)).collect()}
    assert snake == {0: 16000, 2: 17000, 3: -400}


def test_watermark_close_times_and_late_events(spark):
    # Arrival order differs from event order; times in ms from a window boundary.
    events = [  # (offset, event_ms, arrival_ms)
        (0, 1000, 1000), (1, 9000, 9000), (2, 14000, 14000), (3, 2000, 14500), (4, 15000, 15000),
        (5, 3000, 16000), (6, 26000, 26000), (7, 36000, 36000)]
    rows = [("t", 0, o, BASE_NS + e * 10**6, "c", "view", 1, BASE_NS // 1000 + a * 1000) for o, e, a in events]
    df = (spark.createDataFrame(rows, "topic string, partition int, offset bigint, event_time_ns bigint, "
                                      "campaign_id string, event_type string, insertion_time_ms bigint, "
                                      "arrival_us bigint")
          .withColumn("timestamp", F.timestamp_micros("arrival_us")))
    audit = {r.offset: r for r in wm.watermark_audit(df).collect()}
    base_s = BASE_NS // 10**9
    # Window [0,10) closes at the arrival of the first event >= 15 s: offset 4 at 15 s.
    assert audit[0].close_time.timestamp() == base_s + 15
    assert [o for o, r in sorted(audit.items()) if r.late] == [5]
    assert audit[5].lateness_ms == 1000
    # Window [10,20) closes with the event at 26 s; [20,30) at 36 s; [30,40) never closes.
    assert audit[2].close_time.timestamp() == base_s + 26
    assert audit[6].close_time.timestamp() == base_s + 36
    assert audit[7].close_time is None and not audit[7].late
    backfill = {r.window_end.timestamp() - base_s: r for r in wm.on_time_ctr(df).collect()}
    assert sorted(backfill) == [10, 20, 30]
    assert backfill[10].views == 3 and backfill[10].close_ms == (base_s + 15) * 1000
    late = wm.late_events_by_window(df).collect()
    assert [(r.late_events, r.max_lateness_ms) for r in late] == [(1, 1000)]
    assert math.isclose(backfill[20].ctr, 0.0)


def test_event_time_units(spark):
    from adpulse.functions.events import event_time

    row = spark.createDataFrame([(1_700_000_000_123_456_789, 1_700_000_000.5)], "ns bigint, s double").select(
        event_time("ns").alias("a"), event_time("s", "s").alias("b")).first()
    assert row.a.timestamp() == pytest.approx(1_700_000_000.123456)
    assert row.b.timestamp() == pytest.approx(1_700_000_000.5)


def test_result_messages_omit_null_fields(spark):
    from adpulse.streaming.ctr import result_messages

    rows = spark.createDataFrame(
        [("A", 1_700_000_010_000_000, 0, 2, None, 50), ("B", 1_700_000_010_000_000, 4, 1, 0.25, 60)],
        "campaign_id string, end_us bigint, views bigint, clicks bigint, ctr double, min_insertion_time_ms bigint",
    ).select("campaign_id", F.timestamp_micros("end_us").alias("window_end"), "views", "clicks", "ctr",
             "min_insertion_time_ms")
    snake = {json.loads(r.value)["campaign_id"]: json.loads(r.value)
             for r in result_messages(rows, "snake").collect()}
    assert "ctr" not in snake["A"] and snake["B"]["ctr"] == 0.25
    assert snake["A"]["window_end_time"] == "2023-11-14 22:13:30"
    assert snake["A"]["result_generation_time_ms"] % 1000 == 0
    camel = {json.loads(r.value)["campaignId"]: json.loads(r.value)
             for r in result_messages(rows, "camel").collect()}
    assert camel["A"]["windowEndTime"] == 1_700_000_010_000 and camel["B"]["minInsertionTimeMs"] == 60


def test_one_object_and_nothing_else_is_decoded(spark):
    # Messages made up for this test.
    good = ['{"ad_id": "a"}', ' {"ad_id": "a"} ', '{"ad_id": "a", "x": [1, {}]}', '{"ad_id": "a", "x": "]"}']
    bad = ['{"ad_id": "a"},{}] x', '{"ad_id": "a"},{}]', '{"ad_id": "a"},{}', '{"ad_id": "a"}]', '[{"ad_id": "a"}]', '{"ad_id": "a"', "", "[]", "]"]
    rows = spark.createDataFrame([(bytearray(t.encode()), t in good) for t in good + bad], "value binary, good boolean")
    found = decode.parse_events(rows, ("good",)).collect()
    assert len(found) == len(good + bad) and all((r.ad_id == "a") == r.good for r in found)


def test_clocks_too_far_apart_give_no_sample(spark):
    clocks = [(2**63 - 1, -5), (-2**63, 1), (7, 2)]
    rows = spark.createDataFrame([(g, i, g, i) for g, i in clocks],
                                 "generation_ms long, insertion_ms long, result_generation_time_ms long, min_insertion_time_ms long")
    assert [r.latency_ms for r in results.latency_samples(rows, ()).collect()] == [5]
    assert [r.latency_ms for r in results.snake_samples(rows, ()).collect()] == [5]
