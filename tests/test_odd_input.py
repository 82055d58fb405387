"""Messages that are nearly right, and numbers at the ends of their range. All of them are made up here."""

import json

import pytest

from adpulse.functions.events import interval_ms
from adpulse.operators import ctr, decode, results
from adpulse.operators.watermark import watermark_audit

EVENT = {"user_id": "u", "ad_id": "a", "campaign_id": "c", "event_type": "view", "event_time_ns": 10**18, "insertion_time_ms": 1}
GOOD = json.dumps(EVENT)


def messages(spark, values):
    rows = [(v if v is None or isinstance(v, bytes) else v.encode(), "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").selectExpr(
        "*", "timestamp_seconds(1000000000 + offset) AS timestamp")


@pytest.mark.parametrize("parse", [decode.parse_events, decode.parse_events_strict])
def test_only_one_json_object_is_an_event(spark, parse):
    bad = [f"{GOOD} xyz", GOOD + GOOD, f"{GOOD},{GOOD}", f"{GOOD}] x", GOOD.replace('"', "'"), GOOD[:-1], "null", "42", None,
           GOOD.encode().replace(b'"u"', b'"\xff"')]
    found = parse(messages(spark, [GOOD, f"  {GOOD}\n", *bad])).where("campaign_id is not null")
    assert sorted(r.offset for r in found.collect()) == [0, 1]


def test_event_times_at_both_ends_of_a_long(spark):
    ends = [json.dumps(EVENT | {"event_time_ns": t}) for t in (-2**63, 2**63 - 1, 0, -1)]
    events = decode.parse_events(messages(spark, ends))
    assert ctr.window_counts(events).count() == 4
    assert watermark_audit(events).count() == 4


def test_window_end_in_the_wrong_unit_is_missing(spark):
    text = json.dumps({"campaignId": "c", "windowEndTime": 1_772_442_000_000_000_000, "views": 1, "clicks": 0, "ctr": 0.0})
    rows = messages(spark, [text]).selectExpr("offset", "cast(value AS string) AS text")
    row = results.normalize_results(results.decode_results(rows, rows.text, ("offset",)), ("offset",)).first()
    assert row.window_end is None and row.views == 1


def test_intervals():
    assert [interval_ms(x) for x in ("100 ms", "5 s", "2 minutes", "1 hour", 7)] == [100, 5000, 120_000, 3_600_000, 7]
