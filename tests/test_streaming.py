"""Streaming CTR jobs meet the stream bounds over the stored topic."""

import datetime as dt

import pytest
from tests.conftest import duck, tables_dir
from tests.stream_bounds import stream_bounds

EPOCH = dt.datetime(1970, 1, 1)


def _ms(ts):
    return int((ts - EPOCH).total_seconds() * 1000)


@pytest.fixture(scope="module")
def bounds():
    return stream_bounds(duck(tables_dir("sf0.01")))


LATENCY_MINUTE_BOUNDS = """
WITH s AS (""" + "{samples}" + """)
"""


# Each event once, at its first arrival, for the campaign that the catalogue gives its ad.
TRUSTED_MESSAGES = """
CREATE TABLE trusted AS
WITH inputs AS (SELECT * FROM ad_messages UNION ALL SELECT * FROM regional_messages),
firsts AS (SELECT value, any_value(topic) AS topic, any_value("partition") AS "partition", any_value("offset") AS "offset",
                  min("timestamp") AS "timestamp" FROM inputs WHERE value IS NOT NULL GROUP BY value),
objects AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM firsts)
SELECT encode(json_merge_patch(j, json_object('campaign_id', coalesce(c.campaign_id, 'unknown')))::VARCHAR) AS value, o.* EXCLUDE (value, j)
FROM objects o LEFT JOIN ad_catalog c ON c.ad_id = json_extract_string(j, '$.ad_id') WHERE json_type(j) = 'OBJECT'
"""


def test_ads_are_numbered_without_gaps(spark):
    from adpulse.streaming.live import numbered

    catalog = spark.read.parquet(f"{tables_dir('sf0.001')}/ad_catalog.parquet")
    assert sorted(r.ad_no for r in numbered(catalog).collect()) == list(range(catalog.count()))
