"""Reference SQL (DuckDB dialect) for the whole-topic jobs."""

from adpulse.plans.ctr_sql import DECODED_EVENTS_SQL
from adpulse.plans.latency_sql import _DECODE

_ALL = """
WITH allmsg AS (
  SELECT value, topic, "partition", "offset", "timestamp" FROM ad_messages
  UNION ALL
  SELECT value, topic, "partition", "offset", "timestamp" FROM result_messages
)
"""

TOPIC_SNAPSHOT_SQL = """
SELECT value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp" FROM result_messages
"""

TOPIC_PREVIEW_SQL = _ALL + """
SELECT topic, CAST(rn - 1 AS INTEGER) AS msg_no, "partition", "offset", decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS rn FROM allmsg
) WHERE rn <= 5
"""

DUPLICATE_MESSAGES_SQL = _ALL + """
SELECT topic, decode(value) AS value, CAST(count(*) AS BIGINT) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS span_ms
FROM allmsg WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""

LOAD_PROFILE_SQL = _ALL + """
SELECT topic, "partition", make_timestamp(epoch_us("timestamp") // 1000000 * 1000000) AS second,
       CAST(count(*) AS BIGINT) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM allmsg GROUP BY ALL
"""

_DECODED_NONEMPTY = DECODED_EVENTS_SQL + """
, nonempty AS (
  SELECT * FROM ev WHERE coalesce(user_id, ad_id, campaign_id, event_type, CAST(event_time_ns AS VARCHAR),
                                  CAST(insertion_time_ms AS VARCHAR)) IS NOT NULL
)
"""

EVENT_MIX_PROFILE_SQL = _DECODED_NONEMPTY + """
SELECT campaign_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(event_type = 'view') AS BIGINT) AS views,
       CAST(count_if(event_type = 'click') AS BIGINT) AS clicks,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) - count_if(event_type = 'view') - count_if(event_type = 'click')
            - count_if(event_type = 'purchase') AS BIGINT) AS other,
       count_if(event_type = 'click') / count(*) AS click_share
FROM nonempty GROUP BY campaign_id
"""

CATALOG_CHECK_SQL = _DECODED_NONEMPTY + """
, ads AS (SELECT ad_id, any_value(campaign_id) AS owner FROM ad_catalog GROUP BY ad_id)
SELECT * FROM (
  SELECT topic, "partition", "offset", n.campaign_id, n.ad_id,
         CASE WHEN n.campaign_id IS NULL OR n.ad_id IS NULL THEN 'missing'
              WHEN a.owner IS NULL THEN 'unknown_ad'
              WHEN a.owner <> n.campaign_id THEN 'wrong_campaign' END AS status
  FROM nonempty n LEFT JOIN ads a ON n.ad_id = a.ad_id
) WHERE status IS NOT NULL
"""

_RESULT_OBJECTS = """
WITH src AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t,
         coalesce(t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END, false) AS keep
  FROM result_messages
), rec AS (""" + _DECODE + """
), norm AS (
  SELECT topic, "partition", "offset", "timestamp",
    coalesce(nullif(campaign_id, ''), "campaignId") AS campaign_id,
    coalesce(CASE WHEN window_end_time <> '' THEN try_strptime(window_end_time, '%Y-%m-%d %H:%M:%S') END,
             make_timestamp("windowEndTime" * 1000)) AS window_end,
    views, clicks, ctr,
    coalesce(nullif(result_generation_time_ms, 0), "resultGenerationTimeMs") AS generation_ms,
    coalesce(nullif(min_insertion_time_ms, 0), "minInsertionTimeMs") AS insertion_ms
  FROM rec
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY topic, campaign_id, window_end
                               ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY topic, campaign_id, window_end) AS copies
  FROM norm WHERE campaign_id IS NOT NULL AND window_end IS NOT NULL
)
"""

RESULT_DEDUP_SQL = _RESULT_OBJECTS + """
SELECT topic, campaign_id, window_end, views, clicks, ctr, generation_ms, insertion_ms, CAST(copies AS BIGINT) AS copies
FROM firsts WHERE rn = 1
"""

ENGINE_RESULT_DIFF_SQL = _RESULT_OBJECTS + """
, s AS (SELECT * FROM firsts WHERE rn = 1 AND topic = 'ctr-results-spark')
, f AS (SELECT * FROM firsts WHERE rn = 1 AND topic = 'ctr-results-flink')
SELECT coalesce(s.campaign_id, f.campaign_id) AS campaign_id, coalesce(s.window_end, f.window_end) AS window_end,
       s.views AS spark_views, s.clicks AS spark_clicks, f.views AS flink_views, f.clicks AS flink_clicks,
       CASE WHEN f.campaign_id IS NULL THEN 'spark_only' WHEN s.campaign_id IS NULL THEN 'flink_only'
            WHEN s.views IS NOT DISTINCT FROM f.views AND s.clicks IS NOT DISTINCT FROM f.clicks THEN 'equal'
            ELSE 'differ' END AS status
FROM s FULL OUTER JOIN f ON s.campaign_id = f.campaign_id AND s.window_end = f.window_end
"""

JSONL_SCAN_SQL = """
SELECT file_name, regexp_replace(line, '\\r$', '') AS line
FROM (SELECT DISTINCT file_name, line_no, line FROM capture_lines)
"""

# Streaming the input topic from the earliest offset delivers every message once, unchanged.
STREAM_SOURCE_SQL = """
SELECT value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp" FROM ad_messages
"""

# The capture archive holds every non-NULL result message once, as text.
TOPIC_CAPTURE_SQL = """
SELECT topic, decode(value) AS value FROM result_messages WHERE value IS NOT NULL
"""

AD_PERFORMANCE_SQL = DECODED_EVENTS_SQL + """
SELECT c.campaign_id, c.ad_id, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users,
       CASE WHEN count(*) FILTER (event_type = 'view') > 0 THEN count(*) FILTER (event_type = 'click') / count(*) FILTER (event_type = 'view') END AS ctr
FROM ad_catalog c LEFT JOIN ev USING (ad_id) GROUP BY c.campaign_id, c.ad_id
"""

# Pauses of over a second between a partition's messages, and its events of that time that came over 5 s late.
PARTITION_SILENCES_SQL = DECODED_EVENTS_SQL.replace(
    "FROM ad_messages", "FROM (SELECT * FROM ad_messages UNION ALL SELECT * FROM regional_messages)") + """
, t AS (SELECT topic, "partition", epoch_us("timestamp") AS at_us, event_time_ns // 1000 AS event_us FROM ev
), pauses AS (
  SELECT topic, "partition", at_us AS since, lead(at_us) OVER (PARTITION BY topic, "partition" ORDER BY at_us) AS until FROM t
), silent AS (
  SELECT * FROM pauses WHERE coalesce(until, (SELECT max(at_us) FROM t)) - since > 1000000
)
SELECT topic, "partition", make_timestamp(since), make_timestamp(until),
       (SELECT count(*) FROM t WHERE t.topic = silent.topic AND t."partition" = silent."partition"
          AND event_us >= since AND event_us < until AND at_us - event_us > 5000000)
FROM silent
"""
