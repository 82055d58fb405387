"""Reference SQL (DuckDB dialect) stating what the batch CTR jobs return.

Each constant runs over views named after the stored tables. Tests run it next to
the Spark job and compare the rows.
"""

# Messages decoded permissively into the six event fields (one row per message).
DECODED_EVENTS_SQL = """
WITH msg AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t FROM ad_messages
), obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t)
                 THEN CASE WHEN json_type(t) = 'OBJECT' THEN t::JSON END END AS j
  FROM msg
), ev AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE json_type(j, '$.user_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.user_id')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.user_id')::VARCHAR END AS user_id,
    CASE json_type(j, '$.ad_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.ad_id')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.ad_id')::VARCHAR END AS ad_id,
    CASE json_type(j, '$.campaign_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.campaign_id')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.campaign_id')::VARCHAR END AS campaign_id,
    CASE json_type(j, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_type')
         WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_type')::VARCHAR END AS event_type,
    CASE WHEN json_type(j, '$.event_time_ns') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.event_time_ns') AS BIGINT) END AS event_time_ns,
    CASE WHEN json_type(j, '$.insertion_time_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.insertion_time_ms') AS BIGINT) END AS insertion_time_ms,
    j IS NOT NULL AS is_object,
    CASE WHEN j IS NOT NULL THEN json_keys(j) END AS keys,
    json_type(j, '$.campaign_id') AS campaign_type,
    t AS value_text
  FROM obj
)
"""

PARSE_EVENTS_SQL = DECODED_EVENTS_SQL + """
SELECT topic, "partition", "offset", user_id, ad_id, campaign_id, event_type, event_time_ns,
       insertion_time_ms, make_timestamp(event_time_ns // 1000) AS event_time
FROM ev
"""

# Strict validity: one object, no foreign keys, string campaign, integer clocks.
STRICT_REASON_SQL = """
CASE WHEN value_text IS NULL THEN 'value is NULL'
     WHEN NOT is_object THEN 'not one JSON object'
     WHEN NOT list_has_all(['user_id', 'ad_id', 'campaign_id', 'event_type', 'event_time_ns',
          'insertion_time_ms'], keys) THEN 'unexpected key'
     WHEN coalesce(campaign_type, '') <> 'VARCHAR' THEN 'campaign_id is not a string'
     WHEN event_time_ns IS NULL THEN 'event_time_ns is not a 64-bit integer'
     WHEN insertion_time_ms IS NULL THEN 'insertion_time_ms is not a 64-bit integer'
END
"""

PARSE_EVENTS_STRICT_SQL = DECODED_EVENTS_SQL + """
SELECT topic, "partition", "offset", user_id, ad_id, campaign_id, event_type, event_time_ns,
       insertion_time_ms, make_timestamp(event_time_ns // 1000) AS event_time
FROM ev WHERE (""" + STRICT_REASON_SQL + """) IS NULL
"""

INGEST_QUARANTINE_SQL = DECODED_EVENTS_SQL + """
SELECT topic, "partition", "offset", value_text AS value, reason FROM (
  SELECT *, """ + STRICT_REASON_SQL + """ AS reason FROM ev
) WHERE reason IS NOT NULL
"""

# 10-second windows, integer arithmetic on nanoseconds.
_WINDOWED = """
, w AS (
  SELECT campaign_id, event_type, insertion_time_ms,
         event_time_ns - (event_time_ns % 10000000000 + 10000000000) % 10000000000 AS start_ns
  FROM ev WHERE event_time_ns IS NOT NULL
), counts AS (
  SELECT campaign_id, make_timestamp(start_ns // 1000) AS window_start,
         make_timestamp(start_ns // 1000 + 10000000) AS window_end,
         CAST(count_if(event_type = 'view') AS BIGINT) AS views,
         CAST(count_if(event_type = 'click') AS BIGINT) AS clicks,
         min(insertion_time_ms) AS min_insertion_time_ms
  FROM w GROUP BY campaign_id, start_ns
)
"""

WINDOW_COUNTS_SQL = DECODED_EVENTS_SQL + _WINDOWED + """
SELECT campaign_id, window_start, window_end, views, clicks, min_insertion_time_ms FROM counts
"""

WINDOWED_CTR_SQL = DECODED_EVENTS_SQL + _WINDOWED + """
SELECT campaign_id, window_start, window_end, views, clicks,
       CASE WHEN views = 0 THEN NULL ELSE clicks::DOUBLE / views END AS ctr, min_insertion_time_ms
FROM counts
"""

WINDOWED_CTR_ZERO_SQL = DECODED_EVENTS_SQL + _WINDOWED + """
SELECT campaign_id, window_start, window_end, views, clicks,
       CASE WHEN views = 0 THEN 0.0 ELSE clicks::DOUBLE / views END AS ctr, min_insertion_time_ms
FROM counts
"""

# Each window counted over all messages, and over those that pass strict validation.
ENGINE_SWITCH_CHECK_SQL = DECODED_EVENTS_SQL + """
, e AS (
  SELECT campaign_id, event_type, (""" + STRICT_REASON_SQL + """) IS NULL AS kept,
         event_time_ns - (event_time_ns % 10000000000 + 10000000000) % 10000000000 AS start_ns
  FROM ev WHERE event_time_ns IS NOT NULL
), c AS (
  SELECT campaign_id, make_timestamp(start_ns // 1000 + 10000000) AS window_end, count(*) AS le,
         count(*) FILTER (event_type = 'view') AS lv, count(*) FILTER (event_type = 'click') AS lc, count(*) FILTER (kept) AS se,
         count(*) FILTER (kept AND event_type = 'view') AS sv, count(*) FILTER (kept AND event_type = 'click') AS sc
  FROM e GROUP BY campaign_id, start_ns
)
SELECT campaign_id, window_end, le, lv, lc, CASE WHEN lv > 0 THEN lc / lv END, se, sv, sc,
       CASE WHEN se = 0 THEN NULL WHEN sv = 0 THEN 0.0 ELSE sc / sv END,
       CASE WHEN se = 0 THEN 'missing' WHEN sv <> lv OR sc <> lc THEN 'differ' ELSE 'equal' END
FROM c
"""
