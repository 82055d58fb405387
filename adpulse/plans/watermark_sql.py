"""Reference SQL (DuckDB dialect) for the watermark audit jobs, stated per record
with a direct inequality rather than the suffix minimum the Spark jobs use."""

from adpulse.plans.ctr_sql import DECODED_EVENTS_SQL

# Each occupied window closes at the first arrival of an event >= its end + 5 s.
_CLOSES = """
, timed AS (
  SELECT *, (event_time_ns // 10000000000 + 1) * 10000 AS wend_ms,
         event_time_ns // 1000000 AS event_ms, epoch_us("timestamp") AS arr_us
  FROM ev WHERE event_time_ns IS NOT NULL
), wins AS (SELECT DISTINCT wend_ms FROM timed
), closes AS (
  SELECT w.wend_ms, min(t.arr_us) AS close_us
  FROM wins w LEFT JOIN timed t ON t.event_ms >= w.wend_ms + 5000
  GROUP BY w.wend_ms
), labelled AS (
  SELECT t.*, c.close_us, coalesce(t.arr_us > c.close_us, false) AS late
  FROM timed t JOIN closes c USING (wend_ms)
)
"""

WATERMARK_AUDIT_SQL = DECODED_EVENTS_SQL + _CLOSES + """
SELECT topic, "partition", "offset", make_timestamp(wend_ms * 1000) AS window_end,
       make_timestamp(close_us) AS close_time, late,
       CASE WHEN late THEN (arr_us - close_us) // 1000 END AS lateness_ms
FROM labelled
"""

CTR_BACKFILL_SQL = DECODED_EVENTS_SQL + _CLOSES + """
, kept AS (SELECT * FROM labelled WHERE close_us IS NOT NULL AND NOT late)
SELECT campaign_id, make_timestamp((wend_ms - 10000) * 1000) AS window_start,
       make_timestamp(wend_ms * 1000) AS window_end,
       CAST(count_if(event_type = 'view') AS BIGINT) AS views,
       CAST(count_if(event_type = 'click') AS BIGINT) AS clicks,
       CASE WHEN count_if(event_type = 'view') = 0 THEN NULL
            ELSE count_if(event_type = 'click')::DOUBLE / count_if(event_type = 'view') END AS ctr,
       min(insertion_time_ms) AS min_insertion_time_ms, min(close_us) // 1000 AS close_ms
FROM kept GROUP BY campaign_id, wend_ms
"""

LATE_EVENTS_BY_WINDOW_SQL = DECODED_EVENTS_SQL + _CLOSES + """
SELECT campaign_id, make_timestamp(wend_ms * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS late_events,
       CAST(count_if(event_type = 'view') AS BIGINT) AS late_views,
       CAST(count_if(event_type = 'click') AS BIGINT) AS late_clicks,
       max((arr_us - close_us) // 1000) AS max_lateness_ms
FROM labelled WHERE late GROUP BY campaign_id, wend_ms
"""

REPLAY_LATENCY_REPORT_SQL = DECODED_EVENTS_SQL + _CLOSES + """
, kept AS (SELECT * FROM labelled WHERE close_us IS NOT NULL AND NOT late)
, per_window AS (
  SELECT min(close_us) // 1000 - min(insertion_time_ms) AS latency_ms
  FROM kept GROUP BY campaign_id, wend_ms HAVING min(insertion_time_ms) IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS sample_count, avg(latency_ms) AS mean,
       median(latency_ms)::DOUBLE AS median, coalesce(stddev_samp(latency_ms), 0.0) AS stdev,
       min(latency_ms) AS min, max(latency_ms) AS max,
       list_sort(list(latency_ms))[count(*) * 50 // 100 + 1] AS p50,
       list_sort(list(latency_ms))[count(*) * 95 // 100 + 1] AS p95,
       list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99,
       quantile_cont(latency_ms, 0.95) AS lin_p95, quantile_cont(latency_ms, 0.99) AS lin_p99
FROM per_window HAVING count(*) > 0
"""

WINDOW_CLOSE_TIMES_SQL = DECODED_EVENTS_SQL + _CLOSES + """
SELECT make_timestamp(wend_ms * 1000) AS window_end, make_timestamp(close_us) AS close_time FROM closes
"""

_KEPT_COUNTS = """
, kept AS (SELECT * FROM labelled WHERE close_us IS NOT NULL AND NOT late)
, counts AS (
  SELECT campaign_id, wend_ms, CAST(count_if(event_type = 'view') AS BIGINT) AS views,
         CAST(count_if(event_type = 'click') AS BIGINT) AS clicks, min(insertion_time_ms) AS min_ins,
         min(close_us) // 1000 AS close_ms
  FROM kept GROUP BY campaign_id, wend_ms
)
"""

RESULTS_SNAKE_SQL = DECODED_EVENTS_SQL + _CLOSES + _KEPT_COUNTS + """
SELECT campaign_id, strftime(make_timestamp(wend_ms * 1000), '%Y-%m-%d %H:%M:%S') AS window_end_time,
       views, clicks, CASE WHEN views = 0 THEN NULL ELSE clicks::DOUBLE / views END AS ctr,
       close_ms // 1000 * 1000 AS result_generation_time_ms, min_ins AS min_insertion_time_ms
FROM counts
"""

RESULTS_CAMEL_SQL = DECODED_EVENTS_SQL + _CLOSES + _KEPT_COUNTS + """
SELECT campaign_id AS "campaignId", wend_ms AS "windowEndTime", views, clicks,
       CASE WHEN views = 0 THEN 0.0 ELSE clicks::DOUBLE / views END AS ctr,
       close_ms AS "resultGenerationTimeMs", min_ins AS "minInsertionTimeMs"
FROM counts
"""
