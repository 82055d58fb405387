"""Reference SQL (DuckDB dialect) for the latency analytics jobs."""

# Decode the fields of both wire formats from a relation ``src`` with text ``t``.
_DECODE = """
SELECT *,
  CASE WHEN json_type(j, '$.campaign_id') = 'VARCHAR' THEN json_extract_string(j, '$.campaign_id') END AS campaign_id,
  CASE WHEN json_type(j, '$.window_end_time') = 'VARCHAR' THEN json_extract_string(j, '$.window_end_time') END
    AS window_end_time,
  CASE WHEN json_type(j, '$.views') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.views') AS BIGINT) END
    AS views,
  CASE WHEN json_type(j, '$.clicks') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.clicks') AS BIGINT) END
    AS clicks,
  CASE WHEN json_type(j, '$.ctr') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.ctr')::DOUBLE END AS ctr,
  CASE WHEN json_type(j, '$.result_generation_time_ms') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.result_generation_time_ms') AS BIGINT) END AS result_generation_time_ms,
  CASE WHEN json_type(j, '$.min_insertion_time_ms') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.min_insertion_time_ms') AS BIGINT) END AS min_insertion_time_ms,
  CASE WHEN json_type(j, '$.campaignId') = 'VARCHAR' THEN json_extract_string(j, '$.campaignId') END AS "campaignId",
  CASE WHEN json_type(j, '$.windowEndTime') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.windowEndTime') AS BIGINT) END AS "windowEndTime",
  CASE WHEN json_type(j, '$.resultGenerationTimeMs') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.resultGenerationTimeMs') AS BIGINT) END AS "resultGenerationTimeMs",
  CASE WHEN json_type(j, '$.minInsertionTimeMs') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.minInsertionTimeMs') AS BIGINT) END AS "minInsertionTimeMs"
FROM (SELECT *, t::JSON AS j FROM src WHERE keep)
"""

_IS_OBJECT = "CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END"
_NOT_NOISE = ("t IS NOT NULL AND NOT regexp_matches(t, '^\\s*$') AND NOT starts_with(t, '[') "
              "AND NOT contains(t, 'Processed')")

# Result messages with console noise and non-objects skipped, decoded.
RESULT_RECORDS_SQL = """
WITH src AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t,
         coalesce(""" + _NOT_NOISE + """ AND """ + _IS_OBJECT + """, false) AS keep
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
), samples AS (
  SELECT *, generation_ms - insertion_ms AS latency_ms FROM norm
  WHERE nullif(generation_ms, 0) IS NOT NULL AND nullif(insertion_ms, 0) IS NOT NULL
)
"""

NORMALIZE_RESULTS_SQL = RESULT_RECORDS_SQL + """
SELECT topic, "partition", "offset", campaign_id, window_end, views, clicks, ctr, generation_ms, insertion_ms
FROM norm
"""

RESULT_LATENCY_SQL = RESULT_RECORDS_SQL + """
SELECT topic, "partition", "offset", window_end, latency_ms FROM samples
"""

LATENCY_MOMENTS_SQL = RESULT_RECORDS_SQL + """
SELECT topic, CAST(count(*) AS BIGINT) AS sample_count, avg(latency_ms) AS mean, median(latency_ms)::DOUBLE AS median,
       coalesce(stddev_samp(latency_ms), 0.0) AS stdev, min(latency_ms) AS min, max(latency_ms) AS max
FROM samples GROUP BY topic
"""

PERCENTILES_INDEX_SQL = RESULT_RECORDS_SQL + """
SELECT topic, CAST(count(*) AS BIGINT) AS sample_count,
       list_sort(list(latency_ms))[count(*) * 50 // 100 + 1] AS p50,
       list_sort(list(latency_ms))[count(*) * 95 // 100 + 1] AS p95,
       list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99
FROM samples GROUP BY topic
"""

PERCENTILES_LINEAR_SQL = RESULT_RECORDS_SQL + """
SELECT topic, CAST(count(*) AS BIGINT) AS sample_count, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
FROM samples GROUP BY topic
"""

LATENCY_BY_MINUTE_SQL = RESULT_RECORDS_SQL + """
SELECT topic, date_trunc('minute', make_timestamp(generation_ms * 1000)) AS minute,
       CAST(count(*) AS BIGINT) AS sample_count, avg(latency_ms) AS mean,
       list_sort(list(latency_ms))[count(*) * 50 // 100 + 1] AS p50,
       list_sort(list(latency_ms))[count(*) * 95 // 100 + 1] AS p95,
       list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99
FROM samples GROUP BY ALL
"""

LATENCY_REPORT_BASIC_SQL = RESULT_RECORDS_SQL + """
SELECT topic, CAST(count(*) AS BIGINT) AS count, avg(latency_ms) AS mean,
       list_sort(list(latency_ms))[count(*) // 2 + 1] AS median,
       list_sort(list(latency_ms))[count(*) * 95 // 100 + 1] AS p95,
       list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99,
       min(latency_ms) AS min, max(latency_ms) AS max
FROM samples GROUP BY topic
"""

# Snake records among all JSON objects (no console-noise filter), in message order.
_SNAKE_RECORDS = """
WITH src AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t,
         coalesce(t IS NOT NULL AND """ + _IS_OBJECT + """, false) AS keep
  FROM result_messages
), rec AS (""" + _DECODE + """
), snake AS (
  SELECT *, result_generation_time_ms - min_insertion_time_ms AS latency_ms FROM rec
  WHERE result_generation_time_ms IS NOT NULL AND min_insertion_time_ms IS NOT NULL
)
"""

LATENCY_TRACE_SQL = _SNAKE_RECORDS + """
SELECT topic, "partition", "offset", window_end_time, latency_ms, round(ctr, 4) AS ctr FROM snake
"""

LATENCY_ANALYZER_REPORT_SQL = _SNAKE_RECORDS + """
, head AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS rn
                 FROM snake) WHERE rn <= 100
)
SELECT topic, CAST(count(*) AS BIGINT) AS count, avg(latency_ms) AS mean, median(latency_ms)::DOUBLE AS median,
       quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99,
       min(latency_ms) AS min, max(latency_ms) AS max
FROM head GROUP BY topic
"""

# Captured lines: each (file, line) once, decoded.
_CAPTURE = """
WITH once AS (SELECT DISTINCT file_name, line_no, line FROM capture_lines
), src AS (
  SELECT file_name, line_no, line AS t, coalesce({keep}, false) AS keep FROM once
), rec AS (""" + _DECODE + """
)
"""

CLEAN_RESULT_LINES_SQL = _CAPTURE.format(keep=_NOT_NOISE + " AND " + _IS_OBJECT) + """
SELECT file_name, line_no, campaign_id, window_end_time, views, clicks, ctr, result_generation_time_ms,
       min_insertion_time_ms, "campaignId", "windowEndTime", "resultGenerationTimeMs", "minInsertionTimeMs"
FROM rec
"""

LATENCY_REPORT_LINEAR_SQL = _CAPTURE.format(
    keep="t IS NOT NULL AND NOT regexp_matches(t, '^\\s*$') AND " + _IS_OBJECT) + """
, snake AS (
  SELECT file_name, result_generation_time_ms - min_insertion_time_ms AS latency_ms FROM rec
  WHERE result_generation_time_ms IS NOT NULL AND min_insertion_time_ms IS NOT NULL
)
SELECT file_name, CAST(count(*) AS BIGINT) AS count, avg(latency_ms) AS mean, median(latency_ms)::DOUBLE AS median,
       quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
FROM snake GROUP BY file_name
"""

LATENCY_ANALYZER_TRACE_SQL = _SNAKE_RECORDS + """
SELECT topic, CAST(rn - 1 AS INTEGER) AS sample_no, "partition", "offset", window_end_time, latency_ms,
       round(ctr, 4) AS ctr
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS rn FROM snake)
WHERE rn <= 100
"""

LATENCY_BUDGET_SQL = RESULT_RECORDS_SQL + """
SELECT topic, CAST(count(*) AS BIGINT) AS sample_count, avg(latency_ms) AS mean_latency,
       avg(epoch_ms(window_end) - insertion_ms) AS mean_window,
       avg(generation_ms - epoch_ms(window_end) - 5000) AS mean_processing,
       count_if(latency_ms < 15000)::BIGINT AS below, count_if(latency_ms BETWEEN 15000 AND 20000)::BIGINT AS expected,
       count_if(latency_ms > 20000)::BIGINT AS above
FROM samples WHERE window_end IS NOT NULL GROUP BY topic
"""
