"""Reference SQL (DuckDB dialect) for saved and computed latency reports."""

from adpulse.plans.latency_sql import RESULT_RECORDS_SQL

REPORT_SUMMARY_SQL = """
WITH docs AS (
  SELECT file_name, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS j
  FROM saved_reports
), vals AS (
  SELECT file_name,
         CASE WHEN json_type(j, '$.sample_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.sample_count') AS BIGINT) END AS n,
         CASE WHEN json_type(j, '$.latency_ms.mean') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract_string(j, '$.latency_ms.mean')::DOUBLE END AS mean,
         CASE WHEN json_type(j, '$.latency_ms.p99') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract_string(j, '$.latency_ms.p99')::DOUBLE END AS p99
  FROM docs
)
SELECT file_name,
       CASE WHEN n IS NOT NULL AND mean IS NOT NULL AND p99 IS NOT NULL THEN n END AS samples,
       CASE WHEN n IS NOT NULL AND mean IS NOT NULL AND p99 IS NOT NULL THEN mean END AS mean,
       CASE WHEN n IS NOT NULL AND mean IS NOT NULL AND p99 IS NOT NULL THEN p99 END AS p99,
       n IS NOT NULL AND mean IS NOT NULL AND p99 IS NOT NULL AS readable
FROM vals
"""

# The nested report's statistics over each topic's first 1000 messages (the run clock,
# which has no fixed value, is left out).
FULL_REPORT_STATS_SQL = """
WITH head AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS rn
                 FROM result_messages) WHERE rn <= 1000
), src AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t,
         coalesce(t IS NOT NULL AND NOT regexp_matches(t, '^\\s*$') AND NOT starts_with(t, '[')
                  AND NOT contains(t, 'Processed')
                  AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END, false) AS keep
  FROM head
), rec AS (
  SELECT *,
    CASE WHEN json_type(j, '$.window_end_time') = 'VARCHAR' THEN json_extract_string(j, '$.window_end_time') END
      AS window_end_time,
    CASE WHEN json_type(j, '$.windowEndTime') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.windowEndTime') AS BIGINT) END AS "windowEndTime",
    coalesce(nullif(CASE WHEN json_type(j, '$.result_generation_time_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.result_generation_time_ms') AS BIGINT) END, 0),
         CASE WHEN json_type(j, '$.resultGenerationTimeMs') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.resultGenerationTimeMs') AS BIGINT) END) AS gen,
    coalesce(nullif(CASE WHEN json_type(j, '$.min_insertion_time_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.min_insertion_time_ms') AS BIGINT) END, 0),
         CASE WHEN json_type(j, '$.minInsertionTimeMs') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.minInsertionTimeMs') AS BIGINT) END) AS ins
  FROM (SELECT *, t::JSON AS j FROM src WHERE keep)
), samples AS (
  SELECT topic, gen - ins AS latency_ms,
         coalesce(CASE WHEN window_end_time <> '' THEN try_strptime(window_end_time, '%Y-%m-%d %H:%M:%S') END,
                  make_timestamp("windowEndTime" * 1000)) AS window_end
  FROM rec WHERE nullif(gen, 0) IS NOT NULL AND nullif(ins, 0) IS NOT NULL
)
SELECT topic, CAST(count(*) AS BIGINT) AS sample_count,
       CAST(CASE WHEN count(DISTINCT window_end) > 0 THEN count(DISTINCT window_end) ELSE count(*) END AS BIGINT)
         AS window_count,
       avg(latency_ms) AS mean, median(latency_ms)::DOUBLE AS median, coalesce(stddev_samp(latency_ms), 0.0) AS stdev,
       min(latency_ms) AS min, max(latency_ms) AS max,
       list_sort(list(latency_ms))[count(*) * 50 // 100 + 1] AS p50,
       list_sort(list(latency_ms))[count(*) * 95 // 100 + 1] AS p95,
       list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99,
       CAST(45 AS BIGINT) AS collection_duration_s
FROM samples GROUP BY topic
"""

ENGINE_COMPARISON_SQL = "WITH reports AS (" + REPORT_SUMMARY_SQL + """), named AS (
  SELECT *, regexp_extract(file_name, '^(?:.*/)?([^/]+)_(spark|flink)(?:_[0-9]+)?\\.json$', ['load', 'engine'], 's') AS part
  FROM reports WHERE readable AND samples > 0
), own AS (
  SELECT part.load AS load, samples, mean, p99, part.engine = 'spark' AS spark FROM named WHERE part.engine <> ''
), sides AS (
  SELECT load, count_if(spark)::BIGINT AS spark_reports, coalesce(sum(samples) FILTER (spark), 0)::BIGINT AS spark_samples,
         sum(mean * samples) FILTER (spark) / sum(samples) FILTER (spark) AS spark_mean, max(p99) FILTER (spark) AS spark_worst_p99,
         count_if(NOT spark)::BIGINT AS flink_reports, coalesce(sum(samples) FILTER (NOT spark), 0)::BIGINT AS flink_samples,
         sum(mean * samples) FILTER (NOT spark) / sum(samples) FILTER (NOT spark) AS flink_mean, max(p99) FILTER (NOT spark) AS flink_worst_p99
  FROM own GROUP BY load
)
SELECT *, CASE WHEN spark_mean <> 0 THEN flink_mean / spark_mean END AS mean_ratio FROM sides
"""

# Runs of a result topic, split where no result was generated for over 30 s.
RUN_LATENCY_REPORT_SQL = RESULT_RECORDS_SQL + """
, starts AS (
  SELECT topic, generation_ms, insertion_ms, latency_ms,
         coalesce(generation_ms - lag(generation_ms) OVER (PARTITION BY topic ORDER BY generation_ms) > 30000, true) AS apart
  FROM samples
), numbered AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY topic ORDER BY generation_ms) AS run FROM starts
), runs AS (
  SELECT topic, run, min(generation_ms) AS start_ms, max(generation_ms) AS end_ms FROM numbered GROUP BY topic, run
), earlier AS (
  SELECT *, lag(end_ms) OVER (PARTITION BY topic ORDER BY run) AS ended_before FROM runs
), marked AS (
  SELECT topic, run, start_ms, end_ms, coalesce(insertion_ms <= ended_before, false) AS carried, latency_ms
  FROM numbered JOIN earlier USING (topic, run)
), r AS (
  SELECT topic, run, start_ms, end_ms, count(*) FILTER (carried) AS carried, count(*) FILTER (NOT carried) AS n,
         avg(latency_ms) FILTER (NOT carried) AS mean, list_sort(list(latency_ms) FILTER (NOT carried)) AS l
  FROM marked GROUP BY ALL
)
SELECT topic, run::BIGINT, start_ms, end_ms, carried, n, mean, l[1], l[n], l[n * 50 // 100 + 1], l[n * 95 // 100 + 1], l[n * 99 // 100 + 1]
FROM r
"""
