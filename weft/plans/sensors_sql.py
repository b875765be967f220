"""Reference SQL (DuckDB dialect) for the sensor reports, over the input tables registered as
views under their own names. It re-derives the cleaning rules from the raw CSV lines."""

# Cleaned readings, the kept reading per key and the timed reading table.
SENSOR_READINGS_CTE = r"""
WITH cleaned AS (
  SELECT line_id, file_name, line,
         replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS c
  FROM sensor_lines
), fields AS (
  SELECT *, string_split(regexp_replace(c, ',+$', ''), ',') AS f FROM cleaned
), classified AS (
  SELECT *, CASE WHEN c = '' THEN 'blank'
                 WHEN contains(f[1], 'id') THEN 'header'
                 WHEN len(f) < 6 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'bad_value'
                 ELSE 'valid' END AS status
  FROM fields
), readings AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         CAST(f[2] AS DOUBLE) AS value, f[3] AS date_time, f[6] AS point_id,
         f[6] || '-QL-' || f[3] AS row_key
  FROM classified WHERE status = 'valid'
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY id IS NOT NULL, id, value) AS rn
    FROM readings) WHERE rn = 1
), timed AS (
  SELECT point_id, value,
         CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_STRPTIME(replace(date_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM kept
), reading_table AS (
  SELECT point_id, ts, min(value) AS value FROM timed WHERE ts IS NOT NULL GROUP BY point_id, ts
)
"""

PARSED_SENSOR_CSV_SQL = SENSOR_READINGS_CTE + """
SELECT line_id, id, value, date_time, point_id FROM readings
"""

SENSOR_BAD_LINES_SQL = SENSOR_READINGS_CTE + """
SELECT line_id, file_name, line, status AS reason FROM classified
WHERE status IN ('too_few_fields', 'bad_value')
"""

IMPORTED_SENSOR_STORE_SQL = SENSOR_READINGS_CTE + """
SELECT row_key, point_id, date_time, value FROM kept
UNION ALL
SELECT row_key, point_id, date_time, value FROM sensor_store
WHERE row_key NOT IN (SELECT row_key FROM kept)
"""

SENSOR_DUPLICATES_SQL = SENSOR_READINGS_CTE + """
SELECT r.row_key, count(*) AS n_readings, count(DISTINCT r.value) AS n_values,
       any_value(k.value) AS kept_value, min(r.value) AS min_value, max(r.value) AS max_value
FROM readings r JOIN kept k USING (row_key)
GROUP BY r.row_key HAVING count(*) >= 2
"""

SENSOR_LATEST_VALUE_SQL = SENSOR_READINGS_CTE + """
SELECT point_id, max(ts) AS ts, arg_max(value, ts) AS value, count(*) AS n_readings
FROM reading_table GROUP BY point_id
"""

SENSOR_HOURLY_STATS_SQL = SENSOR_READINGS_CTE + """
SELECT point_id, date_trunc('hour', ts) AS hour, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM reading_table GROUP BY ALL
"""

SENSOR_DAILY_STATS_SQL = SENSOR_READINGS_CTE + """
SELECT point_id, CAST(ts AS DATE) AS day, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value,
       count(*) FILTER (WHERE value = 0) AS n_zero
FROM reading_table GROUP BY ALL
"""

SENSOR_GAPS_SQL = SENSOR_READINGS_CTE + """
, g AS (
  SELECT point_id, date_diff('second', lag(ts) OVER (PARTITION BY point_id ORDER BY ts), ts) AS gap
  FROM reading_table
)
SELECT point_id, count(*) AS n_readings, CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_seconds,
       count(*) FILTER (WHERE gap > 3600) AS n_gaps_over_limit
FROM g GROUP BY point_id
"""

SENSOR_VALUE_CHANGES_SQL = SENSOR_READINGS_CTE + """
, p AS (
  SELECT point_id, ts, value, lag(value) OVER (PARTITION BY point_id ORDER BY ts) AS prev_value,
         row_number() OVER (PARTITION BY point_id ORDER BY ts) AS rn
  FROM reading_table
)
SELECT point_id, ts, value, prev_value FROM p WHERE rn = 1 OR value <> prev_value
"""

SENSOR_FLATLINE_RUNS_SQL = SENSOR_READINGS_CTE + """
, g AS (
  SELECT point_id, ts, value,
         row_number() OVER (PARTITION BY point_id ORDER BY ts)
         - row_number() OVER (PARTITION BY point_id, value = 0 ORDER BY ts) AS grp
  FROM reading_table
)
SELECT point_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings
FROM g WHERE value = 0 GROUP BY point_id, grp HAVING count(*) >= 5
"""

SENSOR_OUTLIERS_SQL = SENSOR_READINGS_CTE + """
, s AS (SELECT point_id, avg(value) AS mu, stddev_pop(value) AS sigma FROM reading_table GROUP BY point_id)
SELECT point_id, ts, value, (value - mu) / sigma AS z
FROM reading_table JOIN s USING (point_id)
WHERE sigma > 0 AND abs(value - mu) > 3 * sigma
"""

SENSOR_LINE_QUALITY_SQL = SENSOR_READINGS_CTE + """
, numbered AS (
  SELECT file_name, status, row_number() OVER (PARTITION BY file_name, line ORDER BY line_id) AS occurrence
  FROM classified
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'header') AS n_header,
       count(*) FILTER (WHERE status IN ('too_few_fields', 'bad_value')) AS n_bad,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(*) FILTER (WHERE status = 'valid' AND occurrence > 1) AS n_repeated
FROM numbered GROUP BY file_name
"""

SENSOR_POINT_COVERAGE_SQL = SENSOR_READINGS_CTE + """
, gaps AS (
  SELECT point_id, date_diff('second', lag(ts) OVER (PARTITION BY point_id ORDER BY ts), ts) AS gap FROM reading_table
), usual AS (
  SELECT point_id, CAST(median(gap) AS DOUBLE) AS interval_seconds FROM gaps GROUP BY point_id
), days AS (
  SELECT point_id, CAST(ts AS DATE) AS day, count(*) AS n_readings FROM reading_table GROUP BY ALL
)
SELECT point_id, day, n_readings, interval_seconds, 86400 / interval_seconds AS n_expected,
       n_readings / (86400 / interval_seconds) AS coverage,
       coalesce(date_diff('day', day, lead(day) OVER (PARTITION BY point_id ORDER BY day)) - 1,
                date_diff('day', day, (SELECT max(day) FROM days))) AS quiet_days
FROM days JOIN usual USING (point_id)
"""

SENSOR_REFERENCE_CHECK_SQL = SENSOR_READINGS_CTE + """
SELECT o.point_id, o.ts, o.value, r.ts AS ref_ts, r.value AS ref_value,
       date_diff('second', r.ts, o.ts) AS age_seconds, o.value - r.value AS difference
FROM (FROM reading_table WHERE point_id <> '77001') o
ASOF LEFT JOIN (FROM reading_table WHERE point_id = '77001') r ON o.ts >= r.ts
"""
