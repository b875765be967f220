"""Reference SQL (DuckDB dialect) for the daily-weather reports, over the input tables registered
as views under their own names. The tests run these next to the Spark jobs and compare rows.

The SQL starts from the raw lines and re-derives every rule independently of the Spark code.
"""

# Typed records of the daily lines: blank lines skipped, bad lines left out.
WEATHER_RECORDS_CTE = r"""
WITH sliced AS (
  SELECT line_id, file_name, line,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS blank,
         length(line) >= 56 AS long_enough,
         regexp_replace(substr(line, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_station,
         regexp_replace(substr(line, 25, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_year,
         regexp_replace(substr(line, 29, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_month,
         regexp_replace(substr(line, 33, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_day,
         regexp_replace(substr(line, 37, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_avg,
         regexp_replace(substr(line, 44, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_max,
         regexp_replace(substr(line, 51, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_min
  FROM weather_lines
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_station, '[+-]?[0-9]+') THEN TRY_CAST(s_station AS INTEGER) END AS i_station,
         CASE WHEN regexp_full_match(s_year, '[+-]?[0-9]+') THEN TRY_CAST(s_year AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(s_month, '[+-]?[0-9]+') THEN TRY_CAST(s_month AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(s_day, '[+-]?[0-9]+') THEN TRY_CAST(s_day AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(s_avg, '[+-]?[0-9]+') THEN TRY_CAST(s_avg AS INTEGER) END AS avg_temp,
         CASE WHEN regexp_full_match(s_max, '[+-]?[0-9]+') THEN TRY_CAST(s_max AS INTEGER) END AS max_temp,
         CASE WHEN regexp_full_match(s_min, '[+-]?[0-9]+') THEN TRY_CAST(s_min AS INTEGER) END AS min_temp
  FROM sliced
), classified AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN long_enough AND i_station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
                      AND day IS NOT NULL AND avg_temp IS NOT NULL AND max_temp IS NOT NULL
                      AND min_temp IS NOT NULL THEN 'valid'
                 ELSE 'bad' END AS status
  FROM typed
), records AS (
  SELECT line_id, file_name, s_station AS station, year, month, day, avg_temp, max_temp, min_temp,
         printf('%04d%02d%02d', year, month, day) AS ymd,
         s_station || printf('%04d%02d%02d', year, month, day) AS row_key
  FROM classified WHERE status = 'valid'
), days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, year, month, day ORDER BY line_id DESC) AS rn
    FROM records) WHERE rn = 1
)
"""

PARSED_DAILY_WEATHER_SQL = WEATHER_RECORDS_CTE + """
SELECT line_id, file_name, station, year, month, day, avg_temp, max_temp, min_temp FROM records
"""

MONTHLY_MAX_TEMPERATURE_SQL = WEATHER_RECORDS_CTE + """
SELECT month, CAST(max(max_temp) AS INTEGER) AS max_temp FROM records GROUP BY month
"""

MONTHLY_MIN_TEMPERATURE_SQL = WEATHER_RECORDS_CTE + """
SELECT month, CAST(min(min_temp) AS INTEGER) AS min_temp FROM records GROUP BY month
"""

MONTHLY_AVG_TEMPERATURE_SQL = WEATHER_RECORDS_CTE + """
SELECT month, CAST(sum(CAST(avg_temp AS BIGINT)) // count(*) AS INTEGER) AS avg_temp
FROM records GROUP BY month
"""

MONTHLY_REPORT_SQL = WEATHER_RECORDS_CTE + """
, computed AS (
  SELECT month, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
         sum(CAST(avg_temp AS BIGINT)) // count(*) AS avg_temp
  FROM records GROUP BY month
)
SELECT CAST(coalesce(c.month, s.month) AS INTEGER) AS month,
       CAST(coalesce(c.max_temp, s.max_temp) AS INTEGER) AS max_temp,
       CAST(coalesce(c.min_temp, s.min_temp) AS INTEGER) AS min_temp,
       CAST(coalesce(c.avg_temp, s.avg_temp) AS INTEGER) AS avg_temp
FROM computed c FULL OUTER JOIN month_stats s ON c.month = s.month
ORDER BY month
"""

UPSERTED_MONTH_STATS_SQL = WEATHER_RECORDS_CTE + """
, u1 AS (SELECT month, max(max_temp) AS v FROM records GROUP BY month),
u2 AS (SELECT month, min(min_temp) AS v FROM records GROUP BY month),
u3 AS (SELECT month, max(max_temp) AS v FROM records WHERE line_id % 2 = 0 GROUP BY month),
keys AS (SELECT month FROM month_stats UNION SELECT month FROM u1 UNION SELECT month FROM u2
         UNION SELECT month FROM u3)
SELECT CAST(k.month AS INTEGER) AS month,
       CAST(coalesce(u3.v, u1.v, s.max_temp) AS INTEGER) AS max_temp,
       CAST(coalesce(u2.v, s.min_temp) AS INTEGER) AS min_temp,
       CAST(s.avg_temp AS INTEGER) AS avg_temp
FROM keys k LEFT JOIN month_stats s USING (month) LEFT JOIN u1 USING (month)
     LEFT JOIN u2 USING (month) LEFT JOIN u3 USING (month)
"""

FORECAST_TEMPERATURE_SQL = WEATHER_RECORDS_CTE + """
SELECT station || printf('%02d', month) AS row_key, station, month,
       CAST(sum(CAST(max_temp AS BIGINT)) // count(*) AS INTEGER) AS max_temp,
       CAST(sum(CAST(avg_temp AS BIGINT)) // count(*) AS INTEGER) AS avg_temp,
       CAST(sum(CAST(min_temp AS BIGINT)) // count(*) AS INTEGER) AS min_temp,
       '20210101' AS run_date
FROM records GROUP BY station, month
"""

STATION_TABLE_SQL = WEATHER_RECORDS_CTE + """
SELECT DISTINCT 'Ql-' || station || '-ql' AS row_key, station FROM records
"""

IMPORTED_WEATHERS_SQL = WEATHER_RECORDS_CTE + """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY line_id DESC) AS rn
                 FROM records) WHERE rn = 1
)
SELECT row_key, station, year, month, day, ymd, avg_temp, max_temp, min_temp FROM latest
UNION ALL
SELECT row_key, station, year, month, day, ymd, avg_temp, max_temp, min_temp FROM weathers
WHERE row_key NOT IN (SELECT row_key FROM latest)
"""

LINE_QUALITY_SQL = WEATHER_RECORDS_CTE + """
, numbered AS (
  SELECT file_name, status,
         row_number() OVER (PARTITION BY file_name, line ORDER BY line_id) AS occurrence
  FROM classified
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'bad') AS n_bad,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(*) FILTER (WHERE status = 'valid' AND occurrence > 1) AS n_repeated
FROM numbered GROUP BY file_name
"""

MONTHLY_STATS_BY_STATION_SQL = WEATHER_RECORDS_CTE + """
SELECT station, month, CAST(max(max_temp) AS INTEGER) AS max_temp,
       CAST(min(min_temp) AS INTEGER) AS min_temp,
       CAST(sum(CAST(avg_temp AS BIGINT)) // count(*) AS INTEGER) AS avg_temp,
       count(*) AS n_records
FROM records GROUP BY station, month
"""

MONTHLY_STATS_BY_YEAR_MONTH_SQL = WEATHER_RECORDS_CTE + """
SELECT year, month, CAST(max(max_temp) AS INTEGER) AS max_temp,
       CAST(min(min_temp) AS INTEGER) AS min_temp,
       CAST(sum(CAST(avg_temp AS BIGINT)) // count(*) AS INTEGER) AS avg_temp,
       count(DISTINCT station) AS n_stations
FROM records GROUP BY year, month
"""

LATE_CORRECTIONS_SQL = WEATHER_RECORDS_CTE + """
SELECT row_key, count(*) AS n_records,
       count(DISTINCT (avg_temp, max_temp, min_temp)) AS n_versions,
       max(line_id) AS last_line_id, arg_max(file_name, line_id) AS last_file_name
FROM records GROUP BY row_key
HAVING count(DISTINCT (avg_temp, max_temp, min_temp)) >= 2
"""

STALE_DAYS_SQL = WEATHER_RECORDS_CTE + """
, corrected AS (
  SELECT row_key, arg_max((avg_temp, max_temp, min_temp), line_id) AS sent FROM records GROUP BY row_key
  HAVING count(DISTINCT (avg_temp, max_temp, min_temp)) >= 2)
SELECT row_key, w.row_key IS NOT NULL AS is_stored,
       sent[1] AS sent_avg_temp, sent[2] AS sent_max_temp, sent[3] AS sent_min_temp,
       w.avg_temp AS stored_avg_temp, w.max_temp AS stored_max_temp, w.min_temp AS stored_min_temp
FROM corrected LEFT JOIN weathers w USING (row_key)
WHERE sent[1] IS DISTINCT FROM w.avg_temp OR sent[2] IS DISTINCT FROM w.max_temp OR sent[3] IS DISTINCT FROM w.min_temp
"""

FORECAST_BACKTEST_SQL = WEATHER_RECORDS_CTE + """
, f AS (SELECT station, month, sum(CAST(avg_temp AS BIGINT)) // count(*) AS v
        FROM records WHERE year < 2020 GROUP BY station, month),
a AS (SELECT station, month, sum(CAST(avg_temp AS BIGINT)) // count(*) AS v
      FROM records WHERE year = 2020 GROUP BY station, month)
SELECT station, month, CAST(f.v AS INTEGER) AS forecast_avg, CAST(a.v AS INTEGER) AS actual_avg,
       CAST(a.v - f.v AS INTEGER) AS error
FROM f JOIN a USING (station, month)
"""

STATION_YEAR_EXTREMES_SQL = WEATHER_RECORDS_CTE + """
SELECT station, year, CAST(max(max_temp) AS INTEGER) AS max_temp,
       arg_min(ymd, (-CAST(max_temp AS BIGINT), month, day)) AS max_ymd,
       CAST(min(min_temp) AS INTEGER) AS min_temp,
       arg_min(ymd, (min_temp, month, day)) AS min_ymd,
       count(*) AS n_days
FROM days GROUP BY station, year
"""

HOTTEST_DAYS_SQL = WEATHER_RECORDS_CTE + """
SELECT month, CAST(rank AS INTEGER) AS rank, row_key, station, max_temp FROM (
  SELECT month, row_key, station, max_temp,
         row_number() OVER (PARTITION BY month ORDER BY max_temp DESC, row_key) AS rank
  FROM days) WHERE rank <= 10
"""

TEMPERATURE_ANOMALY_SQL = WEATHER_RECORDS_CTE + """
SELECT station, ymd, avg_temp, avg(avg_temp) OVER (PARTITION BY station, month) AS normal,
       avg_temp - avg(avg_temp) OVER (PARTITION BY station, month) AS anomaly
FROM days
"""

MONTHLY_REPORT_DEDUP_SQL = WEATHER_RECORDS_CTE + """
SELECT month, CAST(max(max_temp) AS INTEGER) AS max_temp, CAST(min(min_temp) AS INTEGER) AS min_temp,
       CAST(sum(CAST(avg_temp AS BIGINT)) // count(*) AS INTEGER) AS avg_temp, count(*) AS n_days
FROM days GROUP BY month
"""

ROLLING_7DAY_MEAN_SQL = WEATHER_RECORDS_CTE + """
, dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM days
  WHERE year BETWEEN 1 AND 9999 AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
)
SELECT station, ymd, avg_temp,
       CAST(count(*) OVER w AS INTEGER) AS n_window, avg(avg_temp) OVER w AS mean_7d
FROM dated
WINDOW w AS (PARTITION BY station ORDER BY d RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

COVERAGE_GAPS_SQL = WEATHER_RECORDS_CTE + """
, dated AS (
  SELECT station, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM days
  WHERE year BETWEEN 1 AND 9999 AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
), gaps AS (
  SELECT station, d, date_diff('day', lag(d) OVER (PARTITION BY station ORDER BY d), d) - 1 AS gap
  FROM dated
)
SELECT station, strftime(min(d), '%Y%m%d') AS first_ymd, strftime(max(d), '%Y%m%d') AS last_ymd,
       count(*) AS n_days, date_diff('day', min(d), max(d)) + 1 - count(*) AS n_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY station
"""

LINEAR_TREND_SQL = WEATHER_RECORDS_CTE + """
, yearly AS (SELECT station, month, year, avg(avg_temp) AS m FROM days GROUP BY station, month, year)
SELECT station, month, CAST(count(*) AS INTEGER) AS n_years, regr_slope(m, year) AS slope,
       regr_intercept(m, year) + regr_slope(m, year) * 2021 AS forecast
FROM yearly GROUP BY station, month HAVING count(*) >= 3
"""

FIRST_DAY_OF_STATION_SQL = """
SELECT station, ymd, avg_temp, max_temp, min_temp FROM weathers
WHERE row_key = (SELECT min(row_key) FROM weathers WHERE starts_with(row_key, '07315'))
"""

STATION_YEARLY_COVERAGE_SQL = WEATHER_RECORDS_CTE + """
, dated AS (
  SELECT station, year, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM days
  WHERE year BETWEEN 1 AND 9999 AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
)
SELECT station, year, count(*) AS n_days,
       CAST(dayofyear(make_date(year, 12, 31)) AS INTEGER) AS days_in_year,
       count(*) / dayofyear(make_date(year, 12, 31)) AS coverage,
       strftime(min(d), '%Y%m%d') AS first_ymd, strftime(max(d), '%Y%m%d') AS last_ymd
FROM dated GROUP BY station, year
"""

IMPORT_HISTORY_SQL = WEATHER_RECORDS_CTE + """
, entries AS (
  SELECT row_key, NULL AS line_id, NULL AS file_name, NULL AS arrived, avg_temp, max_temp, min_temp FROM weathers
  UNION ALL
  SELECT r.row_key, r.line_id, r.file_name, l.arrived, r.avg_temp, r.max_temp, r.min_temp
  FROM records r JOIN weather_lines l USING (line_id)
), compared AS (
  SELECT *, row_number() OVER w AS place,
         lag(avg_temp) OVER w AS p_avg, lag(max_temp) OVER w AS p_max, lag(min_temp) OVER w AS p_min
  FROM entries WINDOW w AS (PARTITION BY row_key ORDER BY line_id NULLS FIRST)
), versions AS (
  SELECT * FROM compared WHERE place = 1 OR avg_temp IS DISTINCT FROM p_avg
     OR max_temp IS DISTINCT FROM p_max OR min_temp IS DISTINCT FROM p_min
)
SELECT row_key, CAST(row_number() OVER (PARTITION BY row_key ORDER BY place) AS INTEGER) AS version,
       line_id, file_name, arrived, avg_temp, max_temp, min_temp,
       place = max(place) OVER (PARTITION BY row_key) AS is_current
FROM versions
"""
