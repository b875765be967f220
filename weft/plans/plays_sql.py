"""Reference SQL (DuckDB dialect) for the play-log reports, over the input tables registered as
views under their own names."""

from weft.plans.weather_sql import IMPORTED_WEATHERS_SQL

# Key/value split of every line and the keyword occurrences of the value half.
PLAY_KEYWORDS_CTE = r"""
WITH stripped AS (
  SELECT line_id, file_name,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l
  FROM play_lines
), kv AS (
  SELECT line_id, file_name, strpos(l, chr(9)) > 0 AS has_tab,
         CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) ELSE l END AS key,
         CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) ELSE '' END AS value
  FROM stripped
), tokens AS (
  SELECT line_id, file_name, has_tab, key,
         unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS token
  FROM kv
), keywords AS (
  SELECT * FROM tokens WHERE contains(token, 'sing')
), counts AS (
  SELECT token, count(*) AS n FROM keywords GROUP BY token
)
"""

PARSED_PLAY_LOG_SQL = PLAY_KEYWORDS_CTE + """
SELECT line_id, key, value, has_tab FROM kv
"""

KEYWORD_COUNT_SQL = PLAY_KEYWORDS_CTE + """
SELECT token, n FROM counts ORDER BY n DESC, token
"""

TOP_MUSIC_SPLIT_SQL = PLAY_KEYWORDS_CTE + """
SELECT CAST(CASE WHEN regexp_full_match(substr(token, 5), '[+-]?[0-9]+')
                  AND TRY_CAST(substr(token, 5) AS INTEGER) < 5 THEN 0 ELSE 1 END AS INTEGER) AS part,
       token, n
FROM counts ORDER BY part, n DESC, token
"""

TOP_KEYWORDS_SQL = PLAY_KEYWORDS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM counts)
WHERE rank <= 10
"""

KEYWORD_DAILY_COUNTS_SQL = PLAY_KEYWORDS_CTE + """
SELECT TRY_CAST(regexp_extract(file_name, 'plays/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE) AS day,
       token, count(*) AS n
FROM keywords GROUP BY ALL
"""

USER_KEYWORD_STATS_SQL = PLAY_KEYWORDS_CTE + """
, per_user AS (SELECT key, count(*) AS n_lines FROM kv WHERE has_tab GROUP BY key),
plays AS (SELECT key, count(*) AS n_plays, count(DISTINCT token) AS n_keywords
          FROM keywords WHERE has_tab GROUP BY key)
SELECT key AS user, n_lines, coalesce(n_plays, 0) AS n_plays, coalesce(n_keywords, 0) AS n_keywords
FROM per_user LEFT JOIN plays USING (key)
"""

KEYWORD_WEEKLY_TREND_SQL = PLAY_KEYWORDS_CTE + """
, daily AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'plays/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE) AS day, token
  FROM keywords
), weekly AS (
  SELECT token, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS n
  FROM daily WHERE day IS NOT NULL GROUP BY ALL
)
SELECT w.token, w.week_start, w.n, coalesce(p.n, 0) AS prev_n, w.n - coalesce(p.n, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.token = w.token AND p.week_start + INTERVAL 7 DAY = w.week_start
"""

PLAY_LINE_QUALITY_SQL = PLAY_KEYWORDS_CTE + """
, plays AS (SELECT line_id, count(*) AS n FROM keywords GROUP BY line_id),
numbered AS (
  SELECT kv.file_name, kv.key, kv.value, kv.has_tab, coalesce(p.n, 0) AS plays,
         row_number() OVER (PARTITION BY kv.file_name, l.line ORDER BY kv.line_id) AS occurrence
  FROM kv JOIN play_lines l USING (line_id) LEFT JOIN plays p USING (line_id)
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE key = '') AS n_empty,
       count(*) FILTER (WHERE NOT has_tab AND key <> '') AS n_no_tab,
       count(*) FILTER (WHERE contains(value, chr(9))) AS n_extra_tab,
       CAST(sum(plays) AS BIGINT) AS n_plays,
       count(*) FILTER (WHERE occurrence > 1) AS n_repeated
FROM numbered GROUP BY file_name
"""

KEYWORD_PAIRS_SQL = PLAY_KEYWORDS_CTE + """
, held AS (SELECT DISTINCT line_id, token FROM keywords),
per_token AS (SELECT token, count(*) AS lines FROM held GROUP BY token),
pairs AS (
  SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_lines
  FROM held a JOIN held b ON a.line_id = b.line_id AND a.token < b.token GROUP BY ALL
)
SELECT token_a, token_b, n_lines,
       CAST(n_lines AS DOUBLE) * (SELECT count(DISTINCT line_id) FROM held) / (CAST(a.lines AS DOUBLE) * b.lines) AS lift
FROM pairs JOIN per_token a ON a.token = token_a JOIN per_token b ON b.token = token_b
"""

LISTENER_RETENTION_SQL = PLAY_KEYWORDS_CTE + """
, active AS (
  SELECT DISTINCT key, CAST(date_trunc('month', TRY_CAST(
           regexp_extract(file_name, 'plays/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE)) AS DATE) AS month
  FROM keywords WHERE has_tab
), joined AS (
  SELECT key, min(month) AS cohort_month FROM active WHERE month IS NOT NULL GROUP BY key
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS n_users, cohort_size, count(*) / cohort_size AS share
FROM active JOIN joined USING (key) JOIN sizes USING (cohort_month)
WHERE month IS NOT NULL GROUP BY cohort_month, month, cohort_size
"""

PLAYS_WITH_WEATHER_SQL = PLAY_KEYWORDS_CTE + f"""
, stored AS ({IMPORTED_WEATHERS_SQL}), days AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'plays/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 1) AS DATE) AS day,
         count(*) AS n_plays
  FROM keywords GROUP BY day
)
SELECT days.day, n_plays, avg_temp, max_temp, min_temp
FROM days LEFT JOIN stored ON row_key = '07315' || strftime(days.day, '%Y%m%d') WHERE days.day IS NOT NULL
"""
