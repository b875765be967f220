"""Reference SQL (DuckDB dialect) for the second fixed-width layout."""

YEARLY_READINGS_CTE = r"""
WITH readings AS (
  SELECT line_id, substr(line, 16, 4) AS year, CAST(substr(line, 44, 6) AS INTEGER) AS temp
  FROM yearly_lines
  WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
    AND length(line) >= 49 AND regexp_full_match(substr(line, 44, 6), '[+-][0-9]{5}')
)
"""

PARSED_YEARLY_READINGS_SQL = YEARLY_READINGS_CTE + """
SELECT line_id, year, temp FROM readings
"""

YEARLY_MIN_TEMPERATURE_SQL = YEARLY_READINGS_CTE + """
SELECT year, CAST(min(temp) AS INTEGER) AS min_temp FROM readings GROUP BY year ORDER BY year
"""
