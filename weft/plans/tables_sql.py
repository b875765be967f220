"""Reference SQL (DuckDB dialect) for the keyed-table queries."""

WEATHER_CELLS_SQL = """
SELECT * FROM (
  SELECT row_key, 'info' AS family, 'station' AS qualifier, station AS value FROM weathers
  UNION ALL SELECT row_key, 'info', 'year', CAST(year AS VARCHAR) FROM weathers
  UNION ALL SELECT row_key, 'info', 'month', CAST(month AS VARCHAR) FROM weathers
  UNION ALL SELECT row_key, 'info', 'day', CAST(day AS VARCHAR) FROM weathers
  UNION ALL SELECT row_key, 'info', 'ymd', ymd FROM weathers
  UNION ALL SELECT row_key, 'info', 'avg_temp', CAST(avg_temp AS VARCHAR) FROM weathers
  UNION ALL SELECT row_key, 'info', 'max_temp', CAST(max_temp AS VARCHAR) FROM weathers
  UNION ALL SELECT row_key, 'info', 'min_temp', CAST(min_temp AS VARCHAR) FROM weathers
) WHERE value IS NOT NULL
"""

PROJECTED_SCAN_SQL = """
SELECT row_key, max_temp, min_temp FROM weathers
WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL ORDER BY row_key
"""

ROWS_BY_COLUMN_SQL = """
SELECT * FROM weathers WHERE ymd = '20100701' OR ymd IS NULL
"""

MUSIC_CELL_EXPORT_SQL = """
WITH cells AS (
  SELECT row_key, 'name' AS qualifier, name AS value FROM music WHERE name IS NOT NULL
  UNION ALL
  SELECT row_key, 'gender', gender FROM music WHERE gender IS NOT NULL
)
SELECT row_key || '/info:' || qualifier AS cell_key,
       'RowKey:' || row_key || ' Family:info Qualifier:' || qualifier || ' cellValue:' || value AS text
FROM cells ORDER BY cell_key
"""
