"""Reference SQL (DuckDB dialect) for the music-catalogue counts."""

SONG_PLAY_COUNT_SQL = """
WITH cells AS (
  SELECT name AS v FROM music WHERE name IS NOT NULL
  UNION ALL
  SELECT gender AS v FROM music WHERE gender IS NOT NULL
)
SELECT split_part(v, ' ', 1) AS song, count(*) AS n FROM cells
WHERE contains(split_part(v, ' ', 1), 'song')
GROUP BY song ORDER BY n DESC, song
"""

SONG_PLAYS_BY_GENDER_SQL = """
SELECT split_part(name, ' ', 1) AS song, gender, count(*) AS n FROM music
WHERE name IS NOT NULL AND contains(split_part(name, ' ', 1), 'song')
GROUP BY ALL
"""
