"""Reference SQL (DuckDB dialect) for the free-text reports, over the input tables registered as
views under their own names."""

# Token occurrences of every text line, with their bucket.
TEXT_TOKENS_CTE = r"""
WITH tokens AS (
  SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines
), routed AS (
  SELECT token,
         CASE WHEN substr(lower(substr(token, 1, 1)), 1, 1) BETWEEN 'a' AND 'z'
                   AND length(substr(lower(substr(token, 1, 1)), 1, 1)) = 1
              THEN substr(lower(substr(token, 1, 1)), 1, 1) ELSE 'other' END AS bucket
  FROM tokens
), counts AS (
  SELECT token, count(*) AS n FROM tokens GROUP BY token
)
"""

WORD_COUNT_SQL = TEXT_TOKENS_CTE + """
SELECT token, n FROM counts
"""

ROUTED_TOKEN_COUNTS_SQL = TEXT_TOKENS_CTE + """
SELECT bucket, token, count(*) AS n FROM routed GROUP BY bucket, token
"""

ROUTED_LINES_SQL = r"""
SELECT line_id,
       CASE WHEN substr(lower(substr(line, 1, 1)), 1, 1) BETWEEN 'a' AND 'z'
                 AND length(substr(lower(substr(line, 1, 1)), 1, 1)) = 1
            THEN substr(lower(substr(line, 1, 1)), 1, 1) ELSE 'other' END AS bucket,
       line
FROM text_lines
"""

TOKENIZED_LINES_SQL = r"""
WITH t AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS l FROM text_lines)
SELECT line_id, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS pos, unnest(l) AS token FROM t
"""

TOP_WORDS_SQL = TEXT_TOKENS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM counts)
WHERE rank <= 20
"""

BUCKET_TOKEN_COUNTS_SQL = TEXT_TOKENS_CTE + """
SELECT bucket, count(*) AS n_occurrences, count(DISTINCT token) AS n_distinct
FROM routed GROUP BY bucket
"""

TEXT_SEARCH_SQL = """
SELECT term, line_id, file_name, CAST(instr(line, term) AS INTEGER) AS pos,
       len(list_filter(range(1, length(line) + 1), lambda i: substring(line, i, length(term)) = term)) AS n_matches
FROM text_lines, (SELECT unnest(['shizen', 'quka', 'Ka', 'zen zen', 'fi', 'été', '日光', 'π', '🎵']) AS term)
WHERE contains(line, term)
"""

KEY_TERMS_SQL = r"""
WITH tokens AS (
  SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines
), counts AS (
  SELECT file_name, token, count(*) AS n FROM tokens GROUP BY ALL
), scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM counts) / n_docs), 9) AS score
  FROM counts JOIN (SELECT token, count(*) AS n_docs FROM counts GROUP BY token) USING (token)
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, token) AS INTEGER) AS rank,
       token, n, n_docs, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
