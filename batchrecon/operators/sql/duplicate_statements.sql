-- Paths whose whole statement text (pages joined, from pages or decoded files) equals another's.
WITH page_texts AS (
  SELECT path, string_agg(text, '' ORDER BY page_no) AS text FROM statement_pages GROUP BY path
), file_texts AS (
  SELECT path, replace(try(decode(content)), chr(12), '') AS text
  FROM statement_files WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*[.]pdf')
), texts AS (
  SELECT path, text FROM page_texts
  UNION ALL
  SELECT path, text FROM file_texts WHERE text IS NOT NULL
), groups AS (
  SELECT text, MIN(path) AS group_path, COUNT(*) AS n_paths FROM texts GROUP BY text HAVING COUNT(*) >= 2
)
SELECT t.path, g.group_path, g.n_paths FROM texts t JOIN groups g ON t.text = g.text;
