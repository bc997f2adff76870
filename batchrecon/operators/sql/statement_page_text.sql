-- Each UTF-8 statement file of the landing scan split into its form-feed separated pages.
WITH scanned AS (
  SELECT path, content FROM statement_files WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*[.]pdf')
), decoded AS (
  SELECT path, try(decode(content)) AS text FROM scanned
)
SELECT path, CAST(page_no AS INTEGER) AS page_no, page AS text
FROM decoded, unnest(string_split(text, chr(12))) WITH ORDINALITY AS p(page, page_no)
WHERE text IS NOT NULL;
