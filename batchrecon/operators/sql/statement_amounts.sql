-- Every '$' amount of each statement text, numbered from 1 in text order.
WITH texts AS (
  SELECT path, string_agg(text, '' ORDER BY page_no) AS text FROM statement_pages GROUP BY path
), tokens AS (
  SELECT path, CAST(token_no AS INTEGER) AS token_no, token
  FROM texts, unnest(regexp_extract_all(text, '\$([0-9. ]*,[0-9]{2})', 1)) WITH ORDINALITY AS t(token, token_no)
)
SELECT path, token_no, token,
       CASE WHEN regexp_full_match(trim(replace(token, '.', '')), '[0-9]*,[0-9]{2}')
            THEN TRY_CAST('0' || replace(trim(replace(token, '.', '')), ',', '.') AS DECIMAL(18,2)) END AS amount
FROM tokens;
