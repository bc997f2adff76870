-- Payout blocks of daily-layout statements, from 'FECHA DE PAGO' to the day's three totals.
-- Without a flag '.' stops only at a newline, as in the statement patterns.
WITH texts AS (
    SELECT path, string_agg(text, '' ORDER BY page_no) AS text FROM statement_pages GROUP BY path
), paths AS (SELECT DISTINCT path, lower(path) AS low FROM statement_pages),
named AS (
    SELECT path,
           CASE WHEN regexp_matches(low, '[0-9]{4}-[0-9]{2}-[\p{L}\p{N}\p{M}_]+-[\p{L}\p{N}\p{M}_ ]*[.]pdf')
                THEN regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-[\p{L}\p{N}\p{M}_ ]*[.]pdf', 1)
           END AS card
    FROM paths
),
daily AS (
    SELECT t.path, t.text FROM texts t JOIN named n ON t.path = n.path WHERE n.card IN ('visa', 'cabal')
)
SELECT path, CAST(block_no AS INTEGER) AS block_no, block
FROM daily, unnest(regexp_extract_all(text, 'FECHA DE PAGO(?s:.*?)Total del d.a (?:\$[0-9. ]*,[0-9]{2}){3}'))
     WITH ORDINALITY AS b(block, block_no);
