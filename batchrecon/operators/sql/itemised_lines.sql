-- Cash sales of itemised blocks: the 3-digit batch and the amount of each, in text order.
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
itemised AS (
    SELECT t.path, t.text FROM texts t JOIN named n ON t.path = n.path WHERE n.card = 'maestro'
), blocks AS (
    SELECT path, CAST(block_no AS INTEGER) AS block_no, block
    FROM itemised, unnest(regexp_extract_all(text, 'Venta ctdo.*?F. Pres[0-9]{2}/[0-9]{2}/[0-9]{4}'))
         WITH ORDINALITY AS b(block, block_no)
), parts AS (
    SELECT path, block_no,
           regexp_extract_all(block, 'Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{6}([0-9]{3})[0-9]{8}([0-9.]*,[0-9]{2})', 1) AS batches,
           regexp_extract_all(block, 'Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{6}([0-9]{3})[0-9]{8}([0-9.]*,[0-9]{2})', 2) AS tokens
    FROM blocks
)
SELECT p.path, p.block_no, CAST(i AS INTEGER) AS line_no, CAST(b AS BIGINT) AS batch,
       CASE WHEN regexp_full_match(trim(replace(p.tokens[i], '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(p.tokens[i], '.', '')), ',', '.') AS DECIMAL(18,2)) END AS amount
FROM parts p, unnest(p.batches) WITH ORDINALITY AS u(b, i);
