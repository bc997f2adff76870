-- Sale lines of daily blocks: the i-th batch, settlement number and sale amount paired by position.
-- The class after 'en' is every character Unicode treats as white space.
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
), blocks AS (
    SELECT path, CAST(block_no AS INTEGER) AS block_no, block
    FROM daily, unnest(regexp_extract_all(text, 'FECHA DE PAGO(?s:.*?)Total del d.a (?:\$[0-9. ]*,[0-9]{2}){3}'))
         WITH ORDINALITY AS b(block, block_no)
), parts AS (
    SELECT path, block_no,
           regexp_extract_all(block, 'Liq[.] N. ([0-9]{8})', 1) AS numbers,
           regexp_extract_all(block, 'Lote N. ([0-9]{4})', 1) AS batches,
           regexp_extract_all(block,
             '[0-9]+ Ventas? (?:en[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[0-9]+ pagos?.*?|Tj. ?D.bito)\$([0-9. ]*,[0-9]{2})', 1) AS tokens
    FROM blocks
), paired AS (
    SELECT p.path, p.block_no, CAST(i AS INTEGER) AS line_no,
           CAST(p.numbers[i] AS BIGINT) AS settlement_no, CAST(b AS BIGINT) AS batch,
           CASE WHEN regexp_full_match(trim(replace(p.tokens[i], '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(p.tokens[i], '.', '')), ',', '.') AS DECIMAL(18,2)) END AS amount
    FROM parts p, unnest(p.batches) WITH ORDINALITY AS u(b, i)
    WHERE len(p.numbers) >= len(p.batches) AND len(p.tokens) >= len(p.batches)
)
SELECT path, block_no, line_no, settlement_no, batch, amount FROM paired
WHERE (path, block_no) NOT IN (SELECT path, block_no FROM paired WHERE amount IS NULL);
