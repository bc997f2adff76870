-- Landing-folder files, statements and blocks that yield no settlement lines, with the reason:
-- 'decode' for a file that is not UTF-8, else the first statement or block reason that applies.
-- The class after 'FECHA DE PAGO' and 'en' is every character Unicode treats as white space.
WITH scanned AS (
    SELECT path, try(decode(content)) AS decoded FROM statement_files
    WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*[.]pdf')
), texts AS (
    SELECT path, replace(decoded, chr(12), '') AS text FROM scanned WHERE decoded IS NOT NULL
), named AS (
    SELECT path, text, regexp_matches(lower(path), '[0-9]{4}-[0-9]{2}-[\p{L}\p{N}\p{M}_]+-[\p{L}\p{N}\p{M}_ ]*[.]pdf') AS ok,
           regexp_extract(lower(path), '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-[\p{L}\p{N}\p{M}_ ]*[.]pdf', 1) AS card
    FROM texts
), daily AS (
    SELECT path, text, regexp_extract(text, '[0-9]{2}/[0-9]{2}/([0-9]{4})[0-9]{15}', 1) AS year,
           regexp_extract_all(text, 'FECHA DE PAGO(?s:.*?)Total del d.a (?:\$[0-9. ]*,[0-9]{2}){3}') AS blocks
    FROM named WHERE ok AND card IN ('visa', 'cabal')
), daily_parts AS (
    SELECT path, year, CAST(block_no AS INTEGER) AS block_no,
           regexp_extract(block, 'FECHA DE PAGO[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*?([0-9]{2}/[0-9]{2})', 1) AS day_month,
           regexp_extract_all(block, 'Liq[.] N. ([0-9]{8})', 1) AS numbers,
           regexp_extract_all(block, 'Lote N. ([0-9]{4})', 1) AS batches,
           regexp_extract_all(block, '[0-9]+ Ventas? (?:en[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[0-9]+ pagos?.*?|Tj. ?D.bito)\$([0-9. ]*,[0-9]{2})', 1) AS tokens
    FROM daily, unnest(blocks) WITH ORDINALITY AS b(block, block_no)
    WHERE year <> ''
), daily_unreadable AS (
    SELECT DISTINCT path, block_no
    FROM daily_parts, unnest(tokens) WITH ORDINALITY AS u(tok, i)
    WHERE i <= len(batches) AND CASE WHEN regexp_full_match(trim(replace(tok, '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(tok, '.', '')), ',', '.') AS DECIMAL(18,2)) END IS NULL
), daily_judged AS (
    SELECT p.path, p.block_no,
           CASE WHEN len(p.batches) = 0 THEN NULL
                WHEN p.day_month = '' OR try_strptime(p.day_month || '/' || p.year, '%d/%m/%Y') IS NULL THEN 'date'
                WHEN len(p.numbers) < len(p.batches) OR len(p.tokens) < len(p.batches) THEN 'pairing'
                WHEN u.path IS NOT NULL THEN 'amount' END AS reason
    FROM daily_parts p LEFT JOIN daily_unreadable u ON p.path = u.path AND p.block_no = u.block_no
), itemised AS (
    SELECT path, regexp_extract_all(text, 'Venta ctdo.*?F. Pres[0-9]{2}/[0-9]{2}/[0-9]{4}') AS blocks
    FROM named WHERE ok AND card = 'maestro'
), itemised_judged AS (
    SELECT path, CAST(block_no AS INTEGER) AS block_no,
           CASE WHEN regexp_matches(block, 'Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{17}[0-9.]*,[0-9]{2}')
                AND try_strptime(regexp_extract(block, 'F. Pres([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') IS NULL
                THEN 'date' END AS reason
    FROM itemised, unnest(blocks) WITH ORDINALITY AS b(block, block_no)
)
SELECT path, CAST(NULL AS INTEGER) AS block_no, 'decode' AS reason FROM scanned WHERE decoded IS NULL
UNION ALL
SELECT path, NULL, 'name' FROM named WHERE NOT ok
UNION ALL
SELECT path, NULL, CASE WHEN year = '' THEN 'year' ELSE 'no_blocks' END FROM daily WHERE year = '' OR len(blocks) = 0
UNION ALL
SELECT path, block_no, reason FROM daily_judged WHERE reason IS NOT NULL
UNION ALL
SELECT path, NULL, 'no_blocks' FROM itemised WHERE len(blocks) = 0
UNION ALL
SELECT path, block_no, reason FROM itemised_judged WHERE reason IS NOT NULL;
