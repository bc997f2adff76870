-- Each line of a usable block of either layout with the block's fees shared equally by count,
-- rounded half up to 8 places (in whole units of 10^-8, so the rounding is exact).
-- The class after 'FECHA DE PAGO' and 'en' is every character Unicode treats as white space.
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
    SELECT t.path, t.text, regexp_extract(t.text, '[0-9]{2}/[0-9]{2}/([0-9]{4})[0-9]{15}', 1) AS year
    FROM texts t JOIN named n ON t.path = n.path WHERE n.card IN ('visa', 'cabal')
), daily_blocks AS (
    SELECT path, year, CAST(block_no AS INTEGER) AS block_no, block
    FROM daily, unnest(regexp_extract_all(text, 'FECHA DE PAGO(?s:.*?)Total del d.a (?:\$[0-9. ]*,[0-9]{2}){3}'))
         WITH ORDINALITY AS b(block, block_no)
), daily_parts AS (
    SELECT path, block_no, year,
           regexp_extract(block, 'FECHA DE PAGO[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*?([0-9]{2}/[0-9]{2})', 1) AS day_month,
           regexp_extract_all(block, 'Liq[.] N. ([0-9]{8})', 1) AS numbers,
           regexp_extract_all(block, 'Lote N. ([0-9]{4})', 1) AS batches,
           regexp_extract_all(block, '[0-9]+ Ventas? (?:en[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[0-9]+ pagos?.*?|Tj. ?D.bito)\$([0-9. ]*,[0-9]{2})', 1) AS tokens,
           coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'Arancel\$([0-9. ]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'Arancel\$([0-9. ]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) AS commission,
           coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'Impositivas\$([0-9. ]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'Impositivas\$([0-9. ]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) AS tax,
           coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'LaPos\$([0-9. ]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'LaPos\$([0-9. ]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'Financieros\$([0-9. ]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'Financieros\$([0-9. ]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'Adicional\$([0-9. ]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'Adicional\$([0-9. ]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) AS extras
    FROM daily_blocks
), daily_lines AS (
    SELECT path, block_no, CAST(i AS INTEGER) AS line_no, CAST(len(batches) AS INTEGER) AS n_lines,
           commission, tax, extras, CASE WHEN regexp_full_match(trim(replace(tokens[i], '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(tokens[i], '.', '')), ',', '.') AS DECIMAL(18,2)) END AS amount
    FROM daily_parts, unnest(batches) WITH ORDINALITY AS u(b, i)
    WHERE year <> '' AND day_month <> ''
      AND try_strptime(day_month || '/' || year, '%d/%m/%Y') IS NOT NULL
      AND len(numbers) >= len(batches) AND len(tokens) >= len(batches)
), itemised AS (
    SELECT t.path, t.text FROM texts t JOIN named n ON t.path = n.path WHERE n.card = 'maestro'
), itemised_blocks AS (
    SELECT path, CAST(block_no AS INTEGER) AS block_no, block
    FROM itemised, unnest(regexp_extract_all(text, 'Venta ctdo.*?F. Pres[0-9]{2}/[0-9]{2}/[0-9]{4}'))
         WITH ORDINALITY AS b(block, block_no)
), itemised_parts AS (
    SELECT path, block_no,
           try_strptime(regexp_extract(block, 'F. Pres([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') AS pay_date,
           regexp_extract_all(block, 'Venta ctdo[0-9]{2}/[0-9]{2}/[0-9]{2}[0-9]{6}([0-9]{3})[0-9]{8}([0-9.]*,[0-9]{2})', 1) AS batches,
           coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, 'ARANCEL-\$([0-9.]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, 'ARANCEL-\$([0-9.]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) AS commission,
           coalesce(CASE WHEN regexp_full_match(trim(replace(regexp_extract(block, '21,00%-\$([0-9.]*,[0-9]{2})', 1), '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(regexp_extract(block, '21,00%-\$([0-9.]*,[0-9]{2})', 1), '.', '')), ',', '.') AS DECIMAL(18,2)) END, 0) + coalesce((SELECT SUM(CASE WHEN regexp_full_match(trim(replace(tok, '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(tok, '.', '')), ',', '.') AS DECIMAL(18,2)) END) FROM unnest(regexp_extract_all(block, 'PER.*?-\$([0-9.]*,[0-9]{2})', 1)) AS u(tok)), 0) + coalesce((SELECT SUM(CASE WHEN regexp_full_match(trim(replace(tok, '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(tok, '.', '')), ',', '.') AS DECIMAL(18,2)) END) FROM unnest(regexp_extract_all(block, 'RETENCION.*?-\$([0-9.]*,[0-9]{2})', 1)) AS u(tok)), 0) AS tax,
           coalesce((SELECT SUM(CASE WHEN regexp_full_match(trim(replace(tok, '.', '')), '[0-9]*,[0-9]{2}') THEN TRY_CAST('0' || replace(trim(replace(tok, '.', '')), ',', '.') AS DECIMAL(18,2)) END) FROM unnest(regexp_extract_all(block, 'OPER[.] INT.*?-\$([0-9.]*,[0-9]{2})', 1)) AS u(tok)), 0) AS extras
    FROM itemised_blocks
), itemised_lines AS (
    SELECT path, block_no, CAST(i AS INTEGER) AS line_no, CAST(len(batches) AS INTEGER) AS n_lines,
           commission, tax, extras
    FROM itemised_parts, unnest(batches) WITH ORDINALITY AS u(b, i)
    WHERE pay_date IS NOT NULL
), usable AS (
    SELECT path, block_no, line_no, n_lines, commission, tax, extras FROM daily_lines
    WHERE (path, block_no) NOT IN (SELECT path, block_no FROM daily_lines WHERE amount IS NULL)
    UNION ALL
    SELECT path, block_no, line_no, n_lines, commission, tax, extras FROM itemised_lines
)
SELECT path, block_no, line_no, n_lines,
       CAST(CAST((2 * CAST(commission * 100 AS HUGEINT) * 1000000 + n_lines) // (2 * n_lines) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8)) AS commission,
       CAST(CAST((2 * CAST(tax * 100 AS HUGEINT) * 1000000 + n_lines) // (2 * n_lines) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8)) AS tax,
       CAST(CAST((2 * CAST(extras * 100 AS HUGEINT) * 1000000 + n_lines) // (2 * n_lines) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8)) AS extras
FROM usable;
