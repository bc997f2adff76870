-- Pay date of each daily block: its day and month in the statement's one year stamp.
-- The class after 'FECHA DE PAGO' is every character Unicode treats as white space.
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
    SELECT t.path, t.text,
           regexp_extract(t.text, '[0-9]{2}/[0-9]{2}/([0-9]{4})[0-9]{15}', 1) AS year
    FROM texts t JOIN named n ON t.path = n.path WHERE n.card IN ('visa', 'cabal')
), blocks AS (
    SELECT path, year, CAST(block_no AS INTEGER) AS block_no, block
    FROM daily, unnest(regexp_extract_all(text, 'FECHA DE PAGO(?s:.*?)Total del d.a (?:\$[0-9. ]*,[0-9]{2}){3}'))
         WITH ORDINALITY AS b(block, block_no)
), dated AS (
    SELECT path, block_no, year,
           regexp_extract(block,
             'FECHA DE PAGO[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*?([0-9]{2}/[0-9]{2})',
             1) AS day_month
    FROM blocks
), paid AS (
    SELECT path, block_no,
           CASE WHEN year <> '' AND day_month <> ''
                THEN CAST(try_strptime(day_month || '/' || year, '%d/%m/%Y') AS DATE) END AS pay_date
    FROM dated
)
SELECT path, block_no, pay_date, pay_date IS NOT NULL AS ok FROM paid;
