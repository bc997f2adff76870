-- Pay date and settlement number heading each itemised block; a date that does not exist is null.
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
), header AS (
    SELECT path, block_no,
           CAST(try_strptime(regexp_extract(block, 'F. Pres([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE)
             AS pay_date,
           coalesce(TRY_CAST(regexp_extract(block, '([0-9]{6})[0-9]{2}/[0-9]{2}/[0-9]{4}', 1) AS BIGINT), 0)
             AS settlement_no
    FROM blocks
)
SELECT path, block_no, pay_date, settlement_no, pay_date IS NOT NULL AS ok FROM header;
