-- Merchant, month, card and branch with accepted coupons but no statement named for them.
WITH stripped AS (
    SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line, received_at
    FROM coupon_lines WHERE line_no <> 1
), scanned AS (
    SELECT file_path, line_no, line, received_at, string_split(line, ';') AS fields
    FROM stripped WHERE line <> ''
), five AS (
    SELECT file_path, line_no, line,
           replace(fields[1], ',', '.') AS f1, replace(fields[2], ',', '.') AS f2,
           replace(fields[3], ',', '.') AS f3, replace(fields[4], ',', '.') AS f4,
           replace(fields[5], ',', '.') AS f5
    FROM scanned WHERE len(fields) = 5
), typed AS (
    SELECT file_path, line_no, f1, f2, f3, f4, f5,
           CASE WHEN regexp_full_match(f1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(f1, '%d/%m/%Y') AS DATE) END AS sale_date,
           lower(f2) AS branch, lower(f3) AS card,
           CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS batch,
           CASE WHEN regexp_full_match(f5, '-?[0-9]+([.][0-9]{1,2})?')
                THEN TRY_CAST(f5 AS DECIMAL(18,2)) END AS amount
    FROM five
), accepted AS (
    SELECT * FROM typed WHERE sale_date IS NOT NULL AND batch IS NOT NULL AND amount IS NOT NULL
)
, coupons AS (
    SELECT split_part(file_path, '/', 2) AS merchant, CAST(year(sale_date) AS INTEGER) AS year,
           CAST(month(sale_date) AS INTEGER) AS month, card, branch, amount
    FROM accepted WHERE card IN ('visa', 'cabal', 'maestro')
), paths AS (
    SELECT path FROM statement_pages UNION SELECT path FROM statement_files
), names AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, lower(path) AS low FROM paths
), statements AS (
    SELECT DISTINCT split_part(path, '/', 2) AS merchant,
           TRY_CAST(left(name, 4) AS INTEGER) AS year, TRY_CAST(substr(name, 6, 2) AS INTEGER) AS month,
           regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-([\p{L}\p{N}\p{M}_ ]*)[.]pdf', 1) AS card, regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-([\p{L}\p{N}\p{M}_ ]*)[.]pdf', 2) AS branch
    FROM names
    WHERE regexp_matches(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-([\p{L}\p{N}\p{M}_ ]*)[.]pdf') AND regexp_matches(name, '^[0-9]{4}-(0[1-9]|1[0-2])-')
)
SELECT c.merchant, c.year, c.month, c.card, c.branch, COUNT(*) AS n_coupons,
       CAST(SUM(c.amount) AS DECIMAL(38,2)) AS presented
FROM coupons c
WHERE NOT EXISTS (
    SELECT 1 FROM statements s
    WHERE s.merchant = c.merchant AND s.year = c.year AND s.month = c.month AND s.card = c.card AND s.branch = c.branch
)
GROUP BY 1, 2, 3, 4, 5;
