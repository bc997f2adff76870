-- Amount field of five-field lines: optional sign, digits, up to two decimals.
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
SELECT file_path, line_no, f5 AS raw, amount FROM typed;
