-- Exact data lines found in two or more upload files of one merchant.
WITH stripped AS (
    SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line, received_at
    FROM coupon_lines WHERE line_no <> 1
), scanned AS (
    SELECT file_path, line_no, line, received_at, string_split(line, ';') AS fields
    FROM stripped WHERE line <> ''
)
SELECT split_part(file_path, '/', 2) AS merchant, line,
       COUNT(DISTINCT file_path) AS n_files, COUNT(*) AS n_lines
FROM scanned GROUP BY 1, 2 HAVING COUNT(DISTINCT file_path) >= 2;
