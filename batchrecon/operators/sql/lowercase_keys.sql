-- Distinct raw branch and card spellings with their lower-case match key.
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
)
SELECT role, raw, lower(raw) AS key, COUNT(*) AS n_lines
FROM (SELECT 'branch' AS role, f2 AS raw FROM five UNION ALL SELECT 'card' AS role, f3 AS raw FROM five)
GROUP BY role, raw;
