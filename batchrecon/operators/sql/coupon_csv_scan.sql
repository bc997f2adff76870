-- Data lines of the coupon uploads split on ';', empty fields kept, no quoting.
WITH stripped AS (
    SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line, received_at
    FROM coupon_lines WHERE line_no <> 1
), scanned AS (
    SELECT file_path, line_no, line, received_at, string_split(line, ';') AS fields
    FROM stripped WHERE line <> ''
)
SELECT file_path, line_no, line, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM scanned;
