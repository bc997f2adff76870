-- Statement files uploaded more than 30 days after the end of the month their name states.
WITH scanned AS (
    SELECT path, modification_time FROM statement_files
    WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*[.]pdf')
), named AS (
    SELECT path, modification_time, regexp_extract(path, '([^/]*)$', 1) AS name FROM scanned
), dated AS (
    SELECT path, left(name, 7) AS name_month, modification_time,
           CAST(modification_time AS DATE) - last_day(TRY_CAST(left(name, 7) || '-01' AS DATE)) AS days_late
    FROM named WHERE regexp_matches(name, '^[0-9]{4}-(0[1-9]|1[0-2])-')
)
SELECT path, name_month, modification_time, CAST(days_late AS INTEGER) AS days_late FROM dated WHERE days_late > 30;
