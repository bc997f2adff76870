-- Card and branch from the lower-cased path 'yyyy-mm-<card>-<branch>.pdf' (Unicode word characters).
WITH paths AS (SELECT DISTINCT path, lower(path) AS low FROM statement_pages),
named AS (
    SELECT path, regexp_matches(low, '[0-9]{4}-[0-9]{2}-[\p{L}\p{N}\p{M}_]+-[\p{L}\p{N}\p{M}_ ]*[.]pdf') AS ok,
           regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-([\p{L}\p{N}\p{M}_ ]*)[.]pdf', 1) AS card,
           regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-([\p{L}\p{N}\p{M}_ ]*)[.]pdf', 2) AS branch
    FROM paths
)
SELECT path, CASE WHEN ok THEN card END AS card, CASE WHEN ok THEN branch END AS branch, ok FROM named;
