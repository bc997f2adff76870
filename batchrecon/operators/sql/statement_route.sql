-- Layout of each statement from its card: visa and cabal daily, maestro itemised, else none.
WITH paths AS (SELECT DISTINCT path, lower(path) AS low FROM statement_pages),
named AS (
    SELECT path,
           CASE WHEN regexp_matches(low, '[0-9]{4}-[0-9]{2}-[\p{L}\p{N}\p{M}_]+-[\p{L}\p{N}\p{M}_ ]*[.]pdf')
                THEN regexp_extract(low, '[0-9]{4}-[0-9]{2}-([\p{L}\p{N}\p{M}_]+)-[\p{L}\p{N}\p{M}_ ]*[.]pdf', 1)
           END AS card
    FROM paths
)
SELECT path, card,
       CASE WHEN card IN ('visa', 'cabal') THEN 'daily' WHEN card = 'maestro' THEN 'itemised' END AS layout
FROM named;
