-- Raw branch spellings of either ledger whose blank-, case- and accent-folded form is shared.
-- The class below is every character Unicode treats as white space.
WITH raw AS (
  SELECT branch AS raw, 1 AS c, 0 AS s FROM coupon_ledger WHERE branch IS NOT NULL
  UNION ALL
  SELECT branch AS raw, 0 AS c, 1 AS s FROM settlement_ledger WHERE branch IS NOT NULL
), counts AS (
  SELECT raw, CAST(SUM(c) AS BIGINT) AS n_coupons, CAST(SUM(s) AS BIGINT) AS n_settlements FROM raw GROUP BY raw
), named AS (
  SELECT raw, n_coupons, n_settlements,
         strip_accents(lower(trim(regexp_replace(
           raw, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
           ' ', 'g')))) AS normal
  FROM counts
)
SELECT raw, normal, n_coupons, n_settlements FROM named
WHERE normal IN (SELECT normal FROM named GROUP BY normal HAVING COUNT(*) > 1);
