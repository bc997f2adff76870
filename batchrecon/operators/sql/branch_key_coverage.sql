-- Every (branch, card) key of either ledger with its row counts and sides.
WITH u AS (
  SELECT branch, card, 1 AS c, 0 AS s, sale_date AS d FROM coupon_ledger
  UNION ALL SELECT branch, card, 0, 1, pay_date FROM settlement_ledger
), a AS (
  SELECT branch, card, CAST(SUM(c) AS BIGINT) AS n_coupons, CAST(SUM(s) AS BIGINT) AS n_settlement_lines,
         MIN(d) AS first_day, MAX(d) AS last_day
  FROM u GROUP BY branch, card
)
SELECT *, CASE WHEN n_coupons > 0 AND n_settlement_lines > 0 THEN 'both'
               WHEN n_coupons > 0 THEN 'coupons_only' ELSE 'settlements_only' END AS sides
FROM a;
