-- Distinct dates of either ledger with their period and row counts.
WITH d AS (
  SELECT sale_date AS day, 1 AS s, 0 AS p FROM coupon_ledger
  UNION ALL SELECT pay_date, 0, 1 FROM settlement_ledger
)
SELECT day, CAST(month(day) AS INTEGER) AS month, CAST(year(day) AS INTEGER) AS year,
       CAST(SUM(s) AS BIGINT) AS n_sales, CAST(SUM(p) AS BIGINT) AS n_payments
FROM d WHERE day IS NOT NULL GROUP BY day;
