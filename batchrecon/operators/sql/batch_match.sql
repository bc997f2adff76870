-- Presented keys with the settled totals of the equal key.
WITH presented AS (
  SELECT CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year,
         branch, card, batch,
         CAST(SUM(amount) AS DECIMAL(38,2)) AS presented, COUNT(*) AS n_coupons,
         MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale
  FROM coupon_ledger GROUP BY 1, 2, 3, 4, 5
), settled AS (
  SELECT CAST(month(pay_date) AS INTEGER) AS month, CAST(year(pay_date) AS INTEGER) AS year,
         branch, card, batch,
         NULLIF(array_to_string(list_sort(list_distinct(list(settlement_no))), ','), '') AS settlement_nos,
         CAST(SUM(amount) AS DECIMAL(38,2)) AS settled,
         CAST(SUM(commission + tax + extras) AS DECIMAL(38,8)) AS fees,
         COUNT(*) AS n_lines, MIN(pay_date) AS first_pay,
         CAST(COUNT(DISTINCT settlement_no) AS INTEGER) AS n_distinct
  FROM settlement_ledger GROUP BY 1, 2, 3, 4, 5
), recon AS (
  SELECT p.month, p.year, p.branch, p.card, p.batch, s.settlement_nos,
         CAST(round(p.presented, 2) AS DECIMAL(38,2)) AS presented,
         CAST(round(s.settled, 2) AS DECIMAL(38,2)) AS settled,
         CAST(round(s.settled - p.presented, 2) AS DECIMAL(38,2)) AS difference,
         CAST(round(s.fees, 2) AS DECIMAL(38,2)) AS fees,
         CASE WHEN s.settled IS NULL THEN 'unpaid'
              WHEN abs(round(s.settled - p.presented, 2)) < 0.5 THEN 'paid'
              WHEN abs(round(s.settled - p.presented, 2)) >= 0.5 THEN 'mismatched' END AS status
  FROM presented p LEFT JOIN settled s
    ON p.month = s.month AND p.year = s.year AND p.branch = s.branch AND p.card = s.card AND p.batch = s.batch
)
SELECT p.month, p.year, p.branch, p.card, p.batch, p.presented, s.settlement_nos, s.settled, s.fees,
       s.n_lines IS NOT NULL AS matched
FROM presented p LEFT JOIN settled s
  ON p.month = s.month AND p.year = s.year AND p.branch = s.branch AND p.card = s.card AND p.batch = s.batch;
