-- Effective fee rate per pay month, branch and card.
SELECT CAST(year(pay_date) AS INTEGER) AS year, CAST(month(pay_date) AS INTEGER) AS month, branch, card,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS settled,
       CAST(SUM(commission + tax + extras) AS DECIMAL(38,8)) AS fees,
       CASE WHEN SUM(amount) <> 0 THEN SUM(commission + tax + extras)::DOUBLE / SUM(amount)::DOUBLE END AS fee_rate,
       COUNT(*) AS n_lines
FROM settlement_ledger GROUP BY 1, 2, 3, 4;
