WITH sold AS (
    SELECT sale_date, branch, card, batch, SUM(amount) AS presented
    FROM coupon_ledger GROUP BY ALL
), paid AS (
    SELECT s.*, (SELECT MAX(p.sale_date) FROM sold p
                 WHERE p.branch = s.branch AND p.card = s.card AND p.batch = s.batch AND p.sale_date <= s.pay_date) AS sale_date
    FROM settlement_ledger s
), totals AS (
    SELECT sale_date, branch, card, batch, SUM(amount) AS settled, SUM(commission + tax + extras) AS fees, MAX(pay_date) AS last_pay,
           list_sort(list_distinct(list(settlement_no) FILTER (settlement_no IS NOT NULL))) AS numbers
    FROM paid WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT sale_date, branch, card, batch, NULLIF(array_to_string(numbers, ','), '') AS settlement_nos,
       CAST(presented AS DECIMAL(38,2)) AS presented, CAST(settled AS DECIMAL(38,2)) AS settled,
       CAST(settled - presented AS DECIMAL(38,2)) AS difference, CAST(ROUND(fees, 2) AS DECIMAL(38,2)) AS fees, last_pay,
       CASE WHEN settled IS NULL THEN 'unpaid' WHEN ABS(settled - presented) < 0.5 THEN 'paid'
            WHEN ABS(settled - presented) >= 0.5 THEN 'mismatched' END AS status
FROM sold LEFT JOIN totals USING (sale_date, branch, card, batch)
