-- Branch-months whose fee rate is more than three population deviations from the card's mean.
WITH rates AS (
    SELECT CAST(year(pay_date) AS INTEGER) AS year, CAST(month(pay_date) AS INTEGER) AS month, branch, card,
           CASE WHEN SUM(amount) <> 0 THEN SUM(commission + tax + extras)::DOUBLE / SUM(amount)::DOUBLE END AS fee_rate
    FROM settlement_ledger GROUP BY 1, 2, 3, 4
), usual AS (
    SELECT card, AVG(fee_rate) AS mean_rate, STDDEV_POP(fee_rate) AS sd
    FROM rates WHERE fee_rate IS NOT NULL GROUP BY card
)
SELECT r.year, r.month, r.branch, r.card, r.fee_rate, u.mean_rate, (r.fee_rate - u.mean_rate) / u.sd AS z
FROM rates r JOIN usual u ON r.card IS NOT DISTINCT FROM u.card
WHERE r.fee_rate IS NOT NULL AND u.sd > 0 AND abs(r.fee_rate - u.mean_rate) > 3 * u.sd;
