-- Settled amount and fee parts per pay month and card.
WITH a AS (
  SELECT CAST(year(pay_date) AS INTEGER) AS year, CAST(month(pay_date) AS INTEGER) AS month, card,
         CAST(SUM(amount) AS DECIMAL(38,2)) AS settled,
         CAST(SUM(commission) AS DECIMAL(38,8)) AS commission,
         CAST(SUM(tax) AS DECIMAL(38,8)) AS tax,
         CAST(SUM(extras) AS DECIMAL(38,8)) AS extras,
         COUNT(*) AS n_lines
  FROM settlement_ledger GROUP BY 1, 2, 3
)
SELECT *,
       CASE WHEN settled <> 0 THEN commission::DOUBLE / settled::DOUBLE END AS commission_share,
       CASE WHEN settled <> 0 THEN tax::DOUBLE / settled::DOUBLE END AS tax_share,
       CASE WHEN settled <> 0 THEN extras::DOUBLE / settled::DOUBLE END AS extras_share
FROM a;
