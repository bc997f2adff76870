-- Settlement lines stored more than once.
SELECT branch, card, pay_date, settlement_no, batch, amount, commission, tax, extras, COUNT(*) AS copies
FROM settlement_ledger GROUP BY ALL HAVING COUNT(*) > 1;
