-- Stored coupons sold in March 2019.
SELECT * FROM coupon_ledger WHERE sale_date >= DATE '2019-03-01' AND sale_date < DATE '2019-04-01';
