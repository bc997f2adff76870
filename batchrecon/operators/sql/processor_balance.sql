-- What processors owe per branch and card at each month end.
with moves as (
    select branch, card, date_trunc('month', sale_date)::date m, coalesce(amount, 0)::decimal(38, 2) p, 0::decimal(38, 2) s
    from coupon_ledger where sale_date is not null
    union all
    select branch, card, date_trunc('month', pay_date)::date, 0, coalesce(amount, 0)
    from settlement_ledger where pay_date is not null
), months as (
    select unnest(generate_series((select min(m) from moves), (select max(m) from moves), interval 1 month))::date m
), pairs as (
    select branch, card, min(m) first from moves group by all
), ends as (
    select pairs.branch, pairs.card, months.m from pairs join months on months.m >= pairs.first
)
select ends.branch, ends.card, year(ends.m)::int "year", month(ends.m)::int "month",
    sum(case when moves.m < ends.m then p - s else 0 end)::decimal(38, 2) opening,
    sum(case when moves.m = ends.m then p else 0 end)::decimal(38, 2) presented,
    sum(case when moves.m = ends.m then s else 0 end)::decimal(38, 2) settled,
    sum(p - s)::decimal(38, 2) closing
from ends join moves on moves.branch is not distinct from ends.branch and moves.card is not distinct from ends.card and moves.m <= ends.m
group by ends.branch, ends.card, ends.m
