"""Corrected ledgers and the strict tax reading, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from batchrecon.operators.extraction import advance_tax_correction, settlement_lines
from batchrecon.plans.repair import reconcile_repaired, without_double_loads
from test_models import COUPON_SCHEMA, SETTLEMENT_SCHEMA

DAY = dt.date(2019, 3, 5)


def _paid(branch, number, batch, amount):
    return branch, "visa", DAY, number, batch, D(amount), D(0), D(0), D(0)


def test_double_loads_are_counted_once(spark):
    twice = [_paid("a", 1, 7, "10")] * 4 + [_paid("a", 2, 8, "20")] * 6
    once = [_paid("b", 1, 7, "10")] * 2 + [_paid("b", 2, 8, "20")]
    unnamed = [_paid(None, None, None, "5")] * 3
    left = without_double_loads(spark.createDataFrame(twice + once + unnamed, SETTLEMENT_SCHEMA))
    got = {(r.branch, r.batch): r["count"] for r in left.groupBy("branch", "batch").count().collect()}
    assert got == {("a", 7): 2, ("a", 8): 3, ("b", 7): 2, ("b", 8): 1, (None, None): 1}


def test_spellings_merge_and_old_statuses_are_listed(spark, tmp_path):
    coupons = spark.createDataFrame([
        (DAY, "córdoba", "visa", 7, D("60")), (DAY, "cordoba ", "visa", 7, D("40")), (DAY, None, "visa", 9, D("1")),
    ], COUPON_SCHEMA)
    settlements = spark.createDataFrame([_paid("córdoba", 1, 7, "100")] * 2, SETTLEMENT_SCHEMA)
    rows = reconcile_repaired(coupons, settlements, f"{tmp_path}/settlements").collect()
    assert {(r.branch, r.settled, r.status, r.old_statuses) for r in rows} == {
        ("cordoba", D("100.00"), "paid", "mismatched,unpaid"), (None, None, "unpaid", "unpaid")}
    empty = reconcile_repaired(coupons, settlements.limit(0), f"{tmp_path}/none").collect()
    assert {r.status for r in empty} == {"unpaid"}


def test_international_charges_are_not_advance_tax_when_read_strictly(spark):
    text = ("Venta ctdo05/03/19" + "1" * 6 + "007" + "2" * 8 + "100,00 ARANCEL-$1,00 IVA 21,00%-$0,21 "
            "PERCEPCION-$2,00 CARGO OPER. INT.-$3,00 F. Pres05/03/2019")
    statements = spark.createDataFrame([("p", text, "maestro", "centro", "itemised")],
                                       "path string, text string, card string, branch string, layout string")
    row = advance_tax_correction(statements).first()
    assert row[:] == (2019, 3, "centro", 1, D("5.21"), D("2.21"), D("3.00"))
    assert settlement_lines(statements).first().tax == D("5.21")
    assert settlement_lines(statements, strict_advance=True).first().tax == D("2.21")
