"""Malformed and unusual input, one rule at a time."""

import datetime as dt
from decimal import Decimal

import golden
import pytest
from batchrecon.operators import coupons as C
from batchrecon.operators import extraction as X
from batchrecon.operators import statements as S
from pyspark.sql import functions as F


def _parse(spark, *lines):
    raw = golden.coupon_lines_df(spark, ["header"] + list(lines))
    return {r.line_no: r for r in C.parse_coupons(raw).collect()}


@pytest.mark.parametrize(
    "line, reason",
    [
        ("1/3/2019;a;visa;1", "fields"),
        ("1/3/2019;a;visa;1;2;", "fields"),
        ("31/04/2020;a;visa;1;2", "date"),
        ("01/02/19;a;visa;1;2", "date"),
        ("2019-03-01;a;visa;1;2", "date"),
        ("1/3/2019;a;visa;-1;2", "batch"),
        ("1/3/2019;a;visa;1 ;2", "batch"),
        ("1/3/2019;a;visa;1;1.234", "amount"),
        ("1/3/2019;a;visa;1;1.234,56", "amount"),
        ("1/3/2019;a;visa;1;1234,567", "amount"),
        ("1/3/2019;a;visa;1;nan", "amount"),
        ("1/3/2019;a;visa;1;-", "amount"),
        ("1/3/2019;a;visa;1; 12,00", "amount"),
        ("1/3/2019;a;visa;1;", "amount"),
    ],
)
def test_coupon_reject_reason(spark, line, reason):
    assert _parse(spark, line)[2].reason == reason


def test_coupon_values(spark):
    rows = _parse(spark, "1/3/2019;a,b;VISA;0011;1234,5", "01/03/2019;Centro ;Visa;11;-1200\r", "", "\r")
    assert (rows[2].branch, rows[2].batch, rows[2].amount) == ("a.b", 11, Decimal("1234.50"))
    assert (rows[3].branch, rows[3].sale_date, rows[3].amount) == ("centro ", dt.date(2019, 3, 1), Decimal("-1200.00"))
    assert rows[3].line == "01/03/2019;Centro ;Visa;11;-1200"
    assert set(rows) == {2, 3}


def test_header_is_dropped_whatever_it_holds(spark):
    raw = golden.coupon_lines_df(spark, ["1/3/2019;a;visa;1;2", "1/3/2019;a;visa;1;2"])
    assert C.accepted(C.parse_coupons(raw)).count() == 1


def test_quoting_is_not_special(spark):
    assert _parse(spark, '1/3/2019;"a;b";visa;1;2')[2].reason == "fields"


def _statement(spark, name, text):
    pages = spark.createDataFrame([("liquidaciones/m1/" + name, 1, text)], "path string, page_no int, text string")
    return S.with_route(S.statement_text(pages))


# Statement texts below are made up for the tests.
DAILY_HEAD = "31/03/2019000000012345678 "


def test_daily_block_without_enough_amounts_is_rejected(spark):
    text = DAILY_HEAD + ("FECHA DE PAGO 05/03 Liq. N° 00000001 - Lote N° 0001 Liq. N° 00000002 - Lote N° 0002 "
                         "1 Venta Tj. Débito$ 10,00 Total del día $ 10,00$ 0,00$ 10,00")
    st = _statement(spark, "2019-03-visa-a.pdf", text)
    assert [tuple(r) for r in X.statement_rejects(st).collect()] == [("liquidaciones/m1/2019-03-visa-a.pdf", 1, "pairing")]
    assert X.settlement_lines(st).count() == 0


def test_daily_surplus_amount_is_ignored_and_first_fee_wins(spark):
    text = DAILY_HEAD + ("FECHA DE PAGO 05/03 Liq. N° 00000001 - Lote N° 0001 1 Venta Tj. Débito$ 10,00 "
                         "1 Venta Tj. Débito$ 20,00 Arancel$ 1,00 Arancel$ 9,00 Impositivas$ 1 234,56 "
                         "Total del día $ 10,00$ 0,00$ 10,00")
    st = _statement(spark, "2019-03-visa-a.pdf", text)
    rows = X.settlement_lines(st).collect()
    assert [(r.amount, r.commission, r.tax) for r in rows] == [(Decimal("10.00"), Decimal("1.00000000"), Decimal("0E-8"))]


def test_daily_unreadable_sale_amount_rejects_block(spark):
    text = DAILY_HEAD + ("FECHA DE PAGO 05/03 Liq. N° 00000001 - Lote N° 0001 1 Venta Tj. Débito$ 1 234,56 "
                         "Total del día $ 10,00$ 0,00$ 10,00")
    st = _statement(spark, "2019-03-cabal-a.pdf", text)
    assert [r.reason for r in X.statement_rejects(st).collect()] == ["amount"]


def test_daily_without_year_stamp_and_impossible_date(spark):
    no_year = "FECHA DE PAGO 05/03 Liq. N° 00000001 - Lote N° 0001 1 Venta Tj. Débito$ 1,00 Total del día $ 1,00$ 0,00$ 1,00"
    st = _statement(spark, "2019-03-visa-a.pdf", no_year)
    assert [(r.block_no, r.reason) for r in X.statement_rejects(st).collect()] == [(None, "year")]
    bad_day = DAILY_HEAD.replace("2019", "2019") + no_year.replace("05/03", "30/02")
    st = _statement(spark, "2019-03-visa-a.pdf", bad_day)
    assert [(r.block_no, r.reason) for r in X.statement_rejects(st).collect()] == [(1, "date")]


def test_one_year_serves_the_whole_daily_statement(spark):
    text = ("31/12/2018000000012345678 FECHA DE PAGO 02/01 Liq. N° 00000001 - Lote N° 0001 1 Venta Tj. Débito$ 1,00 "
            "Total del día $ 1,00$ 0,00$ 1,00")
    st = _statement(spark, "2018-12-visa-a.pdf", text)
    assert X.settlement_lines(st).first().pay_date == dt.date(2018, 1, 2)


def test_names_that_fail(spark):
    for name in ["2019-03-visa-san-juan.pdf", "2019-03-visa-centro (1).pdf", "2019-03-visa-a.b.pdf"]:
        st = _statement(spark, name, DAILY_HEAD)
        assert [r.reason for r in X.statement_rejects(st).collect()] == ["name"]


def test_empty_branch_and_unicode_card(spark):
    st = _statement(spark, "2019-03-Visa-.pdf", DAILY_HEAD)
    row = st.first()
    assert (row.card, row.branch, row.layout) == ("visa", "", "daily")
    assert [r.reason for r in X.statement_rejects(st).collect()] == ["no_blocks"]


def test_itemised_block_broken_by_newline_and_missing_number(spark):
    text = ("Venta ctdo07/03/1900000102100000001300,00\nARANCEL-$10,00 00450111/03/2019 F. Pres08/03/2019\n"
            "Venta ctdo07/03/1900000102200000002200,00 ARANCEL-$4,00 F. Pres08/03/2019")
    st = _statement(spark, "2019-03-maestro-a.pdf", text)
    rows = X.settlement_lines(st).collect()
    assert [(r.batch, r.settlement_no, r.commission) for r in rows] == [(22, 0, Decimal("4.00000000"))]


def test_fee_shares_sum_to_the_fee(spark):
    text = ("Venta ctdo07/03/1900000102100000001300,00 Venta ctdo07/03/1900000102200000002200,00 "
            "Venta ctdo07/03/1900000102300000003100,00 ARANCEL-$10,00 00450111/03/2019 F. Pres08/03/2019")
    st = _statement(spark, "2019-03-maestro-a.pdf", text)
    shares = X.fee_allocation(st).agg(F.sum("commission"), F.max("n_lines")).first()
    assert abs(shares[0] - Decimal("10")) <= shares[1] * Decimal("0.000000005")


def test_branch_variants_fold_blanks_case_and_accents(spark):
    from batchrecon.operators import analytics as A

    coupons = spark.createDataFrame(
        [("Villa María",), ("villa maria",), (" VILLA  MARÍA\t",), ("Centro",), ("Centro",), (None,)],
        "branch string",
    )
    settlements = spark.createDataFrame([("villa  maria",), ("centro",), ("Norte",)], "branch string")
    got = {tuple(r) for r in A.branch_name_variants(coupons, settlements).collect()}
    assert got == {
        ("Villa María", "villa maria", 1, 0),
        ("villa maria", "villa maria", 1, 0),
        (" VILLA  MARÍA\t", "villa maria", 1, 0),
        ("villa  maria", "villa maria", 0, 1),
        ("Centro", "centro", 2, 0),
        ("centro", "centro", 0, 1),
    }
