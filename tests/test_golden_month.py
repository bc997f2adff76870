"""The hand-checked month end to end: coupons, statements, reconciliation, report."""

from decimal import Decimal

import golden
from batchrecon.operators import coupons as C
from batchrecon.operators import extraction as X
from batchrecon.operators import reconcile as R
from batchrecon.operators import reports as REP
from batchrecon.operators import statements as S
from compare import bag


def _lines(spark):
    return X.settlement_lines(S.with_route(S.statement_text(golden.pages_df(spark))))


def test_statements_extract_to_expected_lines(spark):
    got = _lines(spark).select(*X.SETTLEMENT_COLUMNS).collect()
    assert bag(got) == bag(golden.SETTLEMENTS)


def test_word_broken_across_pages_is_rejoined(spark):
    rows = _lines(spark).where("batch = 12").collect()
    assert [(r.settlement_no, r.amount) for r in rows] == [(1002, Decimal("800.00"))]


def test_international_charge_counts_in_tax_and_extras(spark):
    row = _lines(spark).where("batch = 24").first()
    assert (row.tax, row.extras) == (Decimal("6.00000000"), Decimal("6.00000000"))


def test_unsupported_card_yields_nothing_and_is_not_rejected(spark):
    statements = S.with_route(S.statement_text(golden.pages_df(spark)))
    assert X.statement_rejects(statements).count() == 0
    assert _lines(spark).where("card = 'mastercard'").count() == 0


def test_coupons_parse(spark):
    parsed = C.parse_coupons(golden.coupon_lines_df(spark))
    assert C.rejected(parsed).count() == 0
    rows = C.accepted(parsed).orderBy("line_no").collect()
    assert [(r.branch, r.card, r.batch) for r in rows[:2]] == [("villa maría", "visa", 11)] * 2
    assert rows[-1].amount == Decimal("75.25")


def test_reconciliation_of_the_month(spark):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    recon = R.reconcile(coupons, _lines(spark))
    assert bag(recon.collect()) == bag(golden.RECONCILIATION)


def test_statuses_partition_the_month(spark):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    recon = R.reconcile(coupons, _lines(spark))
    n = recon.count()
    assert R.paid(recon).count() + R.unpaid(recon).count() + R.mismatched(recon).count() == n


def test_unpaid_report_text(spark):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    recon = R.reconcile(coupons, _lines(spark))
    docs = REP.month_documents(recon, 3, 2019, "2019-04-05")
    unpaid = [r.text for r in docs.where("status = 'unpaid'").orderBy("line_no").collect()]
    assert unpaid == golden.UNPAID_REPORT
    empty = docs.where("status = 'mismatched'").count()
    assert empty == 4
