"""Named jobs over a folder of the store's tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``coupon_lines``, ``statement_pages``, ``statement_files``,
``coupon_ledger``, ``settlement_ledger``) and returns the job's result as a
DataFrame.  Jobs that also write (loads, exports) put their files under the
session's shared folder (``batchrecon.session``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import KEY
from .functions.dates import day_first_date
from .functions.keys import integer_id
from .functions.money import MONEY, coupon_amount
from .operators import analytics as A
from .operators import coupons as C
from .operators import extraction as X
from .operators import reconcile as R
from .operators import reports as REP
from .operators import statements as S
from .sources.statement_files import decode_pages, scan_statement_files, utf8_pages
from .sources.tables import read_table

# Period used by the one-month jobs unless another is given.
DEFAULT_MONTH, DEFAULT_YEAR = 3, 2019


# ---------------------------------------------------------------- inputs

def coupon_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coupon_ledger")


def settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "settlement_ledger")


def coupon_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coupon_lines")


def statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_pages")


def statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_files")


def routed_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement texts of ``statement_pages`` with card, branch and layout."""
    return S.with_route(S.statement_text(statement_pages(spark, folder)))


def routed_file_statements(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    """Decoded landing-folder statements (``statement_files``) with routing."""
    decoded = decoded_file_statements(spark, folder, decoder)
    return S.with_route(decoded.where(F.col("reason").isNull()).drop("reason"))


def decoded_file_statements(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    """Landing-folder statements decoded once, into a table that later steps read."""
    from .plans.loads import decode_landing_files
    from .session import fresh_dir

    return decode_landing_files(spark, statement_files(spark, folder), fresh_dir(spark, "decoded"), decoder)


def parsed_coupons(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_coupons(coupon_lines(spark, folder))


def accepted_coupons(spark: SparkSession, folder: str) -> DataFrame:
    return C.accepted(parsed_coupons(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconcile(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


# ---------------------------------------------------------------- reconciliation

def presented_batches(spark: SparkSession, folder: str) -> DataFrame:
    return R.presented_batches(coupon_ledger(spark, folder))


def settled_batches(spark: SparkSession, folder: str) -> DataFrame:
    return R.settled_batches(settlement_ledger(spark, folder))


def settlement_number_list(spark: SparkSession, folder: str) -> DataFrame:
    return R.settlement_number_list(settlement_ledger(spark, folder))


def batch_match(spark: SparkSession, folder: str) -> DataFrame:
    return R.batch_match(presented_batches(spark, folder), settled_batches(spark, folder))


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reconciliation(spark, folder)


def cross_month_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's batches with their payments of whatever month."""
    from .operators.cross_month import reconcile_by_day

    return reconcile_by_day(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


def period_reconciliation(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return R.reconcile_period(coupon_ledger(spark, folder), settlement_ledger(spark, folder), month, year)


def paid_batches(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                 year: int = DEFAULT_YEAR) -> DataFrame:
    return R.paid(period_reconciliation(spark, folder, month, year))


def unpaid_batches(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    return R.unpaid(period_reconciliation(spark, folder, month, year))


def mismatched_batches(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    return R.mismatched(period_reconciliation(spark, folder, month, year))


def period_filter(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored coupons sold in one month; the date range reaches the Parquet scan."""
    return coupon_ledger(spark, folder).where(R.in_month("sale_date", month, year))


def rounded_differences(spark: SparkSession, folder: str) -> DataFrame:
    return R.rounded_differences(batch_match(spark, folder))


def orphan_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return R.orphan_settlements(presented_batches(spark, folder), settled_batches(spark, folder))


def period_columns(spark: SparkSession, folder: str) -> DataFrame:
    return A.period_columns(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


# ---------------------------------------------------------------- reports

def report_cells(spark: SparkSession, folder: str) -> DataFrame:
    return REP.report_cells(ledger_reconciliation(spark, folder))


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return REP.report_rows(ledger_reconciliation(spark, folder))


def report_document(spark: SparkSession, folder: str, generated_on=None) -> DataFrame:
    """The three reports of every month; the ledgers are reconciled once, into a written table."""
    from .session import written

    return REP.report_documents(written(ledger_reconciliation(spark, folder), "reconciliation"), generated_on)


# ---------------------------------------------------------------- coupons

def coupon_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return C.scan_coupon_lines(coupon_lines(spark, folder))


def coupon_field_check(spark: SparkSession, folder: str) -> DataFrame:
    return C.field_check(C.scan_coupon_lines(coupon_lines(spark, folder)))


def _five_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    return C.replaced_fields(C.scan_coupon_lines(coupon_lines(spark, folder)))


def coupon_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every five-field line typed by position; a field that does not convert is null."""
    typed = C.typed_coupon_lines(C.scan_coupon_lines(coupon_lines(spark, folder)))
    return typed.where(F.col("n_fields") == len(C.COUPON_FIELDS)).select(
        "file_path", "line_no", *C.COUPON_COLUMNS)


def coupon_amounts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _five_field_lines(spark, folder)
    raw = F.get(F.col("fields"), 4)
    return rows.select("file_path", "line_no", raw.alias("raw"), coupon_amount(raw).alias("amount"))


def day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    rows = _five_field_lines(spark, folder)
    raw = F.get(F.col("fields"), 0)
    return rows.select("file_path", "line_no", raw.alias("raw"), day_first_date(raw).alias("sale_date"))


def integer_ids(spark: SparkSession, folder: str) -> DataFrame:
    rows = _five_field_lines(spark, folder)
    raw = F.get(F.col("fields"), 3)
    return rows.select("file_path", "line_no", raw.alias("raw"), integer_id(raw).alias("batch"))


def lowercase_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.lowercase_keys(_five_field_lines(spark, folder))


def coupon_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return C.rejected(parsed_coupons(spark, folder))


def coupon_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.coupon_file_summary(coupon_lines(spark, folder), parsed_coupons(spark, folder))


def late_coupon_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_coupon_lines(accepted_coupons(spark, folder))


def repeated_coupon_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeated_coupon_uploads(C.scan_coupon_lines(coupon_lines(spark, folder)))


# ---------------------------------------------------------------- statements

def statement_text(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_text(statement_pages(spark, folder))


def statement_name_fields(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_names(statement_pages(spark, folder))


def statement_route(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_routes(statement_pages(spark, folder))


def statement_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return S.statement_amounts(S.statement_text(statement_pages(spark, folder)))


def daily_blocks(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.daily_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select("path", "block_no", "block")


def daily_pay_date(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.daily_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select(
        "path", "block_no", "pay_date", F.col("pay_date").isNotNull().alias("ok")
    )


def daily_fees(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.daily_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select("path", "block_no", "commission", "tax", "extras")


def daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    return X.daily_lines(X.daily_blocks(routed_statements(spark, folder)))


def daily_block_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    return X.declared_totals(X.daily_blocks(routed_statements(spark, folder)))


def itemised_blocks(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.itemised_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select("path", "block_no", "block")


def itemised_header(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.itemised_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select(
        "path", "block_no", "pay_date", "settlement_no", F.col("pay_date").isNotNull().alias("ok")
    )


def itemised_single_fees(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.itemised_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select("path", "block_no", "commission", "vat")


def itemised_summed_fees(spark: SparkSession, folder: str) -> DataFrame:
    blocks = X.itemised_blocks(routed_statements(spark, folder))
    return blocks.where(F.col("block").isNotNull()).select(
        "path", "block_no", "withholdings", "advance", "international", "tax", "extras"
    )


def itemised_lines(spark: SparkSession, folder: str) -> DataFrame:
    return X.itemised_lines(X.itemised_blocks(routed_statements(spark, folder)))


def fee_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return X.fee_allocation(routed_statements(spark, folder))


def settlement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return X.settlement_lines(routed_statements(spark, folder))


def statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return X.statement_rejects(routed_statements(spark, folder))


def statement_extraction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.extraction_summary(routed_statements(spark, folder))


# ---------------------------------------------------------------- statement files

def statement_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_statement_files(statement_files(spark, folder)).select("path", "length", "modification_time")


def statement_page_text(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    pages = decode_pages(scan_statement_files(statement_files(spark, folder)), decoder)
    return pages.where(F.col("reason").isNull()).select("path", "page_no", "text")


def file_settlement_lines(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    """Settlement lines of the landing folder's statement files."""
    return X.settlement_lines(routed_file_statements(spark, folder, decoder))


def statement_file_rejects(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    from .plans.loads import file_statements

    statements, undecodable = file_statements(decoded_file_statements(spark, folder, decoder))
    return undecodable.unionByName(X.statement_rejects(statements))


def settlement_union(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_lines(spark, folder).unionByName(file_settlement_lines(spark, folder))


def advance_tax_correction(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["path", "text", "card", "branch", "layout"]
    return X.advance_tax_correction(routed_statements(spark, folder).select(*columns).unionByName(
        routed_file_statements(spark, folder).select(*columns)))


def processor_balance(spark: SparkSession, folder: str) -> DataFrame:
    return A.processor_balance(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


def late_statement_files(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    return A.late_statement_files(scan_statement_files(statement_files(spark, folder)), max_days)


def duplicate_statements(spark: SparkSession, folder: str) -> DataFrame:
    page_texts = S.statement_text(statement_pages(spark, folder)).select("path", "text")
    decoded = decoded_file_statements(spark, folder)
    file_texts = decoded.where(F.col("reason").isNull()).select("path", "text")
    return A.duplicate_statements(page_texts.unionByName(file_texts))


def duplicate_statement_groups(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.components import statement_groups

    return statement_groups(settlement_union(spark, folder))


def missing_statements(spark: SparkSession, folder: str) -> DataFrame:
    paths = statement_pages(spark, folder).select("path").unionByName(
        statement_files(spark, folder).select("path")
    )
    return A.missing_statements(accepted_coupons(spark, folder), paths)


# ---------------------------------------------------------------- ledger analytics

def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_lag(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


def lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.lag_summary(payment_lag(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_lag_quantiles(payment_lag(spark, folder))


def approx_distinct_batches(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_batches(coupon_ledger(spark, folder))


def fee_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.fee_rates(settlement_ledger(spark, folder))


def fee_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.fee_rate_outliers(fee_rates(spark, folder))


def reconciliation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return A.reconciliation_rollup(ledger_reconciliation(spark, folder))


def branch_card_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return A.branch_card_pivot(presented_batches(spark, folder))


def top_mismatches(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return A.top_mismatches(ledger_reconciliation(spark, folder), top)


def unpaid_aging(spark: SparkSession, folder: str, as_of="2020-01-31") -> DataFrame:
    return A.unpaid_aging(ledger_reconciliation(spark, folder), coupon_ledger(spark, folder), as_of)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_trend(presented_batches(spark, folder))


def running_unpaid_balance(spark: SparkSession, folder: str) -> DataFrame:
    return A.running_unpaid_balance(ledger_reconciliation(spark, folder))


def late_month_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_month_settlements(ledger_reconciliation(spark, folder), settled_batches(spark, folder))


def duplicate_settlement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_settlement_lines(settlement_ledger(spark, folder))


def branch_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return A.branch_name_variants(coupon_ledger(spark, folder), settlement_ledger(spark, folder))


# ---------------------------------------------------------------- loads and exports
# These write under a fresh folder of the session's shared root and return
# the rows the job produced.

def coupon_load(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.loads import load_coupons
    from .session import fresh_dir

    run = fresh_dir(spark, "coupon-load")
    return load_coupons(coupon_lines(spark, folder), f"{run}/coupons", f"{run}/quarantine")


def resent_coupon_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load coupon uploads; sales that several files of a month hold count once."""
    from .plans.resent import load_resent_coupons
    from .session import fresh_dir

    run = fresh_dir(spark, "resent-coupon-load")
    return load_resent_coupons(coupon_lines(spark, folder), f"{run}/coupons", f"{run}/quarantine", f"{run}/left_out")


def coupon_append(spark: SparkSession, folder: str) -> DataFrame:
    """The coupon store after appending this load to a store holding ``coupon_ledger``."""
    from .plans.ledger import append_coupons, read_coupon_store
    from .plans.loads import load_coupons
    from .session import fresh_dir

    run = fresh_dir(spark, "coupon-append")
    append_coupons(coupon_ledger(spark, folder), f"{run}/coupons")
    load_coupons(coupon_lines(spark, folder), f"{run}/coupons", f"{run}/quarantine")
    return read_coupon_store(spark, f"{run}/coupons")


def statement_page_load(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.loads import load_statement_pages
    from .session import fresh_dir

    run = fresh_dir(spark, "statement-load")
    return load_statement_pages(statement_pages(spark, folder), f"{run}/settlements", f"{run}/quarantine")


def settlement_append(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement store after appending extracted lines to one holding ``settlement_ledger``."""
    from .plans.ledger import append_settlements, read_settlement_store
    from .plans.loads import load_statement_pages
    from .session import fresh_dir

    run = fresh_dir(spark, "settlement-append")
    append_settlements(settlement_ledger(spark, folder), f"{run}/settlements")
    load_statement_pages(statement_pages(spark, folder), f"{run}/settlements", f"{run}/quarantine")
    return read_settlement_store(spark, f"{run}/settlements")


def statement_file_load(spark: SparkSession, folder: str, decoder=utf8_pages) -> DataFrame:
    from .plans.loads import load_statement_files
    from .session import fresh_dir

    run = fresh_dir(spark, "statement-file-load")
    return load_statement_files(spark, statement_files(spark, folder), f"{run}/settlements",
                                f"{run}/quarantine", f"{run}/decoded", decoder)


def reissued_statement_load(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement table after loading decoded statements, then the landing folder's newer downloads."""
    from .plans.reissued import current_lines, load_versions, version_lines
    from .session import fresh_dir

    store = f"{fresh_dir(spark, 'reissued')}/settlements"
    pages = version_lines(S.statement_text(statement_pages(spark, folder)))
    load_versions(pages.withColumn("arrived", F.lit(None).cast("timestamp_ntz")), store)
    # A file without a time is still later than the statements decoded before.
    time = F.coalesce(F.col("modification_time").cast("timestamp_ntz"), F.lit("0001-01-01").cast("timestamp_ntz"))
    arrivals = statement_files(spark, folder).groupBy("path").agg(F.max(time).alias("arrived"))
    decoded = decoded_file_statements(spark, folder)
    load_versions(version_lines(decoded.where("reason is null")).join(arrivals, "path"), store)
    return current_lines(spark, store)


def ledger_views(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.ledger import register_views

    return register_views(spark, coupon_ledger(spark, folder), settlement_ledger(spark, folder))


def monthly_export(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                   year: int = DEFAULT_YEAR, generated_on=None) -> DataFrame:
    from .plans.export import export_month
    from .session import fresh_dir

    recon = period_reconciliation(spark, folder, month, year)
    return export_month(recon, fresh_dir(spark, "reports"), month, year, generated_on)


def report_export(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH,
                  year: int = DEFAULT_YEAR, generated_on=None, lines_per_file: int = REP.LINES_PER_FILE) -> DataFrame:
    """Write one month's three reports, then read the files back: ``(status, line_no, text)``.

    The result shows exactly what a reader of the report folder gets.
    """
    from .plans.export import export_month
    from .session import fresh_dir

    out = fresh_dir(spark, "reports")
    export_month(period_reconciliation(spark, folder, month, year), out, month, year, generated_on, lines_per_file)
    return REP.read_documents(spark, out, ["status"])


def all_months_export(spark: SparkSession, folder: str, generated_on=None) -> DataFrame:
    from .plans.export import export_all_months
    from .session import fresh_dir

    return export_all_months(ledger_reconciliation(spark, folder), fresh_dir(spark, "reports"), generated_on)


def raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.close import raw_reconciliation as reconcile_raw

    return reconcile_raw(coupon_lines(spark, folder), settlement_lines(spark, folder),
                         file_settlement_lines(spark, folder))


def report_changes(spark: SparkSession, folder: str, since="2021-01-15 00:00:00") -> DataFrame:
    """Batches reported differently now than before the uploads and statement files that arrived from ``since`` on.

    Every input is parsed once, into tables that tell early from late arrivals.
    """
    from .operators.changes import report_changes as changes
    from .plans.loads import decode_landing_files
    from .session import fresh_dir, written

    def split(rows: DataFrame, time: str, parse) -> DataFrame:
        early = F.coalesce(F.col(time).cast("timestamp_ntz") < F.lit(str(since)).cast("timestamp_ntz"), F.lit(False))
        return parse(rows.where(early)).withColumn("early", F.lit(True)).unionByName(parse(rows.where(~early)).withColumn("early", F.lit(False)))

    def file_lines(files: DataFrame) -> DataFrame:
        decoded = decode_landing_files(spark, files, fresh_dir(spark, "decoded"))
        return X.settlement_lines(S.with_route(decoded.where("reason is null")))

    coupons = written(split(coupon_lines(spark, folder), "received_at", lambda rows: C.accepted(C.parse_coupons(rows))), "coupons")
    lines = written(settlement_lines(spark, folder).withColumn("early", F.lit(True)).unionByName(
        split(statement_files(spark, folder), "modification_time", file_lines)), "settlements")
    return changes(R.reconcile(coupons, lines), R.reconcile(coupons.where("early"), lines.where("early")))


def repaired_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation after branch spellings and doubled statement loads are corrected."""
    from .plans.repair import reconcile_repaired
    from .session import fresh_dir

    return reconcile_repaired(coupon_ledger(spark, folder), settlement_ledger(spark, folder),
                              f"{fresh_dir(spark, 'repaired')}/settlements")


# Month closed by default: the raw uploads hold the sales of 2020.
CLOSE_MONTH, CLOSE_YEAR = 3, 2020


def month_end_close(spark: SparkSession, folder: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR,
                    generated_on=None) -> DataFrame:
    from .plans.close import close_month
    from .session import fresh_dir

    return close_month(spark, coupon_lines(spark, folder), statement_pages(spark, folder),
                       statement_files(spark, folder), fresh_dir(spark, "close"), month, year, generated_on)


def reconciliation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reconciliation of both ledgers, then merged with the new uploads and statement files."""
    from .plans.upsert import totals, upsert, write_state
    from .session import fresh_dir

    path = f"{fresh_dir(spark, 'reconciliation')}/state"
    write_state(totals(coupon_ledger(spark, folder), settlement_ledger(spark, folder)), path)
    return upsert(spark, path, accepted_coupons(spark, folder), file_settlement_lines(spark, folder))


# ---------------------------------------------------------------- models and explanations

def settlement_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected pay dates of batches that neither their sale month nor the next one paid."""
    from .operators.forecast import forecast_pay_dates, late_payments
    from .session import shared_root

    shared_root(spark)
    settlements = settlement_ledger(spark, folder)
    batches = late_payments(ledger_reconciliation(spark, folder), settlements).checkpoint()
    known_until = settlements.agg(F.max("pay_date")).first()[0]
    return forecast_pay_dates(batches.where("first_pay is null"), batches.where("first_pay is not null"), known_until)


def mismatch_risk_model(spark: SparkSession, folder: str, train_until=(2019, 6)) -> DataFrame:
    from .operators.risk import batch_features, fit_and_score

    features = batch_features(coupon_ledger(spark, folder), ledger_reconciliation(spark, folder))
    return fit_and_score(features, train_until)


def split_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.split_payments import explain

    return explain(ledger_reconciliation(spark, folder), settled_batches(spark, folder),
                   presented_batches(spark, folder))


def fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.fee_breakdown(settlement_ledger(spark, folder))


def branch_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.branch_key_coverage(coupon_ledger(spark, folder), settlement_ledger(spark, folder))
