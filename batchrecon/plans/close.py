"""Month-end close: load what arrived, reconcile the month, write its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import coupons as C
from ..operators.reconcile import reconcile, reconcile_period
from ..sources.statement_files import scan_statement_files, utf8_pages
from ..session import fresh_dir
from .commits import commit, new_run, read_committed
from .export import export_month
from .ledger import append_coupons, append_settlements, read_coupon_store, read_settlement_store
from .loads import decode_landing_files, extract_pages, file_lines_and_rejects, parsed_once


def raw_reconciliation(coupon_lines: DataFrame, page_lines: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Reconcile straight from raw inputs: parsed uploads against extracted lines."""
    accepted = C.accepted(C.parse_coupons(coupon_lines))
    return reconcile(accepted, page_lines.unionByName(file_lines))


def load_new(spark: SparkSession, coupon_lines: DataFrame, statement_pages: DataFrame, statement_files: DataFrame,
             root: str, decoder=utf8_pages) -> None:
    """Load upload files and statements that no earlier load under ``root`` has read.

    Coupons, settlement lines, rejects and the paths read all belong to one run, which is
    committed last: a load that stops on the way leaves nothing behind that readers see.
    """
    run, log = new_run(), f"{root}/_commits/log"

    def add(rows: DataFrame, table: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/{table}")

    uploads = coupon_lines.join(read_committed(spark, f"{root}/loaded_uploads", log, "file_path string"), "file_path", "left_anti")
    parsed = parsed_once(uploads)
    append_coupons(C.accepted(parsed), f"{root}/coupons", run)
    add(C.rejected(parsed), "quarantine/coupons")
    add(uploads.select("file_path").distinct(), "loaded_uploads")

    seen = read_committed(spark, f"{root}/loaded_statements", log, "path string")
    pages = statement_pages.join(seen, "path", "left_anti")
    files = scan_statement_files(statement_files).join(seen, "path", "left_anti")
    page_lines, page_rejects = extract_pages(pages)
    file_lines, file_rejects = file_lines_and_rejects(decode_landing_files(spark, files, f"{fresh_dir(spark, 'decoded')}/rows", decoder))
    append_settlements(page_lines.unionByName(file_lines), f"{root}/settlements", run)
    add(page_rejects.unionByName(file_rejects), "quarantine/statements")
    add(pages.select("path").union(files.select("path")).distinct(), "loaded_statements")
    commit(spark, log, run)


def close_month(spark: SparkSession, coupon_lines: DataFrame, statement_pages: DataFrame,
                statement_files: DataFrame, root: str, month: int, year: int,
                generated_on=None, decoder=utf8_pages) -> DataFrame:
    """Run one month's close under ``root``.

    Loads what is new (``load_new``), reconciles the month from the stores and writes its
    reports to ``root/reports/<yyyy-mm>``.  Returns the month's reconciliation.  A close that
    was stopped, or one that must be repeated, can be run again.
    """
    load_new(spark, coupon_lines, statement_pages, statement_files, root, decoder)
    log = f"{root}/_commits/log"
    recon = reconcile_period(read_coupon_store(spark, f"{root}/coupons", log, (year, month)),
                             read_settlement_store(spark, f"{root}/settlements", log, (year, month)), month, year)
    export_month(recon, f"{root}/reports/{year:04d}-{month:02d}", month, year, generated_on)
    return recon
