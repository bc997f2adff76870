"""Jobs that write: stores, quarantines, exports, month close and upsert."""

import datetime as dt
import glob
import os

import golden
import pytest
from batchrecon import jobs, session
from batchrecon.operators import coupons as C
from batchrecon.operators import reconcile as R
from batchrecon.operators import reports as REP
from batchrecon.operators.analytics import repeated_coupon_uploads
from batchrecon.plans import export, loads
from batchrecon.plans.close import close_month
from batchrecon.plans.upsert import stored_reconciliation, totals, upsert, write_state
from compare import bag
from testdata import data_dir


def test_strict_coupon_load_writes_nothing(spark, scratch):
    raw = golden.coupon_lines_df(spark, golden.COUPON_CSV + ["bad;line"])
    with pytest.raises(loads.RejectedInput):
        loads.load_coupons(raw, f"{scratch}/coupons", f"{scratch}/quarantine", strict=True)
    assert not os.path.exists(f"{scratch}/coupons")


def test_appends_keep_earlier_rows(spark):
    folder = data_dir("sf0.001")
    assert jobs.coupon_append(spark, folder).count() == (
        jobs.coupon_ledger(spark, folder).count() + jobs.accepted_coupons(spark, folder).count()
    )
    assert jobs.settlement_append(spark, folder).count() == (
        jobs.settlement_ledger(spark, folder).count() + jobs.settlement_lines(spark, folder).count()
    )


def _files_df(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2020, 12, 1), len(c), c) for p, c in rows],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )


def test_statement_file_load_decodes_once_and_rejects_broken_files(spark, scratch):
    daily = "\f".join(golden.PAGES["2019-03-Visa-Villa María.pdf"]).encode("utf-8")
    files = _files_df(spark, [
        ("entrada/m1/2019-03-Visa-Villa María.pdf", daily),
        ("entrada/m1/2019-03-Cabal-Centro.pdf", b"\xff\xfe\x00broken"),
        ("entrada/m1/procesados/2019-03-Visa-Villa María.pdf", daily),
        ("entrada/m1/2019-03-Visa-Centro.PDF", daily),
    ])
    lines = loads.load_statement_files(spark, files, f"{scratch}/s", f"{scratch}/q", f"{scratch}/d")
    assert lines.count() == 3
    rejects = [tuple(r) for r in spark.read.parquet(f"{scratch}/q").collect()]
    assert rejects == [("entrada/m1/2019-03-Cabal-Centro.pdf", None, "decode")]


def test_exports_write_one_ordered_document_per_status(spark, scratch):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    settlements = spark.createDataFrame(golden.SETTLEMENTS, ",".join([
        "branch string", "card string", "pay_date date", "settlement_no bigint", "batch bigint",
        "amount decimal(18,2)", "commission decimal(24,8)", "tax decimal(24,8)", "extras decimal(24,8)"]))
    recon = R.reconcile(coupons, settlements)
    export.export_month(recon, f"{scratch}/r", 3, 2019, "2019-04-05")
    for status in ["paid", "unpaid", "mismatched"]:
        parts = glob.glob(f"{scratch}/r/status={status}/part-*")
        assert len(parts) == 1
    text = open(glob.glob(f"{scratch}/r/status=unpaid/part-*")[0], encoding="utf-8").read()
    assert text == "\n".join(golden.UNPAID_REPORT) + "\n"
    export.export_all_months(recon, f"{scratch}/all", "2019-04-05")
    os.makedirs(f"{scratch}/all/year=2018/month=1/status=paid", exist_ok=True)
    export.export_all_months(recon, f"{scratch}/all", "2019-04-06")
    assert os.path.isdir(f"{scratch}/all/year=2018/month=1/status=paid")
    again = open(glob.glob(f"{scratch}/all/year=2019/month=3/status=paid/part-*")[0], encoding="utf-8").read()
    assert again.startswith("Generado el 2019-04-06\n")


def test_long_documents_split_into_part_files_in_line_order(spark, scratch):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    settlements = spark.createDataFrame(golden.SETTLEMENTS, ",".join([
        "branch string", "card string", "pay_date date", "settlement_no bigint", "batch bigint",
        "amount decimal(18,2)", "commission decimal(24,8)", "tax decimal(24,8)", "extras decimal(24,8)"]))
    docs = REP.month_documents(R.reconcile(coupons, settlements), 3, 2019, "2019-04-05")
    # Adaptive execution would merge these tiny ranges back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        REP.write_documents(docs, f"{scratch}/r", ["status"], lines_per_file=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    unpaid = sorted(glob.glob(f"{scratch}/r/status=unpaid/part-*"))
    assert len(unpaid) > 1
    text = "".join(open(p, encoding="utf-8").read() for p in unpaid)
    assert text == "\n".join(golden.UNPAID_REPORT) + "\n"


def test_upsert_leaves_untouched_partitions_and_counts_repeats(spark, scratch):
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark))).select(*C.COUPON_COLUMNS)
    settlements = spark.createDataFrame(golden.SETTLEMENTS, ",".join([
        "branch string", "card string", "pay_date date", "settlement_no bigint", "batch bigint",
        "amount decimal(18,2)", "commission decimal(24,8)", "tax decimal(24,8)", "extras decimal(24,8)"]))
    path = f"{scratch}/state"
    write_state(totals(coupons, settlements), path)
    files = lambda month: {p: os.path.getmtime(p) for p in glob.glob(f"{path}/year=2019/month={month}/run=*/*.parquet")}
    march, april = files(3), files(4)
    upsert(spark, path, coupons.where("batch = 11"), settlements.limit(0))
    assert files(4) == april and april and files(3).items() > march.items()
    row = stored_reconciliation(spark, path).where("batch = 11").first()
    assert str(row.presented) == "2600.00" and row.status == "mismatched"


def test_month_close_does_not_reload_statements(spark, scratch):
    folder = data_dir("sf0.001")
    args = (jobs.coupon_lines(spark, folder), jobs.statement_pages(spark, folder), jobs.statement_files(spark, folder))
    first = close_month(spark, *args, scratch, 3, 2020, "2020-04-05").collect()
    n_lines = spark.read.parquet(f"{scratch}/settlements").count()
    second = close_month(spark, *args, scratch, 3, 2020, "2020-04-05").collect()
    assert spark.read.parquet(f"{scratch}/settlements").count() == n_lines
    assert bag(first) == bag(second)
    raw = jobs.raw_reconciliation(spark, folder).where("month = 3 and year = 2020")
    assert bag(first) == bag(raw.collect())
    assert len(glob.glob(f"{scratch}/reports/2020-03/status=*/part-*")) == 3


@pytest.mark.parametrize("lines_per_file", [3, 1_000_000])
def test_report_export_reads_back_exactly_the_exported_lines(spark, lines_per_file):
    folder = data_dir("sf0.001")
    # Adaptive execution would merge these tiny ranges back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        read = jobs.report_export(spark, folder, 3, 2019, "2019-04-05", lines_per_file).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = jobs.monthly_export(spark, folder, 3, 2019, "2019-04-05").select("status", "line_no", "text").collect()
    assert bag(read) == bag(want)
    assert {r.status for r in read} == {"paid", "unpaid", "mismatched"}


def test_coupon_typed_splits_into_accepted_and_typed_rejects(spark):
    folder = data_dir("odd")
    typed = jobs.coupon_typed(spark, folder).collect()
    complete = [r for r in typed if None not in (r.sale_date, r.batch, r.amount)]
    accepted = jobs.accepted_coupons(spark, folder).collect()
    assert bag(complete) == bag(accepted)
    rejects = jobs.coupon_rejects(spark, folder).where("reason != 'fields'").collect()
    assert sorted((r.file_path, r.line_no) for r in rejects) == sorted(
        (r.file_path, r.line_no) for r in typed if None in (r.sale_date, r.batch, r.amount))


def test_period_filter_keeps_exactly_one_sale_month(spark):
    folder = data_dir("odd")
    got = jobs.period_filter(spark, folder, 3, 2019).collect()
    every = jobs.coupon_ledger(spark, folder).collect()
    want = [r for r in every if r.sale_date is not None and (r.sale_date.year, r.sale_date.month) == (2019, 3)]
    assert bag(got) == bag(want)


def test_repeated_uploads_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 100)
    scanned = spark.range(1000).selectExpr("concat('cupones/m1/2019-03/', id % 2, '.csv') as file_path", "cast(id div 2 as string) as line")
    repeated = repeated_coupon_uploads(scanned)
    assert repeated.rdd.getNumPartitions() == 10
    assert repeated.count() == 500 and repeated.where("merchant = 'm1' and n_files = 2 and n_lines = 2").count() == 500


def test_very_large_loads_get_larger_parts_before_more_of_them(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    monkeypatch.setattr(session, "LARGE_PART_ROWS", 50)
    assert [session.part_count(spark.range(n)) for n in (0, 10, 11, 1995, 5000, 10_001)] == [1, 1, 2, 200, 200, 201]
    assert session.part_count(spark.range(100), 20) == 5
