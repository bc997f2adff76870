"""Payments of later months, sales sent again, reissued statements and changed reports.

All rows are made up for the tests.
"""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from batchrecon import jobs
from batchrecon.operators.extraction import LINE_COLUMNS, settlement_lines
from batchrecon.operators.statements import with_route
from batchrecon.plans import reissued
from batchrecon.plans.close import raw_reconciliation
from batchrecon.plans.resent import held_by
from batchrecon.sources.statement_files import decode_statements, scan_statement_files
from compare import bag
from testdata import data_dir

LINES = "file_path string, line_no int, line string, received_at timestamp"


def test_only_lines_left_out_name_the_file_that_holds_their_sale(spark):
    coupons = ["m/x.csv", "m/x.csv", "m/y.csv", "m/y.csv", "m/z.csv", "m/n/x.csv", "alone.csv", "other.csv", None]
    rows = spark.createDataFrame(list(enumerate(coupons, 2)), "line_no int, file_path string").selectExpr(
        "file_path", "line_no", "date'2020-02-01' AS sale_date", "'centro' AS branch", "'visa' AS card", "7L AS batch", "CAST(1 AS decimal(18,2)) AS amount")
    rows = rows.union(rows.where("line_no = 2").withColumn("branch", F.lit(None)))
    arrivals = spark.createDataFrame([("m/x.csv", None), ("m/y.csv", 2), ("m/z.csv", 1), ("m/n/x.csv", None), ("alone.csv", None), ("other.csv", None)],
                                     "file_path string, received_at int")
    found = held_by(rows, arrivals).select("file_path", "line_no", "kept_file").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        ("m/x.csv", 2, "m/y.csv"), ("m/x.csv", 3, "m/y.csv"), ("m/y.csv", 4, None), ("m/y.csv", 5, None), ("m/z.csv", 6, "m/y.csv"),
        ("m/n/x.csv", 7, None), ("alone.csv", 8, None), ("other.csv", 9, "alone.csv")]  # rows without a file or branch match no sale


def test_lines_of_files_alone_in_their_folder_are_not_counted(spark):
    lines = spark.range(100).selectExpr("if(id < 90, 'm/1/x.csv', 'm/2/' || id % 2 || '.csv') AS file_path", "int(id) AS line_no", "date'2020-02-01' AS sale_date",
                                        "'centro' AS branch", "'visa' AS card", "id div 2 AS batch", "CAST(1 AS decimal(18,2)) AS amount")
    arrivals = spark.createDataFrame([("m/1/x.csv", 1), ("m/2/0.csv", 1), ("m/2/1.csv", 2)], "file_path string, received_at int")
    found = held_by(lines, arrivals)
    assert Counter((r.file_path, r.kept_file) for r in found.collect()) == {("m/1/x.csv", None): 90, ("m/2/0.csv", None): 5, ("m/2/1.csv", "m/2/0.csv"): 5}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    counting = plan[plan.index("Aggregate ["):]
    assert "Join Inner" in counting and "n_files" in counting  # a plan lists its last step first


def test_resent_load_of_stored_uploads(spark):
    folder = data_dir("sf0.001")
    arrived = {r.file_path: r.received_at for r in jobs.coupon_lines(spark, folder).select("file_path", "received_at").distinct().collect()}
    sales = defaultdict(lambda: defaultdict(list))
    for r in jobs.accepted_coupons(spark, folder).collect():
        sales[(r.file_path.rpartition("/")[0], *r[2:])][r.file_path].append(tuple(r))
    want = [row for files in sales.values() for row in files[min(files, key=lambda f: (-len(files[f]), arrived[f], f))]]
    assert bag(jobs.resent_coupon_load(spark, folder).collect()) == bag(want)


def _version(spark, path, day, amounts):
    rows = spark.createDataFrame([(path, i, day) for i in amounts], "path string, line_no int, day int")
    empty = {c: F.lit(None) for c in LINE_COLUMNS if c not in ("path", "line_no")}
    time = F.make_timestamp_ntz(F.lit(2021), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    typed = spark.createDataFrame([], reissued.LINES_SCHEMA)
    return typed.unionByName(rows.withColumns(empty).withColumn("arrived", time).drop("day"))


def test_newer_downloads_replace_older_ones(spark, scratch):
    first, copy, other = "in/m/2020-11-Visa-Centro.pdf", "in/m/2020-11-visa-centro (1).pdf", "in/n/2020-11-Visa-Centro.pdf"
    state = lambda: sorted((r.path, r.line_no) for r in reissued.current_lines(spark, scratch).collect())
    reissued.load_versions(_version(spark, first, None, [1, 2]).union(_version(spark, other, 3, [1])), scratch)
    assert state() == [(first, 1), (first, 2), (other, 1)]
    for _ in range(2):  # loading again changes nothing
        reissued.load_versions(_version(spark, copy, 5, [1, 1, 3]), scratch)
        assert state() == [(copy, 1), (copy, 1), (copy, 3), (other, 1)]
    reissued.load_versions(_version(spark, first, 4, [9]), scratch)  # an older download that comes late
    assert state() == [(copy, 1), (copy, 1), (copy, 3), (other, 1)]
    assert {(r.path, r.replaced_by) for r in reissued.replaced_versions(spark, scratch).collect()} == {(first, copy)}


def test_reissued_load_keeps_statements_with_one_version(spark):
    folder = data_dir("sf0.001")
    found = jobs.reissued_statement_load(spark, folder).collect()
    everything, kept = bag(jobs.settlement_union(spark, folder).collect()), bag(found)
    copies = {r.path for r in found if " (" in r.path}
    assert found and len({r.path for r in found}) > len(copies)
    assert all(everything[row] == n for row, n in kept.items() if row[0] not in copies)


def test_report_changes(spark):
    folder, since = data_dir("sf0.001"), "2021-01-01"
    now = {tuple(r[:5]): tuple(r[5:]) for r in jobs.raw_reconciliation(spark, folder).collect()}
    early_files = jobs.statement_files(spark, folder).where(F.col("modification_time") < since)
    decoded = decode_statements(scan_statement_files(early_files)).where("reason is null")
    before = {tuple(r[:5]): tuple(r[5:]) for r in raw_reconciliation(
        jobs.coupon_lines(spark, folder).where(F.col("received_at") < since), jobs.settlement_lines(spark, folder),
        settlement_lines(with_route(decoded))).collect()}
    changed = {tuple(r[:5]): tuple(r[5:]) for r in jobs.report_changes(spark, folder, since).collect()}
    old = lambda key: (before[key][1], before[key][2], before[key][5]) if key in before else (None, None, None)
    assert changed == {key: (*row, *old(key)) for key, row in now.items() if before.get(key) != row} and 0 < len(changed) < len(now)
    assert jobs.report_changes(spark, folder, "2100-01-01").count() == 0
