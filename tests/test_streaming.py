"""Restartable streams end where the batch jobs end, whatever the stops."""

import datetime as dt
import os

import golden
from batchrecon.operators import coupons as C
from batchrecon.operators import extraction as X
from batchrecon.operators import reconcile as R
from batchrecon.operators import statements as S
from batchrecon.streaming import loads, sources, totals
from compare import bag
from pyspark.sql import functions as F


def _write(root, rel, data, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _statement_bytes(name):
    return "\f".join(golden.PAGES[name]).encode("utf-8")


def test_statement_stream_loads_each_path_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    t0 = dt.datetime(2019, 4, 2)
    _write(landing, "entrada/m1/2019-03-Visa-Villa María.pdf", _statement_bytes("2019-03-Visa-Villa María.pdf"), t0)
    _write(landing, "entrada/m1/procesados/2019-03-Cabal-Centro.pdf", _statement_bytes("2019-03-Cabal-Centro.pdf"), t0)
    first = loads.incremental_statement_load(spark, landing, out, max_files=1).count()
    assert first == 3
    # A restart with one new file and one changed old file.
    _write(landing, "entrada/m1/2019-03-Maestro-Centro.pdf", _statement_bytes("2019-03-Maestro-Centro.pdf"),
           t0 + dt.timedelta(days=1))
    _write(landing, "entrada/m1/2019-03-Visa-Villa María.pdf", b"changed later", t0 + dt.timedelta(days=2))
    lines = loads.incremental_statement_load(spark, landing, out, max_files=1)
    expected = X.settlement_lines(S.with_route(S.statement_text(golden.pages_df(
        spark, {k: v for k, v in golden.PAGES.items() if k.startswith(("2019-03-Visa", "2019-03-Maestro"))},
        prefix="entrada/m1/"))))
    assert bag(lines.collect()) == bag(expected.collect())


def test_coupon_stream_and_reconciliation_stream(spark, scratch):
    uploads, landing, out = f"{scratch}/uploads", f"{scratch}/landing", f"{scratch}/out"
    t0 = dt.datetime(2019, 4, 2)
    half = len(golden.COUPON_CSV) // 2
    _write(uploads, "cupones/m1/2019-03/cupones.csv", "\n".join(golden.COUPON_CSV[:half]).encode(), t0)
    for i, name in enumerate(n for n in golden.PAGES):
        _write(landing, f"entrada/m1/{name}", _statement_bytes(name), t0 + dt.timedelta(hours=i))
    totals.reconciliation_stream(spark, uploads, landing, out, max_files=1)
    rest = [golden.COUPON_CSV[0]] + golden.COUPON_CSV[half:]
    _write(uploads, "cupones/m1/2019-03/cupones (2).csv", "\n".join(rest).encode(), t0 + dt.timedelta(days=1))
    got = totals.reconciliation_stream(spark, uploads, landing, out, max_files=1)
    coupons = C.accepted(C.parse_coupons(golden.coupon_lines_df(spark)))
    lines = X.settlement_lines(S.with_route(S.statement_text(golden.pages_df(spark, prefix="entrada/m1/"))))
    assert bag(got.collect()) == bag(R.reconcile(coupons, lines).collect())
    daily = totals.coupon_daily_totals(spark, uploads, f"{scratch}/daily")
    raw = golden.coupon_lines_df(spark, golden.COUPON_CSV[:half], "cupones/m1/2019-03/cupones.csv").unionByName(
        golden.coupon_lines_df(spark, rest, "cupones/m1/2019-03/cupones (2).csv"))
    expected = C.accepted(C.parse_coupons(raw)).groupBy("sale_date", "branch", "card").agg(
        F.sum("amount").cast("decimal(38,2)"), F.count("*"), F.countDistinct("file_path"))
    assert bag(daily.collect()) == bag(expected.collect())


def test_rows_are_added_up_before_settlement_numbers_are_gathered(spark):
    coupons = spark.range(40).selectExpr("id <> 7 AS accepted", "if(id % 4 = 0, NULL, date'2019-03-05') AS sale_date", "if(id % 5 = 0, NULL, 'centro') AS branch",
                                         "'visa' AS card", "id % 3 AS batch", "CAST(if(id % 6 = 0, NULL, id) AS decimal(18,2)) AS amount")
    fee = "CAST(if(id = 5, NULL, 1) AS decimal(24,8)) AS"
    lines = spark.range(30).selectExpr("if(id = 9, 'reject', 'line') AS kind", "date'2019-03-09' AS pay_date", "if(id % 5 = 0, NULL, 'centro') AS branch", "'visa' AS card",
                                       "id % 4 AS batch", "if(id % 7 = 0, NULL, id % 6) AS settlement_no", "CAST(id AS decimal(18,2)) AS amount",
                                       f"{fee} commission", f"{fee} tax", f"{fee} extras")
    rows = totals._key_rows(coupons, lines)
    found = totals._key_partial(rows)
    assert found.schema == totals.combine(rows).schema and bag(found.collect()) == bag(totals.combine(rows).collect())
    steps = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate(" in line]
    assert "ObjectHashAggregate" in steps[0] and all("s_nos" in step and "ObjectHash" not in step for step in steps[-2:])


def test_a_large_upload_is_parsed_by_many_tasks(spark, scratch):
    lines = ["fecha;sucursal;tarjeta;lote;importe", *(f"05/03/2019;Centro;Visa;{i};1,50" for i in range(3000))]
    _write(f"{scratch}/uploads", "cupones/m1/2019-03/sales [1] {a}*.csv", "\n".join(lines).encode(), dt.datetime(2019, 4, 2))
    _write(f"{scratch}/uploads", "cupones/m1/2019-03/bad.csv", b"\xff\n\xfe", dt.datetime(2019, 4, 2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = loads.incremental_coupon_load(spark, f"{scratch}/uploads", f"{scratch}/out")
        assert sorted((r.line_no, r.batch) for r in got.collect()) == [(i + 2, i) for i in range(3000)]
        assert got.select("file_path").distinct().collect() == [("cupones/m1/2019-03/sales [1] {a}*.csv",)]
        assert len(got.inputFiles()) > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_long_backlog_is_read_in_few_batches(spark, scratch):
    for i in range(130):
        _write(scratch, f"entrada/m1/{i}.pdf", b"", dt.datetime(2019, 4, 2))
    assert sources.files_per_batch(spark, f"{scratch}/*/*/", 1, "*.pdf") == 3
    assert sources.files_per_batch(spark, f"{scratch}/*/*/", 8, "*.pdf") == 8
    assert sources.files_per_batch(spark, f"{scratch}/none/*/", 8, "*.pdf") == 8


def test_files_of_a_batch_are_looked_up_by_few_tasks(spark, scratch):
    for i in range(40):
        _write(f"{scratch}/landing", f"entrada/m1/{i}.pdf", b"", dt.datetime(2019, 4, 2))
    stream = loads.decode_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(stream.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) < 40


def test_files_older_than_the_newest_load_after_a_restart(spark, scratch):
    uploads, landing = f"{scratch}/uploads", f"{scratch}/landing"
    t0 = dt.datetime(2019, 6, 2)
    lines = golden.COUPON_CSV
    names = list(golden.PAGES)

    def load():
        coupons = loads.incremental_coupon_load(spark, uploads, f"{scratch}/coupons").count()
        statements = loads.incremental_statement_load(spark, landing, f"{scratch}/statements").select("path").distinct().count()
        days = totals.coupon_daily_totals(spark, uploads, f"{scratch}/daily").agg(F.sum("n_files")).first()[0]
        paid = totals.payout_totals(spark, landing, f"{scratch}/payouts").agg(F.sum("n_lines")).first()[0]
        both = totals.reconciliation_stream(spark, uploads, landing, f"{scratch}/recon").agg(F.sum("presented")).first()[0]
        return coupons, statements, days, paid, both

    _write(uploads, "cupones/m1/2019-03/new.csv", "\n".join(lines).encode(), t0)
    _write(landing, f"entrada/m1/{names[0]}", _statement_bytes(names[0]), t0)
    before = load()
    _write(uploads, "cupones/m1/2019-03/late.csv", "\n".join(lines).encode(), t0 - dt.timedelta(days=60))
    _write(landing, f"entrada/m2/{names[0]}", _statement_bytes(names[0]), t0 - dt.timedelta(days=60))
    assert load() == tuple(2 * value for value in before)
    assert load() == tuple(2 * value for value in before)


def test_a_micro_batch_reads_only_the_months_it_touches(spark, scratch):
    rows = spark.sql("select year, month, 1L as n from values (2019, 1), (2019, 2), (null, null) as t(year, month)")
    rows.write.partitionBy("year", "month").parquet(f"{scratch}/partials")
    stored = spark.read.parquet(f"{scratch}/partials")
    one = totals.in_periods(stored, [(2019, 2)])
    assert "month=2" in one.inputFiles()[0] or one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert totals.in_periods(stored, [(None, None)]).count() == 1


def test_pieces_cover_all_batches_once():
    for n in range(1, 70):
        covered = [batch for size, last in totals.pieces(n) for batch in range(last - size + 1, last + 1)]
        assert sorted(covered) == list(range(n)) and len(totals.pieces(n)) <= n.bit_length()


def test_totals_stay_exact_over_many_batches_and_a_replay(spark, scratch):
    def add_up(parts):
        return parts.groupBy("year", "month", "key").agg(F.sum("n").alias("n"))

    run = totals.incremental_totals(scratch, add_up, add_up)
    expected = {}
    for batch_id in range(9):
        months = [None if batch_id == 4 else 1 + batch_id % 3, 7]
        rows = [(2019, month, key, batch_id + 1) for month in months for key in ("a", "b", "a")]
        for _, month, key, n in rows:
            expected[month, key] = expected.get((month, key), 0) + n
        batch = spark.createDataFrame(rows, "year int, month int, key string, n long")
        for _ in range(1 + (batch_id in (3, 6))):  # a batch that was stopped before its commit runs again
            run(batch, batch_id)
    found = spark.read.parquet(f"{scratch}/result").collect()
    assert {(r.month, r.key): r.n for r in found} == expected and len(found) == len(expected)
