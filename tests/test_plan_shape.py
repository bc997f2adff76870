"""Physical plans stay the ones intended: pruned scans, one shuffle per side, no Python."""

from batchrecon import jobs
from testdata import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_shuffles_each_side_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.reconciliation(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2


def test_period_filter_reaches_both_scans(spark):
    plan = _plan(jobs.period_reconciliation(spark, data_dir("sf0.001"), 3, 2019))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2019-03-01)" in plan
    assert "GreaterThanOrEqual(pay_date,2019-03-01)" in plan


def test_extraction_stays_in_the_jvm(spark):
    plan = _plan(jobs.settlement_lines(spark, data_dir("sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.settled_batches(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<branch:string,card:string,pay_date:date,settlement_no:bigint,batch:bigint," in plan
