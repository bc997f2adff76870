"""Open-ended jobs judged by held-out accuracy and by small made-up cases."""

import datetime as dt
from decimal import Decimal as D

from batchrecon import jobs
from batchrecon.operators import reconcile as R
from batchrecon.operators.forecast import forecast_pay_dates, late_payments
from batchrecon.operators.risk import batch_features, fit_and_score
from batchrecon.operators.split_payments import explain
from testdata import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

SETTLEMENT_SCHEMA = ("branch string, card string, pay_date date, settlement_no bigint, batch bigint, "
                     "amount decimal(18,2), commission decimal(24,8), tax decimal(24,8), extras decimal(24,8)")
COUPON_SCHEMA = "sale_date date, branch string, card string, batch bigint, amount decimal(18,2)"


def test_risk_model_beats_chance_on_held_out_months(spark):
    folder = data_dir("sf0.01")
    features = batch_features(jobs.coupon_ledger(spark, folder), jobs.ledger_reconciliation(spark, folder))
    scored = fit_and_score(features, (2019, 6))
    assert scored.where("year = 2019 and month <= 6").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc > 0.6


def test_delay_forecast_is_close_on_a_held_out_year(spark):
    folder = data_dir("sf0.01")
    batches = late_payments(jobs.ledger_reconciliation(spark, folder), jobs.settlement_ledger(spark, folder))
    paid = batches.where("first_pay is not null")
    forecast = forecast_pay_dates(paid.where("year = 2019"), paid.where("year = 2018"), dt.date(2018, 12, 31))
    errors = forecast.join(paid.select(*R.KEY, "first_pay"), R.KEY).select(
        F.avg(F.abs(F.datediff("expected_pay_date", "first_pay"))).alias("days"), F.count("*").alias("n")).first()
    assert errors.n > 100 and errors.days < 5


def test_delay_forecast_never_names_a_day_known_to_be_unpaid(spark):
    def batch(month, number, first_pay=None):
        end = {2: dt.date(2019, 2, 28), 3: dt.date(2019, 3, 31)}[month]
        return month, 2019, "centro", "visa", number, D("10.00"), end, first_pay

    schema = ("month int, year int, branch string, card string, batch bigint, presented decimal(38,2), "
              "month_end date, first_pay date")
    history = spark.createDataFrame([batch(2, n, dt.date(2019, 3, 4)) for n in range(3)], schema)
    unpaid = spark.createDataFrame([batch(2, 8), batch(3, 9)], schema)
    got = {r.batch: (r.expected_pay_date, r.overdue) for r in forecast_pay_dates(unpaid, history, dt.date(2019, 4, 1)).collect()}
    assert got == {8: (None, True), 9: (dt.date(2019, 4, 4), False)}
    nothing = forecast_pay_dates(unpaid, history.limit(0), dt.date(2019, 4, 1)).collect()
    assert [r.latest_pay_date for r in nothing] == [None, None]


def test_split_payments_found_elsewhere(spark):
    coupons = spark.createDataFrame([
        (dt.date(2019, 3, 31), "centro", "visa", 7, D("100.00")),   # paid on 1 April under the same batch
        (dt.date(2019, 3, 10), "centro", "visa", 8, D("250.00")),   # paid under batch 80 the same month
        (dt.date(2019, 3, 12), "centro", "visa", 9, D("300.00")),   # paid 200, the rest in April as batch 90
    ], COUPON_SCHEMA)
    z = D("0")
    settlements = spark.createDataFrame([
        ("centro", "visa", dt.date(2019, 4, 1), 1, 7, D("100.00"), z, z, z),
        ("centro", "visa", dt.date(2019, 3, 11), 2, 80, D("250.20"), z, z, z),
        ("centro", "visa", dt.date(2019, 3, 13), 3, 9, D("200.00"), z, z, z),
        ("centro", "visa", dt.date(2019, 4, 2), 4, 90, D("100.00"), z, z, z),
        ("centro", "visa", dt.date(2019, 3, 13), 5, 55, D("999.00"), z, z, z),
    ], SETTLEMENT_SCHEMA)
    presented, settled = R.presented_batches(coupons), R.settled_batches(settlements)
    recon = R.finish(R.batch_match(presented, settled))
    got = {(r.batch, r.kind, r.other_batch, r.other_month) for r in explain(recon, settled, presented).collect()}
    assert got == {
        (7, "next_month_same_batch", 7, 4),
        (8, "other_batch_same_month", 80, 3),
        (9, "other_batch_next_month", 90, 4),
    }


def test_two_settlements_add_up_to_a_batch_and_none_is_used_twice(spark):
    day = dt.date(2019, 3, 10)
    coupons = spark.createDataFrame([
        (day, "centro", "visa", 1, D("300.00")),  # paid as 120 and 180.10
        (day, "centro", "visa", 2, D("300.00")),  # nothing is left for it
        (day, "centro", "visa", 3, D("50.00")),  # paid with the 70 presented under batch 4
        (day, "centro", "visa", 4, D("70.00")),
        (day, "sur", "visa", 1, D("120.00")),  # other branches' payments do not count
        (day, "centro", "visa", None, D("120.00")),
    ], COUPON_SCHEMA)
    z = D("0")
    settlements = spark.createDataFrame([
        ("centro", "visa", dt.date(2019, 3, 11), 1, 70, D("120.00"), z, z, z),
        ("centro", "visa", dt.date(2019, 4, 2), 2, 71, D("180.10"), z, z, z),
        ("centro", "visa", dt.date(2019, 3, 12), 3, 72, D("500.00"), z, z, z),
        ("centro", "visa", dt.date(2019, 3, 12), 4, 4, D("120.00"), z, z, z),
    ], SETTLEMENT_SCHEMA)
    presented, settled = R.presented_batches(coupons), R.settled_batches(settlements)
    found = explain(R.finish(R.batch_match(presented, settled)), settled, presented)
    assert {(r.batch, r.other_batch, r.part, r.n_parts, str(r.remaining)) for r in found.collect()} == {
        (1, 70, 1, 2, "-0.10"), (1, 71, 2, 2, "-0.10"), (3, 4, 1, 1, "0.00")}


def test_each_stored_settlement_explains_one_batch(spark):
    found = jobs.split_payment_matching(spark, data_dir("sf0.01")).collect()
    others = [(r.branch, r.card, r.other_year, r.other_month, r.other_batch) for r in found]
    assert len(others) == len(set(others)) > 0 and {r.n_parts for r in found} == {1, 2}
    assert all(abs(r.remaining) < D("0.5") for r in found)
