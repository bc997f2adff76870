"""Reconciliation by sale day, with payments of any later month.

A settlement line names a branch, card and batch number but not the day of the sale, and
batch numbers come back.  A line therefore pays the latest such batch presented on or before
its pay date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import FEE_TOTAL, TOTAL
from .reconcile import TOLERANCE, finish, joined_numbers

BATCH = ["branch", "card", "batch"]
DAY_KEY = ["sale_date", *BATCH]


def reconcile_by_day(coupons: DataFrame, settlements: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per batch and sale day with the payments it got, their last pay date and its status.

    Settlement lines without a batch to pay, or with a null date or key part, appear nowhere;
    batches with a null key part or date stay unpaid.  Both ledgers are summed by day first, so
    what is sorted per batch number grows with the days, not with its lines.  The last grouping
    reuses the partitioning of that sort.
    """
    sold = coupons.groupBy(*DAY_KEY).agg(F.sum("amount").cast(TOTAL).alias("presented"))
    paid = settlements.dropna(subset=["pay_date", *BATCH]).groupBy("pay_date", *BATCH).agg(
        F.collect_set("settlement_no").alias("numbers"),
        F.sum("amount").cast(TOTAL).alias("settled"),
        F.sum(F.col("commission") + F.col("tax") + F.col("extras")).cast(FEE_TOTAL).alias("fees"))
    events = sold.withColumn("day", F.col("sale_date")).unionByName(paid.withColumn("day", F.col("pay_date")), allowMissingColumns=True)
    # Sales have no pay date, so they stand before the payments of their day.
    so_far = Window.partitionBy(*BATCH).orderBy("day", "pay_date").rowsBetween(Window.unboundedPreceding, 0)
    paired = events.withColumn("sale_date", F.last("sale_date", ignorenulls=True).over(so_far))
    totals = paired.where("pay_date is null or sale_date is not null").groupBy(*DAY_KEY).agg(
        F.max("presented").alias("presented"),
        joined_numbers(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("settlement_nos"),
        F.sum("settled").cast(TOTAL).alias("settled"),
        F.sum("fees").cast(FEE_TOTAL).alias("fees"),
        F.max("pay_date").alias("last_pay"))
    found = finish(totals, tolerance, [*DAY_KEY, "last_pay"])
    return found.select(*DAY_KEY, "settlement_nos", "presented", "settled", "difference", "fees", "last_pay", "status")
