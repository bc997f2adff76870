"""Batch totals on both sides, their left join, and each batch's status.

A batch key (``KEY``) is ``(month, year, branch, card, batch)``; coupons take
the period of their sale date, settlement lines that of their pay date.
Both sides are aggregated before the join (partial + final hash aggregate),
so the join is at most one-to-one and shuffles only totals.  The two
aggregates and the join share one hash partitioning on ``KEY``, so the
plan has one exchange per side and none for the join.  A hot branch only
makes more keys, never a bigger key: a key's rows collapse in the map-side
partial aggregate before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.dates import period
from ..functions.money import FEE_TOTAL, TOTAL

TOLERANCE = 0.50
RECONCILIATION_COLUMNS = KEY + [
    "settlement_nos", "presented", "settled", "difference", "fees", "status",
]
REPORT_COLUMNS = RECONCILIATION_COLUMNS[:-1]


def with_period(df: DataFrame, date_col: str) -> DataFrame:
    month, year = period(F.col(date_col))
    return df.withColumn("month", month).withColumn("year", year)


def number_list(numbers: Column) -> Column:
    """Distinct non-null settlement numbers, ascending as numbers, comma-joined."""
    return joined_numbers(F.collect_set(numbers))


def joined_numbers(distinct: Column) -> Column:
    ordered = F.sort_array(distinct)
    return F.when(F.size(ordered) > 0, F.array_join(F.transform(ordered, lambda x: x.cast("string")), ","))


def presented_batches(coupons: DataFrame) -> DataFrame:
    """Coupons -> ``KEY, presented, n_coupons``; null key parts form their own groups."""
    return (
        with_period(coupons.select("sale_date", "branch", "card", "batch", "amount"), "sale_date")
        .groupBy(*KEY)
        .agg(
            F.sum("amount").cast(TOTAL).alias("presented"),
            F.count(F.lit(1)).alias("n_coupons"),
        )
    )


def settled_batches(settlements: DataFrame) -> DataFrame:
    """Settlement lines -> ``KEY, settlement_nos, settled, fees, n_lines`` (unrounded)."""
    fees = F.col("commission") + F.col("tax") + F.col("extras")
    return (
        with_period(
            settlements.select("pay_date", "branch", "card", "batch", "settlement_no", "amount",
                               "commission", "tax", "extras"),
            "pay_date",
        )
        .groupBy(*KEY)
        .agg(
            number_list(F.col("settlement_no")).alias("settlement_nos"),
            F.sum("amount").cast(TOTAL).alias("settled"),
            F.sum(fees).cast(FEE_TOTAL).alias("fees"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def settlement_number_list(settlements: DataFrame) -> DataFrame:
    """Per settled KEY: its distinct settlement numbers and how many there are."""
    return (
        with_period(settlements.select("pay_date", "branch", "card", "batch", "settlement_no"), "pay_date")
        .groupBy(*KEY)
        .agg(
            number_list(F.col("settlement_no")).alias("settlement_nos"),
            F.countDistinct("settlement_no").cast("int").alias("n_distinct"),
        )
    )


def batch_match(presented: DataFrame, settled: DataFrame) -> DataFrame:
    """Every presented KEY with the settled totals of the equal KEY, if any.

    A null key part never matches (plain equi-join).  Settled keys without a
    presented key are dropped here; see ``orphan_settlements``.
    """
    right = settled.select(*KEY, "settlement_nos", "settled", "fees", F.lit(True).alias("_hit"))
    return presented.select(*KEY, "presented").join(right, KEY, "left").select(
        *KEY,
        "presented",
        "settlement_nos",
        "settled",
        "fees",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


def status_of(settled: Column, difference: Column, tolerance: float = TOLERANCE) -> Column:
    return (
        F.when(settled.isNull(), "unpaid")
        .when(F.abs(difference) < F.lit(tolerance), "paid")
        .when(F.abs(difference) >= F.lit(tolerance), "mismatched")
    )


def finish(matched: DataFrame, tolerance: float = TOLERANCE, key: list[str] = KEY) -> DataFrame:
    """Round to cents (half away from zero) and assign the status."""
    difference = F.round(F.col("settled") - F.col("presented"), 2).cast(TOTAL)
    out = matched.select(
        *key,
        "settlement_nos",
        F.round("presented", 2).cast(TOTAL).alias("presented"),
        F.round("settled", 2).cast(TOTAL).alias("settled"),
        difference.alias("difference"),
        F.round("fees", 2).cast(TOTAL).alias("fees"),
    )
    return out.withColumn("status", status_of(F.col("settled"), F.col("difference"), tolerance))


def reconcile(coupons: DataFrame, settlements: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per presented batch key with its amounts, fees and status."""
    return finish(batch_match(presented_batches(coupons), settled_batches(settlements)), tolerance)


def month_bounds(month: int, year: int):
    start = _dt.date(year, month, 1)
    end = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(date_col: str, month: int, year: int) -> Column:
    """Range predicate on a date column; Spark pushes it into the Parquet scan."""
    start, end = month_bounds(month, year)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def reconcile_period(coupons: DataFrame, settlements: DataFrame, month: int, year: int,
                     tolerance: float = TOLERANCE) -> DataFrame:
    """Reconciliation rows of one month.

    Both inputs are cut to the month first; keys of other months can never
    match a key of this month, so the result equals filtering the full
    reconciliation, while both scans skip every other month.
    """
    return reconcile(
        coupons.where(in_month("sale_date", month, year)),
        settlements.where(in_month("pay_date", month, year)),
        tolerance,
    )


def paid(recon: DataFrame) -> DataFrame:
    return recon.where(F.col("status") == "paid").select(*REPORT_COLUMNS)


def unpaid(recon: DataFrame) -> DataFrame:
    return recon.where(F.col("status") == "unpaid").select(*REPORT_COLUMNS)


def mismatched(recon: DataFrame) -> DataFrame:
    return recon.where(F.col("status") == "mismatched").select(*REPORT_COLUMNS)


def rounded_differences(matched: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Matched keys: settled minus presented rounded to cents, and whether within tolerance."""
    ok = matched.where(F.col("matched") & F.col("presented").isNotNull() & F.col("settled").isNotNull())
    diff = F.round(F.col("settled") - F.col("presented"), 2).cast(TOTAL)
    return ok.select(*KEY, diff.alias("difference")).select(
        *KEY,
        "difference",
        F.abs("difference").cast(TOTAL).alias("abs_difference"),
        (F.abs("difference") < F.lit(tolerance)).alias("within"),
    )


def orphan_settlements(presented: DataFrame, settled: DataFrame) -> DataFrame:
    """Settled keys that no presented key equals in all five parts."""
    keys = presented.select(*KEY)
    return settled.join(keys, KEY, "left_anti").select(
        *KEY, "settlement_nos", "settled", "fees", "n_lines"
    )
