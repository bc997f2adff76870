"""Reconcile ledgers after repairing two common faults of their loads.

Branch spellings that differ only in case, accents or blanks split batch keys,
and a statement loaded twice doubles what its batches seem to have been paid.
The corrected settlements are written beside the stored ones, which stay as
they are; coupons are never removed, since equal sales are legitimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..operators.analytics import name_normal, null_safe_join
from ..operators.extraction import SETTLEMENT_COLUMNS
from ..operators.reconcile import reconcile
from .ledger import append_settlements, read_settlement_store

PAYOUT = ["branch", "card", "pay_date"]


def with_normal_branch(rows: DataFrame) -> DataFrame:
    """Branches in their normal form, worked out once per distinct spelling; nulls stay."""
    names = rows.select("branch").distinct().select("branch", name_normal("branch").alias("_normal"))
    return rows.join(names, "branch", "left").withColumn("branch", F.col("_normal")).select(*rows.columns)


def _common_divisor(counts: Column) -> Column:
    """The largest number that divides every count, tried in pairs of divisors of the least."""
    least = F.array_min(counts)
    small = F.sequence(F.lit(1).cast("bigint"), F.floor(F.sqrt(least)))
    tried = F.flatten(F.transform(small, lambda d: F.array(d, F.floor(least / d))))
    return F.array_max(F.filter(tried, lambda d: F.forall(counts, lambda c: c % d == 0)))


def without_double_loads(settlements: DataFrame) -> DataFrame:
    """Settlement lines with each payout (branch, card and pay date) counted once.

    A payout was loaded as often as the largest number that divides the counts
    of all its distinct rows.
    """
    rows = settlements.groupBy(*SETTLEMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    loads = rows.groupBy(*PAYOUT).agg(F.collect_set("_n").alias("_counts")).select(
        *PAYOUT, _common_divisor(F.col("_counts")).alias("_loads"))
    kept = F.sequence(F.lit(1).cast("bigint"), F.floor(F.col("_n") / F.col("_loads")))
    return null_safe_join(rows, loads, PAYOUT).select(*SETTLEMENT_COLUMNS, F.explode(kept).alias("_copy")).drop("_copy")


def reconcile_repaired(coupons: DataFrame, settlements: DataFrame, store: str) -> DataFrame:
    """Write the corrected settlements to ``store`` and reconcile with them.

    ``old_statuses`` lists the statuses that the uncorrected ledgers give the
    batch keys merged into each row.
    """
    repaired = without_double_loads(with_normal_branch(settlements))
    append_settlements(repaired, store)
    stored = read_settlement_store(coupons.sparkSession, store)
    now = reconcile(with_normal_branch(coupons), stored)
    before = with_normal_branch(reconcile(coupons, settlements).select(*KEY, "status")).groupBy(*KEY).agg(
        F.array_join(F.sort_array(F.collect_set("status")), ",").alias("_old"))
    return null_safe_join(now, before, KEY, "left").withColumn(
        "old_statuses", F.when(F.col("_old") != "", F.col("_old"))).drop("_old")
