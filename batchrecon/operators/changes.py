"""What a report would say differently than an earlier one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from .reconcile import RECONCILIATION_COLUMNS


def report_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Reconciled batches that are new or differ from an earlier reconciliation.

    Returns the new row with ``old_presented``, ``old_settled`` and ``old_status``, which are
    null for new batches.  Nulls are equal to each other, in keys too.
    """
    old = before.select(*(F.col(c).alias(f"old_{c}") for c in RECONCILIATION_COLUMNS), F.lit(True).alias("reported"))
    same = {c: F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in RECONCILIATION_COLUMNS}
    joined = now.join(old, reduce(lambda a, b: a & b, (same[c] for c in KEY)), "left")
    unchanged = reduce(lambda a, b: a & b, same.values()) & F.col("reported").isNotNull()
    return joined.where(~unchanged).select(*RECONCILIATION_COLUMNS, "old_presented", "old_settled", "old_status")
