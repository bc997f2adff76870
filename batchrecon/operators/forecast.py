"""When will a batch that its sale month did not pay be paid?

Such a batch is usually paid early in the next month under the same number.
Past payments of that kind tell how many days after the end of the sale month
they came.  Their median and 90th percentile are taken per card and branch, per
card and overall, and each level leans on the wider one by the size of its
history, so there is no switch between levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from .reconcile import TOLERANCE

#: Payments of history at which a level counts as much as the wider one.
EVEN_WEIGHT = 20


def late_payments(recon: DataFrame, settlements: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Unpaid batches ``(KEY, presented, month_end, first_pay)``.

    ``first_pay`` is the first payment of the next month under the batch's number
    if that month paid the presented amount, else null.
    """
    sold = F.make_date("year", "month", F.lit(1))
    unpaid = recon.where("status = 'unpaid'").select(
        *KEY, "presented", F.last_day(sold).alias("month_end"), F.add_months(sold, 1).alias("_next"))
    paid = settlements.groupBy("branch", "card", "batch", F.trunc("pay_date", "month").alias("_next")).agg(
        F.sum("amount").alias("_paid"), F.min("pay_date").alias("_first"))
    same = F.abs(F.col("_paid") - F.col("presented")) < F.lit(tolerance)
    return unpaid.join(paid, ["branch", "card", "batch", "_next"], "left").select(
        *KEY, "presented", "month_end", F.when(same, F.col("_first")).alias("first_pay"))


def _leaning(n: Column, own: Column, wider: Column) -> Column:
    """A level's value and the wider level's, weighted by the level's history."""
    return F.when(n.isNull(), wider).otherwise((n * own + EVEN_WEIGHT * wider) / (n + EVEN_WEIGHT))


def forecast_pay_dates(unpaid: DataFrame, history: DataFrame, known_until: dt.date | None) -> DataFrame:
    """Expected and latest likely pay date of each batch of ``unpaid``.

    Both tables come from ``late_payments``.  Payments are known up to
    ``known_until``, so no earlier date is forecast; a batch whose latest likely
    date has passed is ``overdue`` and has no expected date, nor has any batch
    without history.
    """
    waits = history.select("card", "branch", F.datediff("first_pay", "month_end").alias("wait"))
    quantiles = F.percentile_approx("wait", [0.5, 0.9])
    overall = waits.agg(quantiles).first()[0] or [None, None]
    by_card = waits.groupBy("card").agg(F.count("*").alias("_nc"), quantiles.alias("_qc"))
    by_both = waits.groupBy("card", "branch").agg(F.count("*").alias("_nb"), quantiles.alias("_qb"))
    rows = unpaid.join(by_card, "card", "left").join(by_both, ["card", "branch"], "left")
    median, late = (
        F.ceil(_leaning(F.col("_nb"), F.col("_qb")[i], _leaning(F.col("_nc"), F.col("_qc")[i], F.lit(q).cast("double")))).cast("int")
        for i, q in enumerate(overall))
    known = F.lit(known_until).cast("date")
    latest = F.date_add("month_end", late)
    overdue = F.coalesce(latest <= known, F.lit(False))
    return rows.select(
        *KEY, "presented", "month_end", F.coalesce("_nb", F.lit(0)).cast("bigint").alias("n_history"),
        F.when(~overdue, F.greatest(F.date_add("month_end", median), F.date_add(known, 1))).alias("expected_pay_date"),
        latest.alias("latest_pay_date"), overdue.alias("overdue"))
