"""Explain unpaid and mismatched batches by settlements found elsewhere.

What an open batch lacks is its presented amount less what its own key settled.  What a
settled key can give is its amount less what was presented under it, so money that a batch
needs itself explains no other.  Within a branch and card, a batch is explained by

* ``next_month_same_batch`` - the same batch settled in the next month;
* ``other_batch_same_month`` - another batch number in the same month;
* ``other_batch_next_month`` - another batch number in the next month;

or, if none of these gives the whole amount, by two such settlements that add up to it.
Each settlement explains one batch at most: the kinds are tried in this order for all
batches, oldest first, and the closest amount wins.

Only open batches and settlements with money left are shuffled.  A group is one card of one
branch, whose terminals number at most 999 batches a month.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.dates import months_index
from .analytics import null_safe_join
from .reconcile import TOLERANCE

KINDS = ["next_month_same_batch", "other_batch_same_month", "other_batch_next_month"]
_MONEY = "decimal(38,2)"
_RESULT = (
    "month int, year int, branch string, card string, batch bigint, status string, presented decimal(38,2), settled decimal(38,2), "
    "residual decimal(38,2), kind string, other_month int, other_year int, other_batch bigint, other_settlement_nos string, "
    "other_settled decimal(38,2), remaining decimal(38,2), part int, n_parts int"
)


def _two(amounts: np.ndarray, wanted: int) -> tuple[int, int, int]:
    """Places of the two amounts whose sum comes closest to ``wanted``, and how far it is off."""
    order = np.argsort(amounts, kind="stable")
    ascending = amounts[order]
    own = np.arange(len(order))
    near = np.searchsorted(ascending, wanted - ascending)[:, None] + np.array([-1, 0, 1])
    usable = (near >= 0) & (near < len(order)) & (near != own[:, None])
    off = np.where(usable, np.abs(ascending[:, None] + ascending[near.clip(0, len(order) - 1)] - wanted), np.iinfo(np.int64).max)
    first, column = np.unravel_index(off.argmin(), off.shape)
    return int(order[first]), int(order[near[first, column]]), int(off[first, column])


def _matched(rows: pd.DataFrame, tolerance: int) -> pd.DataFrame:
    """Matches of one branch and card; ``cents`` is what a batch lacks or a settlement can give."""
    rows = rows.sort_values(["number", "batch"], kind="stable")
    lacking, giving = rows[rows["lacks"]], rows[~rows["lacks"]].reset_index(drop=True)
    cents, batches = giving["cents"].to_numpy(np.int64), giving["batch"].to_numpy()
    of_month = {m: places.to_numpy() for m, places in giving.groupby("number").groups.items()}
    left, open_ones, found = np.ones(len(giving), bool), list(lacking.itertuples()), []

    def free(month: int) -> np.ndarray:
        places = of_month.get(month, np.empty(0, np.int64))
        return places[left[places]]

    def use(target, *parts: tuple[int, str]) -> None:
        rest = Decimal(int(target.cents - sum(cents[i] for i, _ in parts))) / 100
        for part, (i, kind) in enumerate(parts, 1):
            left[i], other = False, giving.iloc[i]
            found.append((target.month, target.year, target.branch, target.card, target.batch, target.status, target.presented, target.settled,
                          Decimal(int(target.cents)) / 100, kind, other["month"], other["year"], other["batch"], other["settlement_nos"], other["settled"],
                          rest, part, len(parts)))

    for kind, later, same in zip(KINDS, (1, 0, 1), (True, False, False)):
        waiting = []
        for target in open_ones:
            places = free(target.number + later)
            places = places[(batches[places] == target.batch) == same]
            off = np.abs(cents[places] - target.cents)
            if len(off) and off.min() < tolerance:
                use(target, (places[off.argmin()], kind))
            else:
                waiting.append(target)
        open_ones = waiting
    for target in open_ones:
        now = free(target.number)
        places = np.concatenate([now[batches[now] != target.batch], free(target.number + 1)])
        share = cents[places] / target.cents if target.cents else np.zeros(len(places))
        places = places[(share > 0) & (share < 1)]
        if len(places) > 1:
            first, second, off = _two(cents[places], target.cents)
            if off < tolerance:
                use(target, *[(i, KINDS[1] if giving["number"][i] == target.number else KINDS[0] if batches[i] == target.batch else KINDS[2])
                              for i in sorted((places[first], places[second]))])
    return pd.DataFrame(found, columns=[field.split()[0] for field in _RESULT.split(", ")])


def explain(recon: DataFrame, settled: DataFrame, presented: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per settlement that explains an open batch; two rows where two add up to it.

    ``residual`` is what the batch lacks, ``remaining`` what is still missing after all its
    ``n_parts``.  Keys with a null part explain nothing.
    """
    complete = " and ".join(f"{c} is not null" for c in KEY)
    month = months_index(F.col("year"), F.col("month")).alias("number")
    lacking = recon.where(F.col("status").isin("unpaid", "mismatched") & F.col("presented").isNotNull()).select(
        *KEY, month, F.lit(True).alias("lacks"), "status", "settlement_nos", "presented", "settled",
        (F.col("presented") - F.coalesce("settled", F.lit(0))).cast(_MONEY).alias("free"))
    own = null_safe_join(settled.select(*KEY, "settlement_nos", F.col("settled").cast(_MONEY).alias("settled")),
                         presented.select(*KEY, F.col("presented").cast(_MONEY).alias("presented")), KEY, "left")
    giving = own.select(*KEY, month, F.lit(False).alias("lacks"), F.lit(None).cast("string").alias("status"), "settlement_nos", "presented", "settled",
                        (F.col("settled") - F.coalesce("presented", F.lit(0))).cast(_MONEY).alias("free"))
    rows = lacking.union(giving.where(F.abs("free") >= tolerance)).where(complete).withColumn("cents", (F.col("free") * 100).cast("bigint")).drop("free")
    cents = round(tolerance * 100)
    return rows.groupBy("branch", "card").applyInPandas(lambda group: _matched(group, cents), _RESULT)
