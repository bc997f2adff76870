"""Batch-key normalisation: the exact rules used when matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(name: Column) -> Column:
    """Branch or card name as a matching key: lower case only.

    No trimming and no accent folding, so ``centro `` and ``centro`` stay
    different keys (see ``operators.analytics.branch_name_variants``).
    """
    return F.lower(name)


def integer_id(raw: Column) -> Column:
    """Digits -> bigint, so ``0011``, ``011`` and ``11`` are one batch; else null."""
    return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("bigint"))


def merchant_of(path: Column) -> Column:
    """Second ``/``-separated part of an upload path (``cupones/<merchant>/...``)."""
    return F.get(F.split(path, "/", -1), 1)
