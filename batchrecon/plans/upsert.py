"""A stored reconciliation kept current by merging new totals into it.

The table holds one row per batch key with the running totals of both
sides (so a settlement that arrives before its coupons is kept) and the
reconciliation columns derived from them.  It is partitioned by the key's
year and month, and each month has versions.  A run aggregates only the new
coupons and lines, reads only the months their keys fall in, merges totals by
key, and writes new versions of just those months.  One small file then names
the new versions, so readers see all of a run or nothing; every other month is
left as it is.  Runs must not overlap.

Totals merge exactly: sums add, counts add, settlement-number sets unite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .. import KEY
from ..functions.money import FEE_TOTAL, TOTAL
from ..operators.reconcile import RECONCILIATION_COLUMNS, status_of, with_period
from ..session import written
from .commits import new_run

TOTAL_COLUMNS = ["p_sum", "p_n", "s_sum", "s_fees", "s_nos", "s_n"]


def totals(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per KEY totals of both sides (null key parts grouped together)."""
    p = with_period(coupons.select("sale_date", "branch", "card", "batch", "amount"), "sale_date").groupBy(*KEY).agg(
        F.sum("amount").cast(TOTAL).alias("p_sum"), F.count(F.lit(1)).alias("p_n")
    )
    s = with_period(
        settlements.select("pay_date", "branch", "card", "batch", "settlement_no", "amount",
                           "commission", "tax", "extras"),
        "pay_date",
    ).groupBy(*KEY).agg(
        F.sum("amount").cast(TOTAL).alias("s_sum"),
        F.sum(F.col("commission") + F.col("tax") + F.col("extras")).cast(FEE_TOTAL).alias("s_fees"),
        F.sort_array(F.collect_set("settlement_no")).alias("s_nos"),
        F.count(F.lit(1)).alias("s_n"),
    )
    return merge(p.unionByName(s, allowMissingColumns=True))


def merge(parts: DataFrame) -> DataFrame:
    """Combine partial totals of equal keys and derive the reconciliation columns."""
    return derive(combine(parts))


def combine(parts: DataFrame) -> DataFrame:
    """Add up partial totals of equal keys (null key parts grouped together)."""
    return parts.groupBy(*KEY).agg(
        F.sum("p_sum").cast(TOTAL).alias("p_sum"),
        F.coalesce(F.sum("p_n"), F.lit(0)).cast("bigint").alias("p_n"),
        F.sum("s_sum").cast(TOTAL).alias("s_sum"),
        F.sum("s_fees").cast(FEE_TOTAL).alias("s_fees"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.coalesce("s_nos", F.array()))))).alias("s_nos"),
        F.coalesce(F.sum("s_n"), F.lit(0)).cast("bigint").alias("s_n"),
    )


def derive(state: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in KEY:
        complete = complete & F.col(c).isNotNull()
    matched = (F.col("s_n") > 0) & complete
    nos = F.when(matched & (F.size("s_nos") > 0),
                 F.array_join(F.transform("s_nos", lambda x: x.cast("string")), ","))
    view = state.select(
        *KEY, *TOTAL_COLUMNS,
        nos.alias("settlement_nos"),
        F.col("p_sum").alias("presented"),
        F.when(matched, F.col("s_sum")).alias("settled"),
        F.when(matched, F.col("s_fees")).alias("fees"),
    )
    difference = F.round(F.col("settled") - F.col("presented"), 2).cast(TOTAL)
    return view.select(
        *KEY, *TOTAL_COLUMNS, "settlement_nos",
        F.round("presented", 2).cast(TOTAL).alias("presented"),
        F.round("settled", 2).cast(TOTAL).alias("settled"),
        difference.alias("difference"),
        F.round("fees", 2).cast(TOTAL).alias("fees"),
    ).withColumn("status", status_of(F.col("settled"), F.col("difference")))


def _log(path: str) -> str:
    return f"{path}/_commits/log"


def _versions(spark: SparkSession, path: str) -> list:
    """The current version of each month, with the number of the run that wrote it."""
    try:
        log = spark.read.schema("year int, month int, run string, number int").parquet(_log(path))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.groupBy("year", "month").agg(F.max(F.struct("number", "run")).alias("at")).select("year", "month", "at.*").collect()


def _make_current(versions: DataFrame, path: str) -> None:
    """Record new versions in one file, which is what commits them."""
    versions.coalesce(1).write.mode("append").parquet(_log(path))


def write_state(state: DataFrame, path: str) -> None:
    """Write new versions of the months in ``state`` and make them current at once."""
    spark, run = state.sparkSession, new_run()
    number = 1 + max((v.number for v in _versions(spark, path)), default=0)
    state.withColumn("run", F.lit(run)).hint("rebalance", "year", "month").write.mode("append").partitionBy("year", "month", "run").parquet(path)
    months = spark.read.schema(f"{state.schema.toDDL()}, run string").parquet(path).where(F.col("run") == run).select("year", "month").distinct()
    _make_current(months.select("year", "month", F.lit(run).alias("run"), F.lit(number).alias("number")), path)


def read_state(spark: SparkSession, path: str, months: set | None = None) -> DataFrame:
    """The stored table; only the folders of the current versions, and of ``months`` if given, are read."""
    name = lambda *parts: F.concat_ws("/", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts])
    current = ["/".join("-" if part is None else str(part) for part in (v.year, v.month, v.run))
               for v in _versions(spark, path) if months is None or (v.year, v.month) in months]
    return spark.read.parquet(path).where(name(F.col("year"), F.col("month"), F.col("run")).isin(current)).drop("run")


def reconciliation_rows(state: DataFrame) -> DataFrame:
    """The reconciliation rows of a table of totals: keys with coupons."""
    return state.where(F.col("p_n") > 0).select(*RECONCILIATION_COLUMNS)


def stored_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """The reconciliation rows of the stored table."""
    return reconciliation_rows(read_state(spark, path))


def upsert(spark: SparkSession, path: str, new_coupons: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new coupons and settlement lines into the stored table at ``path``.

    Running twice with the same input counts it twice, as an append would.
    """
    parts = written(totals(new_coupons, new_lines).select(*KEY, *TOTAL_COLUMNS), "new-totals")
    months = {tuple(r) for r in parts.select("year", "month").distinct().collect()}  # calendar months, so few
    if _versions(spark, path):
        parts = parts.unionByName(read_state(spark, path, months).select(*KEY, *TOTAL_COLUMNS))
    write_state(merge(parts), path)
    return stored_reconciliation(spark, path)
