"""Running totals over streams, kept exact without watermarks.

Each micro-batch's rows are pre-aggregated into a piece of partial totals.  Every second
batch also merges its piece with the one before, every fourth the last four batches, and
so on, so all past batches are covered by a number of pieces that grows with the logarithm
of theirs, and a busy month is rebuilt from few rows however many batches it had.  Which
pieces those are follows from the batch's number alone.

Pieces are written by overwriting, so a replayed batch replaces its own.  Then only the
months that the batch touched are rebuilt and written with dynamic partition overwrite.
The result is a pure function of the committed pieces, so any stop, restart or replay
leaves it exact, and late files are simply added to their months.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..functions.money import FEE_TOTAL, TOTAL
from ..plans.upsert import TOTAL_COLUMNS, combine, derive, reconciliation_rows
from ..operators.extraction import LINE_COLUMNS
from .loads import PARSED_SCHEMA, coupon_stream, decode_stream, extract_stream, run_stream
from .sources import ANY_AGE

LINES_SCHEMA = (
    "path string, block_no int, line_no int, branch string, card string, pay_date date, "
    "settlement_no bigint, batch bigint, amount decimal(18,2), commission decimal(24,8), "
    "tax decimal(24,8), extras decimal(24,8), reason string, kind string"
)


def in_periods(df: DataFrame, periods: list) -> DataFrame:
    """Rows of some ``(year, month)`` periods; literals let Spark skip the folders of all others."""
    wanted = F.lit(False)
    for year, month in periods:
        wanted = wanted | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    return df.where(wanted)


def pieces(n_batches: int) -> list[tuple[int, int]]:
    """``(size, last batch)`` of the stored pieces that cover the first ``n_batches`` batches once each, newest first."""
    found = []
    while n_batches:
        size = n_batches & -n_batches
        found.append((size, n_batches - 1))
        n_batches -= size
    return found


def incremental_totals(root: str, partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                       finish: Callable[[DataFrame], DataFrame] = lambda totals: totals):
    """A ``foreachBatch`` function keeping ``root/result`` current.

    ``partial`` turns a micro-batch into partial totals with ``year`` and
    ``month`` columns; ``merge`` adds up partial totals of equal keys and keeps
    their columns; ``finish`` turns the merged totals of a month into its final rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = partial(batch)

        def store(rows: DataFrame, size: int) -> None:
            (
                rows.withColumns({"size": F.lit(size), "batch_id": F.lit(batch_id)}).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("size", "batch_id", "year", "month").parquet(f"{root}/partials")
            )

        def stored(wanted: list[tuple[int, int]]) -> DataFrame:
            named = F.lit(False)
            for size, last in wanted:
                named = named | ((F.col("size") == size) & (F.col("batch_id") == last))
            everything = spark.read.schema(f"{part.schema.toDDL()}, size int, batch_id bigint").parquet(f"{root}/partials")
            return everything.where(named).select(*part.columns)

        store(part, 1)
        own, current = (1, batch_id), pieces(batch_id + 1)
        size = current[0][0]
        if size > 1:
            store(merge(stored([own] + [piece for piece in pieces(batch_id) if piece[1] > batch_id - size])), size)
        # A batch touches few calendar months, whatever its size.
        periods = stored([own]).select("year", "month").distinct().collect()
        rows = finish(merge(in_periods(stored(current), periods)))
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month").parquet(f"{root}/result")
        )

    return run


def _start(stream: DataFrame, root: str, fn, once: bool = True):
    return run_stream(stream.sparkSession, stream.writeStream.foreachBatch(fn), f"{root}/_checkpoints/totals", once=once)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(path)


# ---------------------------------------------------------------- per sale day

def _coupon_partial(batch: DataFrame) -> DataFrame:
    ok = batch.where(F.col("accepted"))
    return ok.groupBy("sale_date", "branch", "card").agg(
        F.sum("amount").cast(TOTAL).alias("presented"),
        F.count(F.lit(1)).alias("n_coupons"),
        F.countDistinct("file_path").alias("n_files"),
    ).withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))


def _coupon_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sale_date", "branch", "card").agg(
        F.sum("presented").cast(TOTAL).alias("presented"),
        F.sum("n_coupons").cast("bigint").alias("n_coupons"),
        F.sum("n_files").cast("bigint").alias("n_files"),
    ).withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))


def coupon_daily_totals(spark: SparkSession, uploads: str, root: str, glob: str = "*/*/*/*.csv",
                        max_files: int | None = None) -> DataFrame:
    """Presented totals per sale day, branch and card as uploads stream in."""
    coupon_stream(spark, uploads, f"{root}/parsed", f"{root}/_checkpoints/coupons", glob, max_files)
    _start(_read(spark, f"{root}/parsed", PARSED_SCHEMA), f"{root}/daily",
           incremental_totals(f"{root}/daily", _coupon_partial, _coupon_merge))
    return spark.read.parquet(f"{root}/daily/result").select(
        "sale_date", "branch", "card", "presented", "n_coupons", "n_files"
    )


# ---------------------------------------------------------------- per pay day

def _payout_partial(batch: DataFrame) -> DataFrame:
    lines = batch.where(F.col("kind") == "line")
    return lines.groupBy("pay_date", "branch", "card").agg(
        F.sum("amount").cast(TOTAL).alias("settled"),
        F.sum(F.col("commission") + F.col("tax") + F.col("extras")).cast(FEE_TOTAL).alias("fees"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("path").alias("n_statements"),
    ).withColumn("year", F.year("pay_date")).withColumn("month", F.month("pay_date"))


def _payout_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pay_date", "branch", "card").agg(
        F.sum("settled").cast(TOTAL).alias("settled"),
        F.sum("fees").cast(FEE_TOTAL).alias("fees"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_statements").cast("bigint").alias("n_statements"),
    ).withColumn("year", F.year("pay_date")).withColumn("month", F.month("pay_date"))


def payout_totals(spark: SparkSession, landing: str, root: str, decoder=None,
                  max_files: int | None = None) -> DataFrame:
    """Settled amounts and fees per pay day, branch and card as statements stream in."""
    kwargs = {} if decoder is None else {"decoder": decoder}
    decode_stream(spark, landing, f"{root}/decoded", f"{root}/_checkpoints/decode", max_files=max_files, **kwargs)
    extract_stream(spark, f"{root}/decoded", f"{root}/lines", f"{root}/_checkpoints/extract")
    _start(_read(spark, f"{root}/lines", LINES_SCHEMA), f"{root}/payouts",
           incremental_totals(f"{root}/payouts", _payout_partial, _payout_merge))
    return spark.read.parquet(f"{root}/payouts/result").select(
        "pay_date", "branch", "card", "settled", "fees", "n_lines", "n_statements"
    )


# ---------------------------------------------------------------- per batch key

def _key_rows(coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as partial-total rows of one schema, ready to union."""
    c = coupons.where(F.col("accepted")).select(
        F.month("sale_date").cast("int").alias("month"), F.year("sale_date").cast("int").alias("year"),
        "branch", "card", "batch",
        F.col("amount").cast(TOTAL).alias("p_sum"), F.lit(1).cast("bigint").alias("p_n"),
        F.lit(None).cast(TOTAL).alias("s_sum"), F.lit(None).cast(FEE_TOTAL).alias("s_fees"),
        F.lit(None).cast("array<bigint>").alias("s_nos"), F.lit(0).cast("bigint").alias("s_n"),
    )
    s = lines.where(F.col("kind") == "line").select(
        F.month("pay_date").cast("int").alias("month"), F.year("pay_date").cast("int").alias("year"),
        "branch", "card", "batch",
        F.lit(None).cast(TOTAL).alias("p_sum"), F.lit(0).cast("bigint").alias("p_n"),
        F.col("amount").cast(TOTAL).alias("s_sum"),
        (F.col("commission") + F.col("tax") + F.col("extras")).cast(FEE_TOTAL).alias("s_fees"),
        F.when(F.col("settlement_no").isNotNull(), F.array("settlement_no")).otherwise(
            F.array().cast("array<bigint>")).alias("s_nos"),
        F.lit(1).cast("bigint").alias("s_n"),
    )
    return c.unionByName(s)


def _key_partial(batch: DataFrame) -> DataFrame:
    """Totals per batch key.  Rows are first added up per settlement number, in sums that need no sort and little memory.

    Lists of numbers are gathered by sorting all rows, so only the few added-up rows get there.
    """
    sums = [F.sum(c).alias(c) for c in TOTAL_COLUMNS if c != "s_nos"]
    return combine(batch.groupBy(*KEY, "s_nos").agg(*sums))


def reconciliation_stream(spark: SparkSession, uploads: str, landing: str, root: str,
                          glob: str = "*/*/*/*.csv", max_files: int | None = None) -> DataFrame:
    """Reconciliation kept current as uploads and statement files arrive, in any order."""
    coupon_stream(spark, uploads, f"{root}/parsed", f"{root}/_checkpoints/coupons", glob, max_files)
    decode_stream(spark, landing, f"{root}/decoded", f"{root}/_checkpoints/decode", max_files=max_files)
    extract_stream(spark, f"{root}/decoded", f"{root}/lines", f"{root}/_checkpoints/extract")
    rows = _key_rows(_read(spark, f"{root}/parsed", PARSED_SCHEMA), _read(spark, f"{root}/lines", LINES_SCHEMA))
    _start(rows, f"{root}/recon", incremental_totals(f"{root}/recon", _key_partial, combine, derive))
    return reconciliation_rows(spark.read.parquet(f"{root}/recon/result"))


__all__ = ["coupon_daily_totals", "payout_totals", "reconciliation_stream", "incremental_totals", "pieces", "LINE_COLUMNS"]
