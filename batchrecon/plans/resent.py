"""Coupon loads in which sales sent again count once.

The files of a folder are deliveries of one merchant's month and may overlap.  Equal sales
within a file are separate sales, so a sale counts as often as in the file that holds it most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import coupons as C
from ..session import written
from .ledger import append_coupons
from .loads import parsed_once


def held_by(accepted: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Accepted coupons with ``kept_file``, the file of their folder whose lines of that sale count instead, if any.

    That is the file with most lines of the sale, then the one received first, then the
    smallest path.  ``arrivals`` has ``file_path`` and ``received_at``, once per file.  Lines
    are counted per file before files are compared, so a sale repeated very often is no burden,
    and only sales of which a file's lines do not count are looked up for the lines.  A file
    alone in its folder has nothing to be compared with, so its lines are not counted.
    """
    sale = ["file_path", *C.COUPON_COLUMNS]
    lines = accepted.dropna(subset=sale)
    folder = F.expr("left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)))")
    several = arrivals.withColumn("n_files", F.count(F.lit(1)).over(Window.partitionBy(folder))).where("n_files > 1").drop("n_files")
    counts = lines.join(several, "file_path").groupBy("received_at", *sale).agg((-F.count(F.lit(1))).alias("fewest"))
    best_first = Window.partitionBy(folder, *C.COUPON_COLUMNS).orderBy("fewest", F.asc_nulls_last("received_at"), "file_path")
    held = counts.select(*sale, F.first("file_path").over(best_first).alias("kept_file"))
    return lines.join(held.where("file_path <> kept_file"), sale, "left")


def load_resent_coupons(raw_lines: DataFrame, store: str, quarantine: str, left_out: str) -> DataFrame:
    """Load uploads like ``load_coupons``, but count sales once that several files of a folder hold.

    Lines left out go to ``left_out`` with ``kept_file``, the file that already holds the sale.
    Returns the kept lines with ``file_path`` and ``line_no``.
    """
    parsed = parsed_once(raw_lines)
    arrivals = written(raw_lines.groupBy("file_path").agg(F.min("received_at").alias("received_at")), "arrivals")
    lines = written(held_by(C.accepted(parsed), arrivals), "held-coupons")
    kept = lines.where("kept_file is null").select("file_path", "line_no", *C.COUPON_COLUMNS)
    C.rejected(parsed).write.mode("append").parquet(quarantine)
    lines.where("kept_file is not null").write.mode("append").parquet(left_out)
    append_coupons(kept, store)
    return kept
