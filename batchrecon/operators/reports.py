"""The paid, unpaid and mismatched report documents.

A report is text: a banner ``Generado el YYYY-MM-DD``, a header line with
the column names, then one line per batch with every cell followed by ``;``,
``.`` printed as ``,`` and null as ``None``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.report import BANNER_PREFIX, REPORT_HEADER, money_cell, text_cell
from ..sources.text_lines import read_numbered_lines
from .ordering import numbered

STATUSES = ["paid", "unpaid", "mismatched"]
# Lines of a report in one part file (about 100 MB of text).
LINES_PER_FILE = 1_000_000


def cells(df: DataFrame) -> Column:
    """The ten report cells of a reconciliation row, in report order."""
    return F.array(
        text_cell(F.col("month")),
        text_cell(F.col("year")),
        text_cell(F.col("branch")),
        text_cell(F.col("card")),
        text_cell(F.col("batch")),
        text_cell(F.col("settlement_nos")),
        money_cell(F.col("presented")),
        money_cell(F.col("settled")),
        money_cell(F.col("difference")),
        money_cell(F.col("fees")),
    )


def report_cells(recon: DataFrame) -> DataFrame:
    return recon.select(*KEY, cells(recon).alias("cells"))


def row_text(cell_array: Column) -> Column:
    """Cells joined by ``;`` with a trailing ``;``; no quoting."""
    return F.concat(F.array_join(cell_array, ";"), F.lit(";"))


def report_rows(recon: DataFrame) -> DataFrame:
    return recon.select(*KEY, "status", row_text(cells(recon)).alias("text"))


def banner(generated_on: _dt.date | str | None) -> Column:
    day = F.current_date() if generated_on is None else F.lit(str(generated_on)).cast("date")
    return F.concat(F.lit(BANNER_PREFIX), F.date_format(day, "yyyy-MM-dd"))


def _line(no: int, text: Column) -> Column:
    return F.named_struct(F.lit("line_no"), F.lit(no), F.lit("text"), text)


def report_documents(recon: DataFrame, generated_on=None) -> DataFrame:
    """``(year, month, status, line_no, text)`` for every month and status.

    Every (year, month) with a reconciliation row gets three documents, an
    empty one still holding its banner and header.  Data lines follow in
    branch, card, batch order (code points, nulls first), numbered without
    sorting a whole month in one task.
    """
    rows = recon.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    periods = rows.select("year", "month").distinct()
    heads = periods.select(
        "year",
        "month",
        F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"),
        F.inline(
            F.array(
                _line(1, banner(generated_on)),
                _line(2, F.lit(REPORT_HEADER)),
            )
        ),
    )
    data = rows.where(F.col("status").isNotNull()).select(
        "year", "month", "status", "branch", "card", "batch", row_text(cells(rows)).alias("text")
    )
    data = numbered(data, ["year", "month", "status"], ["branch", "card"], ["batch"], "rn")
    body = data.select("year", "month", "status", (F.col("rn") + 2).cast("int").alias("line_no"), "text")
    return heads.select("year", "month", "status", F.col("line_no").cast("int"), "text").unionByName(body)


def month_documents(recon: DataFrame, month: int, year: int, generated_on=None) -> DataFrame:
    """``(status, line_no, text)`` of the three reports of one month; always 3 documents."""
    rows = recon.where((F.col("month") == month) & (F.col("year") == year))
    spark = recon.sparkSession
    heads = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"),
        F.inline(
            F.array(
                _line(1, banner(generated_on)),
                _line(2, F.lit(REPORT_HEADER)),
            )
        ),
    )
    data = rows.where(F.col("status").isNotNull()).select(
        "status", "branch", "card", "batch", row_text(cells(rows)).alias("text")
    )
    data = numbered(data, ["status"], ["branch", "card"], ["batch"], "rn")
    body = data.select("status", (F.col("rn") + 2).cast("int").alias("line_no"), "text")
    return heads.select("status", F.col("line_no").cast("int"), "text").unionByName(body)


def write_documents(docs: DataFrame, path: str, by: list, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write each document as UTF-8 text, lines in ``line_no`` order.

    A document is a folder ``<path>/<col>=<value>/...`` per ``by`` column, whatever its
    size: its lines stand in part files of about ``lines_per_file`` lines, which
    ``<path>/_manifest`` lists in order, with their bytes.  Only the documents written now
    are replaced (dynamic overwrite), so other months' reports stay.  Rows are
    range-partitioned on ``by`` and the part, so no task writes a whole long document.
    """
    chunk = F.floor((F.col("line_no") - 1) / F.lit(lines_per_file)).alias("_chunk")
    (
        docs.repartitionByRange(*[F.col(c) for c in by], chunk)
        .sortWithinPartitions(*by, "line_no")
        .select(*by, "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .text(path)
    )
    files = docs.sparkSession.read.format("binaryFile").load(path)  # lists the files; their content is not read
    number = F.row_number().over(Window.partitionBy(*by).orderBy("path"))
    files.select(*by, number.alias("part_no"), F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes")).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/_manifest")


def read_documents(spark: SparkSession, path: str, by: list) -> DataFrame:
    """``by`` columns, ``line_no`` and ``text`` of written documents, line by line.

    The part files are read in splits, in the order of the manifest, so a long document is
    never held whole, and its rows do not depend on how many parts it has.
    """
    lines = read_numbered_lines(spark, path).withColumn("file", F.element_at(F.split("path", "/"), -1))
    parts = lines.groupBy(*by, "file").agg(F.count("*").alias("n")).join(spark.read.parquet(f"{path}/_manifest"), [*by, "file"])
    before = F.sum("n").over(Window.partitionBy(*by).orderBy("part_no")) - F.col("n")
    return lines.join(parts.select(*by, "file", before.alias("before")), [*by, "file"]).select(
        *by, (F.col("before") + F.col("line_no")).cast("int").alias("line_no"), F.col("line").alias("text"))
