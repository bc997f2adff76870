"""Loads: coupon uploads and statements into the stores, with quarantines.

Input is parsed once, into a written table that the quarantine, the store and the
returned rows are all taken from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import coupons as C
from ..operators import extraction as X
from ..operators import statements as S
from ..sources.statement_files import decode_statements, scan_statement_files, utf8_pages
from ..session import written
from .ledger import append_coupons, append_settlements


class RejectedInput(RuntimeError):
    """Raised by a strict load when any input line or statement is rejected."""


def parsed_once(raw_lines: DataFrame) -> DataFrame:
    """Parsed coupon lines, written; of accepted lines the text itself is not kept."""
    parsed = C.parse_coupons(raw_lines)
    return written(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "parsed-coupons")


def load_coupons(raw_lines: DataFrame, store: str, quarantine: str, strict: bool = False) -> DataFrame:
    """Parse coupon upload lines, quarantine bad ones and append good ones.

    ``raw_lines`` has ``(file_path, line_no, line, received_at)``.  Rejected
    lines go to ``quarantine`` with their reason; in strict mode any reject
    fails the run before anything is appended.  Returns the accepted rows
    with their ``file_path`` and ``line_no``.
    """
    parsed = parsed_once(raw_lines)
    rejects = C.rejected(parsed)
    if strict and rejects.limit(1).count() > 0:
        raise RejectedInput("coupon upload has rejected lines; see coupon_rejects")
    accepted = C.accepted(parsed)
    rejects.write.mode("append").parquet(quarantine)
    append_coupons(accepted, store)
    return accepted


def extract_once(statements: DataFrame, unread: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Routed statements -> (settlement lines, rejects), both from one written table.

    ``unread`` adds rejects of files that gave no statement.
    """
    rejects = X.statement_rejects(statements)
    if unread is not None:
        rejects = rejects.unionByName(unread)
    found = written(X.settlement_lines(statements).unionByName(rejects, allowMissingColumns=True), "extracted-lines")
    return (found.where(F.col("reason").isNull()).select(*X.LINE_COLUMNS),
            found.where(F.col("reason").isNotNull()).select("path", "block_no", "reason"))


def extract_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded pages -> (settlement lines, statement and block rejects)."""
    return extract_once(S.with_route(S.statement_text(pages)))


def load_statement_pages(pages: DataFrame, store: str, quarantine: str, strict: bool = False) -> DataFrame:
    """Extract settlement lines from decoded pages and append them to the store."""
    lines, rejects = extract_pages(pages)
    if strict and rejects.limit(1).count() > 0:
        raise RejectedInput("statements have rejected blocks; see statement_rejects")
    rejects.write.mode("append").parquet(quarantine)
    append_settlements(lines, store)
    return lines


def decode_landing_files(spark: SparkSession, files: DataFrame, staging: str, decoder=utf8_pages) -> DataFrame:
    """Decode the statement files a load reads, once, into a written table.

    Returns ``(path, n_pages, text, reason)``; the write cuts the lineage so
    the lines and the rejects do not decode the files twice.
    """
    decode_statements(scan_statement_files(files), decoder).write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def file_statements(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded files -> (routed statements, rejects of files that could not be decoded)."""
    undecodable = decoded.where(F.col("reason").isNotNull()).select("path", F.lit(None).cast("int").alias("block_no"), "reason")
    return S.with_route(decoded.where(F.col("reason").isNull()).drop("reason")), undecodable


def file_lines_and_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded files -> (settlement lines, file/statement/block rejects)."""
    return extract_once(*file_statements(decoded))


def load_statement_files(spark: SparkSession, files: DataFrame, store: str, quarantine: str,
                         staging: str, decoder=utf8_pages, strict: bool = False) -> DataFrame:
    """Landing folder end to end: list, decode, extract, quarantine and append."""
    decoded = decode_landing_files(spark, files, staging, decoder)
    lines, rejects = file_lines_and_rejects(decoded)
    if strict and rejects.limit(1).count() > 0:
        raise RejectedInput("statement files have rejects; see statement_file_rejects")
    rejects.write.mode("append").parquet(quarantine)
    append_settlements(lines, store)
    return lines
