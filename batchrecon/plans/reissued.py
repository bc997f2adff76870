"""A settlement table in which a newer download of a statement replaces the older one.

All versions of a statement stay in the store, and readers take the lines of the latest.  A
load becomes visible as a whole when its run is recorded, so no reader sees a statement
missing or doubled, and loading a version again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import STATEMENT_NAME
from ..operators.extraction import LINE_COLUMNS, settlement_lines
from ..operators.statements import with_route
from ..session import written
from .commits import commit, new_run, read_committed

COPY_SUFFIX = r"(?i)\x20\([0-9]+\)(?=\.pdf)"  # what browsers add to the name of a second download
VERSION_SCHEMA = "merchant string, statement string, path string, arrived timestamp_ntz"
LINES_SCHEMA = (
    "path string, block_no int, line_no int, branch string, card string, pay_date date, settlement_no bigint, batch bigint, "
    "amount decimal(18,2), commission decimal(24,8), tax decimal(24,8), extras decimal(24,8), arrived timestamp_ntz"
)


def _first_name(path: Column) -> Column:
    return F.regexp_replace(path, COPY_SUFFIX, "")


def version_lines(statements: DataFrame) -> DataFrame:
    """Settlement lines of statements ``(path, text)``; names with a copy suffix are read as without it."""
    routed = with_route(statements.select(_first_name(F.col("path")).alias("path"), F.col("path").alias("stored"), "text"))
    return settlement_lines(routed.drop("path").withColumnRenamed("stored", "path"))


def load_versions(lines: DataFrame, store: str) -> None:
    """Add settlement lines with ``arrived``, the time of their statement's version, to the store.

    Versions that the store already holds are skipped.  A null time is earlier than all others.
    """
    spark, run = lines.sparkSession, new_run()
    known = _versions(spark, store).select("path", "arrived")
    same = lambda a, b: (a["path"] == b["path"]) & a["arrived"].eqNullSafe(b["arrived"])
    fresh = written(lines.join(known, same(lines, known), "left_anti"), "new-versions")
    name = F.regexp_extract(F.lower(_first_name(F.col("path"))), STATEMENT_NAME, 0)
    merchant = F.coalesce(F.get(F.split("path", "/", -1), 1), F.lit(""))
    versions = fresh.select("path", "arrived").distinct().select(merchant.alias("merchant"), name.alias("statement"), "path", "arrived")
    for table, rows in (("lines", fresh), ("versions", versions)):
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{store}/{table}")
    commit(spark, f"{store}/log", run)


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return read_committed(spark, f"{store}/versions", f"{store}/log", VERSION_SCHEMA)


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("merchant", "statement").agg(F.max(F.struct("arrived", "path")).alias("latest"))


def current_lines(spark: SparkSession, store: str) -> DataFrame:
    """The settlement table: all lines of each statement's latest version."""
    latest = _latest(_versions(spark, store)).select("latest.*").withColumnsRenamed({"path": "_path", "arrived": "_arrived"})
    lines = read_committed(spark, f"{store}/lines", f"{store}/log", LINES_SCHEMA)
    chosen = (F.col("path") == F.col("_path")) & F.col("arrived").eqNullSafe(F.col("_arrived"))
    return lines.join(latest, chosen, "left_semi").select(*LINE_COLUMNS)


def replaced_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version that a later one replaced: ``path, arrived, replaced_by``."""
    versions = _versions(spark, store)
    older = versions.join(_latest(versions), ["merchant", "statement"]).where(~F.struct("arrived", "path").eqNullSafe(F.col("latest")))
    return older.select("path", "arrived", F.col("latest.path").alias("replaced_by"))
