"""Streaming file sources over upload and landing folders."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..sources.statement_files import relative_files

# A file counts however old it is; by default one much older than the newest seen is skipped.
ANY_AGE = "36500d"

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# A long backlog is read in about so many micro-batches, each of more files than asked for.
BACKLOG_BATCHES = 64


def files_per_batch(spark: SparkSession, path: str, max_files: int, name_filter: str | None = None) -> int:
    """``max_files``, or more where a folder holds so many files that the batches' own cost would prevail."""
    reader = spark.read.format("binaryFile")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    try:
        held = len(reader.load(path).inputFiles())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        held = 0
    return max(max_files, -(-held // BACKLOG_BATCHES))


@contextmanager
def files_listed_together(spark: SparkSession):
    """While it lasts, Spark looks up the files of a micro-batch in a task for each core, not one for each file."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _files(spark: SparkSession, root: str, glob: str, max_files: int | None, name_filter: str | None = None):
    path = f"{root.rstrip('/')}/{glob}"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch(spark, path, max_files, name_filter)))
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.load(path)


def upload_file_stream(spark: SparkSession, root: str, glob: str = "*/*/*/*.csv",
                       max_files: int | None = None) -> DataFrame:
    """The ``path`` of each coupon upload file under ``root`` as a stream, oldest file first;
    each file comes once (the source's log of seen files)."""
    return _files(spark, root, glob, max_files).select("path")


def statement_file_stream(spark: SparkSession, root: str, glob: str = "*/*/",
                          max_files: int | None = None) -> DataFrame:
    """Statement files ``<root>/<top>/<merchant>/<name>.pdf`` as a stream, oldest first."""
    return relative_files(_files(spark, root, glob, max_files, "*.pdf"), root)
