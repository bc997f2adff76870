"""Statement files of a landing folder and their decoding into text.

A landing folder holds one folder per merchant; statements are the ``*.pdf``
files lying directly in a merchant folder (``<root>/<merchant>/<name>.pdf``).
Sub-folders such as ``procesados/`` hold old copies and are never read.

Decoding is a per-file codec that the caller supplies: a function from the
file's bytes to its list of page texts that raises on a broken file.  It runs
on the executors through ``mapInPandas`` (Arrow batches), next to the files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_lines import plain_path
from .uploads import _relative, _uri_prefix, parent_folder

Decoder = Callable[[bytes], list]

FILE_COLUMNS = ["path", "modification_time", "length", "content"]


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Statement files of ``root`` as ``(path, modification_time, length, content)``.

    Only ``<merchant>/<name>.pdf`` is listed.  ``path`` starts with the name of
    ``root`` itself, as stored paths do.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.pdf")
        .load(f"{root.rstrip('/')}/*/")
    )
    return relative_files(files, parent_folder(root))


def read_folder(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Every file below ``folder``, at any depth, with ``path`` relative to it.

    Spark's readers leave empty files out; they are taken from its listing, with no time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
    found = relative_files(files, folder)
    listed = spark.createDataFrame([(url,) for url in files.inputFiles()], "url string")
    empty = listed.select(_relative(plain_path(F.col("url")), _uri_prefix(folder)).alias("path")).join(found.select("path"), "path", "left_anti")
    return found.unionByName(empty.select("path", F.lit(None).cast("timestamp_ntz").alias("modification_time"), F.lit(0).cast("long").alias("length"),
                                          F.lit(b"").alias("content")))


def relative_files(files: DataFrame, root: str) -> DataFrame:
    """binaryFile rows with ``path`` made relative to the landing ``root``."""
    return files.select(
        _relative(F.col("path"), _uri_prefix(root)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def is_read(path: Column) -> Column:
    """Whether a statement load reads a file of this path."""
    return path.rlike(r"^[^/]*/[^/]*/[^/]*\.pdf$")


def scan_statement_files(files: DataFrame) -> DataFrame:
    """Files a statement load reads: ``<top>/<merchant>/<name>.pdf``, lower-case
    ``.pdf`` only, nothing in sub-folders.  Empty or broken files stay listed."""
    return files.where(is_read(F.col("path")))


def utf8_pages(content: bytes) -> list:
    """Decoder for statements stored as text: UTF-8, pages separated by form feed.

    A file with no form feed is one page; an empty file is one empty page.
    Raises ``UnicodeDecodeError`` on bytes that are not UTF-8.
    """
    return bytes(content).decode("utf-8").split("\f")


def _decode_batches(decoder: Decoder, joined: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths, page_nos, texts, reasons = [], [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pages = [str(p) for p in decoder(content)]
                except Exception:
                    paths.append(path)
                    page_nos.append(None)
                    texts.append(None)
                    reasons.append("decode")
                    continue
                if joined:
                    paths.append(path)
                    page_nos.append(len(pages))
                    texts.append("".join(pages))
                    reasons.append(None)
                else:
                    for i, page in enumerate(pages, start=1):
                        paths.append(path)
                        page_nos.append(i)
                        texts.append(page)
                        reasons.append(None)
            yield pd.DataFrame(
                {
                    "path": pd.Series(paths, dtype="object"),
                    "page_no": pd.Series(page_nos, dtype="Int32"),
                    "text": pd.Series(texts, dtype="object"),
                    "reason": pd.Series(reasons, dtype="object"),
                }
            )

    return run


def decode_pages(files: DataFrame, decoder: Decoder = utf8_pages) -> DataFrame:
    """One row per decoded page ``(path, page_no, text, reason)``.

    A file the decoder refuses gives one row with null page and reason
    ``'decode'``.  Works on batch and streaming DataFrames.
    """
    return files.select("path", "content").mapInPandas(
        _decode_batches(decoder, joined=False),
        "path string, page_no int, text string, reason string",
    )


def decode_statements(files: DataFrame, decoder: Decoder = utf8_pages) -> DataFrame:
    """One row per file with its pages already joined: ``(path, n_pages, text, reason)``.

    Joining pages inside the decoding task avoids a shuffle by path, and keeps
    a streaming load free of aggregation state.
    """
    out = files.select("path", "content").mapInPandas(
        _decode_batches(decoder, joined=True),
        "path string, page_no int, text string, reason string",
    )
    return out.withColumnRenamed("page_no", "n_pages")
