"""Exactly-once incremental loads of uploads and statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import coupons as C
from ..operators import extraction as X
from ..operators import statements as S
from ..sources.statement_files import decode_statements, scan_statement_files, utf8_pages
from ..sources.uploads import read_upload_files
from .sources import ANY_AGE, files_listed_together, statement_file_stream, upload_file_stream

PARSED_SCHEMA = (
    "file_path string, line_no int, line string, sale_date date, branch string, card string, "
    "batch bigint, amount decimal(18,2), reason string, accepted boolean, batch_id bigint"
)

LINE_OR_REJECT = X.LINE_COLUMNS + ["reason"]


def run_stream(spark: SparkSession, query_writer, checkpoint: str, output: str | None = None, once: bool = True):
    """Start a stream; with ``once``, let it read what is there and end."""
    q = query_writer.option("checkpointLocation", checkpoint)
    if not once:
        return q.trigger(processingTime="30 seconds").start(output)
    with files_listed_together(spark):
        handle = q.trigger(availableNow=True).start(output)
        handle.awaitTermination()
    return handle


def _holds(spark: SparkSession, output: str, batch_id: int) -> bool:
    try:
        return not spark.read.schema("batch_id bigint").parquet(output).where(F.col("batch_id") == batch_id).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def coupon_stream(spark: SparkSession, uploads: str, output: str, checkpoint: str,
                  glob: str = "*/*/*/*.csv", max_files: int | None = None, once: bool = True):
    """Parse every new upload file once into ``output``, a folder for each micro-batch.

    Accepted rows (``accepted``) are the coupon table; rejected rows, with their
    reason, are the quarantine.  Restarting resumes after the last committed file.

    The stream carries the names of the files, and each micro-batch reads its files in
    splits, so a large upload is the work of many tasks.  A batch's folder appears at once,
    and a replayed batch leaves it as it is, for streams may have read it.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        session, paths = batch.sparkSession, [r.path for r in batch.collect()]
        if not paths or _holds(session, output, batch_id):
            return
        parsed = C.parse_coupons(read_upload_files(session, paths, uploads))
        (
            parsed.select("file_path", "line_no", "line", *C.COUPON_COLUMNS, "reason",
                          F.col("reason").isNull().alias("accepted"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output)
        )

    return run_stream(spark, upload_file_stream(spark, uploads, glob, max_files).writeStream.foreachBatch(load), checkpoint, None, once)


def decode_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  decoder=utf8_pages, max_files: int | None = None, once: bool = True):
    """Decode every new statement file once; pages are joined inside the task,
    so the stream keeps no aggregation state."""
    files = scan_statement_files(statement_file_stream(spark, landing, max_files=max_files))
    decoded = decode_statements(files, decoder).withColumn("loaded_at", F.current_timestamp())
    writer = decoded.writeStream.format("parquet").outputMode("append")
    return run_stream(spark, writer, checkpoint, output, once)


def extract_stream(spark: SparkSession, decoded: str, output: str, checkpoint: str, once: bool = True):
    """Extract settlement lines and rejects from newly decoded statements.

    Output rows have ``kind`` 'line' or 'reject'; both come from the same
    micro-batch, so a statement's lines and rejects commit together.
    """
    schema = "path string, n_pages int, text string, reason string, loaded_at timestamp"
    stream = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(decoded)
    ok = S.with_route(stream.where(F.col("reason").isNull()).drop("reason"))
    lines = X.settlement_lines(ok).withColumn("reason", F.lit(None).cast("string"))
    undecodable = stream.where(F.col("reason").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("block_no"), "reason"
    )
    rejects = undecodable.unionByName(X.statement_rejects(ok))
    rows = lines.withColumn("kind", F.lit("line")).unionByName(
        rejects.withColumn("kind", F.lit("reject")), allowMissingColumns=True
    ).select(*LINE_OR_REJECT, "kind")
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("kind")
    return run_stream(spark, writer, checkpoint, output, once)


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """Committed settlement lines of an ``extract_stream`` output."""
    return spark.read.parquet(output).where(F.col("kind") == "line").select(*X.LINE_COLUMNS)


def read_coupons(spark: SparkSession, output: str) -> DataFrame:
    """Committed accepted coupons of a ``coupon_stream`` output."""
    return spark.read.schema(PARSED_SCHEMA).parquet(output).where("accepted").select("file_path", "line_no", *C.COUPON_COLUMNS)


def incremental_statement_load(spark: SparkSession, landing: str, root: str, decoder=utf8_pages,
                               max_files: int | None = None) -> DataFrame:
    """Load only statement files not loaded before; safe to stop and rerun.

    ``root`` holds this load's own folders: checkpoints, decoded statements
    and the append-only line table.  Returns the committed lines.
    """
    decode_stream(spark, landing, f"{root}/decoded", f"{root}/_checkpoints/decode", decoder, max_files)
    extract_stream(spark, f"{root}/decoded", f"{root}/lines", f"{root}/_checkpoints/extract")
    return read_lines(spark, f"{root}/lines")


def incremental_coupon_load(spark: SparkSession, uploads: str, root: str, glob: str = "*/*/*/*.csv",
                            max_files: int | None = None) -> DataFrame:
    """Load only upload files not loaded before; safe to stop and rerun."""
    coupon_stream(spark, uploads, f"{root}/parsed", f"{root}/_checkpoints/coupons", glob, max_files)
    return read_coupons(spark, f"{root}/parsed")
