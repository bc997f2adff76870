"""Coupon uploads: delimited lines -> typed coupons, with a quarantine.

The coupon layout is ``date;branch;card;batch;amount``: day-first dates and
a decimal comma, no quoting.  Every step is a narrow per-line expression, so
a load is one scan with no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_first_date
from ..functions.keys import integer_id, match_key
from ..functions.money import coupon_amount

# Fields of a coupon line, by position.
COUPON_FIELDS = ["sale_date", "branch", "card", "batch", "amount"]
SEPARATOR = ";"
COUPON_COLUMNS = ["sale_date", "branch", "card", "batch", "amount"]


def scan_coupon_lines(raw: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Raw numbered lines -> ``(file_path, line_no, line, fields, n_fields)``.

    Drops line 1 of each file (its header, whatever it holds), strips one
    trailing carriage return, skips lines then empty, and splits on every
    ``sep`` keeping empty fields.  ``"`` is an ordinary character.
    """
    text = F.col("line")
    line = F.when(text.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(text)
    pattern = sep if len(sep) == 1 and sep not in ".$|()[{^?*+\\" else "\\Q" + sep + "\\E"
    return (
        raw.where(F.col("line_no") != 1)
        .select("file_path", "line_no", line.alias("line"))
        .where(F.coalesce("line", F.lit("unread")) != "")
        .withColumn("fields", F.split(F.col("line"), pattern, -1))
        .withColumn("n_fields", F.size("fields").cast("int"))
    )


def field_check(scanned: DataFrame, expected: int = len(COUPON_FIELDS)) -> DataFrame:
    """Scanned lines whose field count is not the layout's."""
    return scanned.where(F.col("n_fields") != expected).select(
        "file_path", "line_no", "line", "n_fields"
    )


def replaced_fields(scanned: DataFrame, old: str = ",", new: str = ".") -> DataFrame:
    """Five-field lines with every ``old`` in every field replaced by ``new``."""
    return scanned.where(F.col("n_fields") == len(COUPON_FIELDS)).withColumn(
        "fields", F.transform("fields", lambda f: F.replace(f, F.lit(old), F.lit(new)))
    )


def typed_coupon_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines with the five typed fields and the first failing reason.

    ``reason`` is null for an accepted line, else one of ``encoding`` (a file
    that could not be read), ``fields``, ``date``, ``batch`` or ``amount``
    (the first that fails, in that order).
    """
    f = [F.replace(F.get(F.col("fields"), i), F.lit(","), F.lit(".")) for i in range(len(COUPON_FIELDS))]
    typed = scanned.select(
        "file_path",
        "line_no",
        "line",
        "n_fields",
        day_first_date(f[0]).alias("sale_date"),
        match_key(f[1]).alias("branch"),
        match_key(f[2]).alias("card"),
        integer_id(f[3]).alias("batch"),
        coupon_amount(f[4]).alias("amount"),
    )
    reason = (
        F.when(F.col("line").isNull(), "encoding")
        .when(F.col("n_fields") != len(COUPON_FIELDS), "fields")
        .when(F.col("sale_date").isNull(), "date")
        .when(F.col("batch").isNull(), "batch")
        .when(F.col("amount").isNull(), "amount")
    )
    return typed.withColumn("reason", reason)


def parse_coupons(raw: DataFrame) -> DataFrame:
    """Raw lines -> every data line with typed fields and ``reason``."""
    return typed_coupon_lines(scan_coupon_lines(raw))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted coupons ``(file_path, line_no, sale_date, branch, card, batch, amount)``."""
    return parsed.where(F.col("reason").isNull()).select("file_path", "line_no", *COUPON_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined lines ``(file_path, line_no, line, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def upload_month(file_path):
    """Third ``/``-part of an upload path when it reads ``yyyy-mm``, else null."""
    part = F.get(F.split(file_path, "/", -1), 2)
    return F.when(part.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), part)
