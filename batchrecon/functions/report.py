"""Report cell printing: decimal comma, ``None`` for null, no quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names printed on a report's second line, in column order.
REPORT_HEADER = "mes;ano;sucursal;tarjeta;lote;liquidaciones;presentado;liquidado;diferencia;gastos;"
BANNER_PREFIX = "Generado el "


def text_cell(c: Column) -> Column:
    """Any value as text, null printed ``None``, every ``.`` turned into ``,``."""
    return F.translate(F.coalesce(c.cast("string"), F.lit("None")), ".", ",")


def money_cell(c: Column) -> Column:
    """Amount rounded to cents, printed with two decimals minus one trailing zero.

    1300.00 -> ``1300,0``, 75.25 -> ``75,25``, 0 -> ``0,0``, null -> ``None``.
    """
    printed = F.regexp_replace(F.round(c, 2).cast("decimal(38,2)").cast("string"), "0$", "")
    return text_cell(printed)
