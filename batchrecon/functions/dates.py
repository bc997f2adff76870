"""Calendar dates, read day first and kept without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_first_date(raw: Column) -> Column:
    """``d/m/yyyy`` text -> date; one or two digit day and month, four digit year.

    Impossible days (``31/04/2020``), two-digit years and padded values give null.
    """
    shaped = raw.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    return F.when(shaped, F.try_to_date(raw, "d/M/yyyy"))


def strict_date(raw: Column) -> Column:
    """``dd/mm/yyyy`` text with exactly 2, 2 and 4 digits -> date, else null."""
    shaped = raw.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    return F.when(shaped, F.try_to_date(raw, "dd/MM/yyyy"))


def period(date_col: Column):
    """(month, year) of a date as integers: the period batches are grouped by."""
    return F.month(date_col).cast("int"), F.year(date_col).cast("int")


def months_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return year * 12 + (month - 1)
