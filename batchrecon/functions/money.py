"""Money parsing.  Every amount is an exact decimal, never a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SHARE = "decimal(24,8)"
TOTAL = "decimal(38,2)"
FEE_TOTAL = "decimal(38,8)"


def statement_amount(token: Column) -> Column:
    """Statement money token -> decimal(18,2).

    Dots are thousands separators and ``,`` is the decimal point:
    ``1.234,56`` is 1234.56.  Blanks around the digits are ignored; a blank
    between digits makes the token unreadable (null), as does a value that
    does not fit.
    """
    s = F.trim(F.regexp_replace(token, r"\.", ""))
    readable = s.rlike(r"^[0-9]*,[0-9]{2}\z")
    return F.when(readable, F.concat(F.lit("0"), F.translate(s, ",", ".")).try_cast(MONEY))


def coupon_amount(raw: Column) -> Column:
    """Coupon amount field (``,`` already turned into ``.``) -> decimal(18,2).

    Accepts an optional ``-``, ASCII digits and at most two decimals, so the
    value is always whole cents.  Thousands dots are *not* removed:
    ``1.234`` and ``1.234.56`` are refused rather than misread.
    """
    ok = raw.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z")
    return F.when(ok, raw.try_cast(MONEY))


def sum_tokens(tokens: Column) -> Column:
    """Exact sum of an array of statement money tokens; 0.00 when empty."""
    zero = F.lit(0).cast(TOTAL)
    total = F.aggregate(
        tokens, zero, lambda acc, t: (acc + F.coalesce(statement_amount(t), F.lit(0))).cast(TOTAL)
    )
    return total.cast(MONEY)


def fee_share(fee: Column, n: Column) -> Column:
    """A fee split equally over ``n`` lines, rounded half up to 8 places."""
    return (fee.cast(MONEY) / n).cast(SHARE)
