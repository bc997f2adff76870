"""Statements as text: page joining, file-name fields and layout routing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import statement_amount
from ..functions.patterns import CARD_LAYOUTS, DOLLAR_TOKEN, STATEMENT_NAME


def statement_text(pages: DataFrame) -> DataFrame:
    """Pages ``(path, page_no, text)`` -> ``(path, text, n_pages)``.

    Pages are concatenated in ascending ``page_no`` with no separator, so a
    word broken across pages is whole again.  One group is one statement
    (a bounded document), so the shuffle by path never builds a hot group.
    """
    return pages.groupBy("path").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("page_no", "text"))), lambda p: p["text"]
            ),
            "",
        ).alias("text"),
        F.count(F.lit(1)).cast("int").alias("n_pages"),
    )


def name_fields(path) -> tuple:
    """(card, branch, ok) of a statement path ``yyyy-mm-<card>-<branch>.pdf``.

    The whole path is lower-cased; card is one or more Unicode word
    characters, branch zero or more word characters or blanks (empty, not
    null).  A ``-``, ``.`` or ``(1)`` inside the branch makes the name fail.
    """
    lowered = F.lower(path)
    ok = lowered.rlike(STATEMENT_NAME)
    card = F.when(ok, F.regexp_extract(lowered, STATEMENT_NAME, 1))
    branch = F.when(ok, F.regexp_extract(lowered, STATEMENT_NAME, 2))
    return card, branch, ok


def layout_of(card) -> "F.Column":
    """'daily' for visa and cabal, 'itemised' for maestro, else null."""
    expr = F.lit(None).cast("string")
    for name, layout in reversed(list(CARD_LAYOUTS.items())):
        expr = F.when(card == name, layout).otherwise(expr)
    return expr


def with_route(df: DataFrame) -> DataFrame:
    """Add ``card``, ``branch``, ``name_ok`` and ``layout`` from ``path``."""
    card, branch, ok = name_fields(F.col("path"))
    return (
        df.withColumn("card", card)
        .withColumn("branch", branch)
        .withColumn("name_ok", ok)
        .withColumn("layout", layout_of(F.col("card")))
    )


def statement_names(paths: DataFrame) -> DataFrame:
    """Distinct paths -> ``(path, card, branch, ok)``."""
    return with_route(paths.select("path").distinct()).select(
        "path", "card", "branch", F.col("name_ok").alias("ok")
    )


def statement_routes(paths: DataFrame) -> DataFrame:
    """Distinct paths -> ``(path, card, layout)``."""
    return with_route(paths.select("path").distinct()).select("path", "card", "layout")


def statement_amounts(statements: DataFrame) -> DataFrame:
    """Every ``$`` amount printed in each statement, in text order."""
    tokens = statements.select(
        "path", F.posexplode(F.regexp_extract_all("text", F.lit(DOLLAR_TOKEN), 1)).alias("pos", "token")
    )
    return tokens.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("token_no"),
        "token",
        statement_amount(F.col("token")).alias("amount"),
    )
