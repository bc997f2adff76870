"""Statement text -> payout blocks -> settlement lines with fee shares.

Both layouts are expressed as regular-expression column transforms over a
table of statements, so extraction runs as one narrow stage per layout:
``regexp_extract_all`` cuts blocks, ``posexplode`` numbers them, and the
lines of a block are paired by position with ``get``.  The statement text is
dropped as soon as its blocks are cut, and the year stamp is read once per
statement, not once per block.

Every block row keeps a ``reason`` (null when usable) so that the lines and
the rejects come from the same plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.dates import strict_date
from ..functions.keys import integer_id
from ..functions.money import MONEY, fee_share, statement_amount, sum_tokens

LINE_COLUMNS = [
    "path", "block_no", "line_no", "branch", "card", "pay_date", "settlement_no",
    "batch", "amount", "commission", "tax", "extras",
]
SETTLEMENT_COLUMNS = [
    "branch", "card", "pay_date", "settlement_no", "batch", "amount", "commission", "tax", "extras",
]


def _first_fee(block, label_pattern: str):
    return F.coalesce(statement_amount(F.regexp_extract(block, label_pattern, 1)), F.lit(0).cast(MONEY))


def _cut_blocks(statements: DataFrame, layout: str, block_pattern: str, extra=()) -> DataFrame:
    """One row per block (``block_no`` from 1) plus one row with a null block
    for a statement without any, so statement-level rejects stay visible."""
    blocks = F.regexp_extract_all("text", F.lit(block_pattern), 0)
    return (
        statements.where(F.col("layout") == layout)
        .select("path", "card", "branch", *extra, F.posexplode_outer(blocks).alias("pos", "block"))
        .withColumn("block_no", (F.col("pos") + 1).cast("int"))
        .drop("pos")
    )


def daily_blocks(statements: DataFrame) -> DataFrame:
    """Parsed daily-layout blocks.

    Columns: path, card, branch, year, block_no, block, pay_date, commission,
    tax, extras, numbers, batches, amounts, n_lines, statement_reason, reason.
    """
    year = F.regexp_extract("text", P.DAILY_YEAR_STAMP, 1)
    cut = _cut_blocks(statements, "daily", P.DAILY_BLOCK, extra=[year.alias("year")])
    block = F.col("block")
    day_month = F.regexp_extract(block, P.DAILY_PAY_DAY, 1)
    fee = {
        label: _first_fee(block, label + r"\$(" + P.DAILY_MONEY + ")")
        for label in P.DAILY_FEE_LABELS
    }
    parsed = cut.select(
        "path", "card", "branch", "year", "block_no", "block",
        F.when((F.col("year") != "") & (day_month != ""),
               strict_date(F.concat_ws("/", day_month, F.col("year")))).alias("pay_date"),
        fee["Arancel"].alias("commission"),
        fee["Impositivas"].alias("tax"),
        (fee["LaPos"] + fee["Financieros"] + fee["Adicional"]).cast(MONEY).alias("extras"),
        F.regexp_extract_all(block, F.lit(P.DAILY_SETTLEMENT_NO), 1).alias("numbers"),
        F.regexp_extract_all(block, F.lit(P.DAILY_BATCH), 1).alias("batches"),
        F.regexp_extract_all(block, F.lit(P.DAILY_SALE_AMOUNT), 1).alias("amount_tokens"),
    )
    n = F.size("batches")
    has_lines = F.col("block").isNotNull() & (n > 0)
    parsed = parsed.withColumn("n_lines", F.when(F.col("block").isNotNull(), n).otherwise(0).cast("int"))
    parsed = parsed.withColumn(
        "amounts",
        F.when(has_lines, F.transform(F.slice("amount_tokens", 1, F.greatest(n, F.lit(1))), statement_amount)),
    )
    parsed = parsed.withColumn(
        "pairing_ok", (F.size("numbers") >= n) & (F.size("amount_tokens") >= n)
    ).withColumn(
        "amount_ok", ~F.exists(F.coalesce(F.col("amounts"), F.array()), lambda a: a.isNull())
    )
    statement_reason = (
        F.when(F.col("year") == "", "year").when(F.col("block").isNull(), "no_blocks")
    )
    reason = (
        F.when(F.col("pay_date").isNull(), "date")
        .when(~F.col("pairing_ok"), "pairing")
        .when(~F.col("amount_ok"), "amount")
    )
    return (
        parsed.withColumn("statement_reason", statement_reason)
        .withColumn("reason", F.when(F.col("statement_reason").isNull(), reason))
        .drop("amount_tokens")
    )


def itemised_blocks(statements: DataFrame, strict_advance: bool = False) -> DataFrame:
    """Parsed itemised-layout blocks.

    Columns: path, card, branch, block_no, block, pay_date, settlement_no,
    commission, vat, withholdings, advance, international, tax, extras,
    batches, amounts, n_lines, statement_reason, reason.  International charges
    also count as advance tax unless ``strict_advance``.
    """
    advance = P.ITEMISED_ADVANCE_STRICT if strict_advance else P.ITEMISED_ADVANCE
    cut = _cut_blocks(statements, "itemised", P.ITEMISED_BLOCK)
    block = F.col("block")
    number = F.regexp_extract(block, P.ITEMISED_SETTLEMENT_NO, 1)
    parsed = cut.select(
        "path", "card", "branch", "block_no", "block",
        strict_date(F.regexp_extract(block, P.ITEMISED_PAY_DATE, 1)).alias("pay_date"),
        F.coalesce(integer_id(number), F.lit(0).cast("bigint")).alias("settlement_no"),
        _first_fee(block, P.ITEMISED_COMMISSION).alias("commission"),
        _first_fee(block, P.ITEMISED_VAT).alias("vat"),
        sum_tokens(F.regexp_extract_all(block, F.lit(P.ITEMISED_WITHHOLDING), 1)).alias("withholdings"),
        sum_tokens(F.regexp_extract_all(block, F.lit(advance), 1)).alias("advance"),
        sum_tokens(F.regexp_extract_all(block, F.lit(P.ITEMISED_INTERNATIONAL), 1)).alias("international"),
        F.regexp_extract_all(block, F.lit(P.ITEMISED_SALE), 1).alias("batches"),
        F.regexp_extract_all(block, F.lit(P.ITEMISED_SALE), 2).alias("amount_tokens"),
    )
    parsed = (
        parsed.withColumn("tax", (F.col("vat") + F.col("advance") + F.col("withholdings")).cast(MONEY))
        .withColumn("extras", F.col("international").cast(MONEY))
        .withColumn("amounts", F.transform("amount_tokens", statement_amount))
        .withColumn("n_lines", F.when(block.isNotNull(), F.size("batches")).otherwise(0).cast("int"))
        .withColumn("statement_reason", F.when(block.isNull(), "no_blocks"))
        .drop("amount_tokens")
    )
    return parsed.withColumn(
        "reason", F.when(F.col("statement_reason").isNull() & F.col("pay_date").isNull(), "date")
    )


def _block_lines(blocks: DataFrame, per_line_number: bool) -> DataFrame:
    """Explode usable blocks into one row per line with equal fee shares."""
    usable = blocks.where(
        F.col("statement_reason").isNull() & F.col("reason").isNull() & (F.col("n_lines") > 0)
    )
    number = (
        integer_id(F.get(F.col("numbers"), F.col("pos")))
        if per_line_number
        else F.col("settlement_no")
    )
    n = F.col("n_lines")
    return usable.select(
        "*", F.posexplode("batches").alias("pos", "batch_raw")
    ).select(
        "path", "block_no",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "branch", "card", "pay_date",
        number.alias("settlement_no"),
        integer_id(F.col("batch_raw")).alias("batch"),
        F.get(F.col("amounts"), F.col("pos")).alias("amount"),
        fee_share(F.col("commission"), n).alias("commission"),
        fee_share(F.col("tax"), n).alias("tax"),
        fee_share(F.col("extras"), n).alias("extras"),
        "n_lines",
    )


def daily_lines(blocks: DataFrame) -> DataFrame:
    """Daily blocks that pair -> ``(path, block_no, line_no, settlement_no, batch, amount)``.

    Pairing ignores the pay date: a block whose date is invalid still pairs
    here but yields no settlement lines.
    """
    pairable = blocks.where(
        F.col("block").isNotNull() & (F.col("n_lines") > 0) & F.col("pairing_ok") & F.col("amount_ok")
    )
    return pairable.select(
        "path", "block_no", F.posexplode("batches").alias("pos", "batch_raw"), "numbers", "amounts"
    ).select(
        "path", "block_no",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        integer_id(F.get(F.col("numbers"), F.col("pos"))).alias("settlement_no"),
        integer_id(F.col("batch_raw")).alias("batch"),
        F.get(F.col("amounts"), F.col("pos")).alias("amount"),
    )


def itemised_lines(blocks: DataFrame) -> DataFrame:
    """Itemised sales -> ``(path, block_no, line_no, batch, amount)``."""
    return blocks.where(F.col("n_lines") > 0).select(
        "path", "block_no", F.posexplode("batches").alias("pos", "batch_raw"), "amounts"
    ).select(
        "path", "block_no",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        integer_id(F.col("batch_raw")).alias("batch"),
        F.get(F.col("amounts"), F.col("pos")).alias("amount"),
    )


def settlement_lines(statements: DataFrame, strict_advance: bool = False) -> DataFrame:
    """Routed statements ``(path, text, card, branch, layout)`` -> settlement lines.

    Daily and itemised lines form one bag; every amount comes from exactly one
    sale token.  Each block's fees are shared equally by its lines;
    ``strict_advance`` keeps international charges out of the tax.
    """
    daily = _block_lines(daily_blocks(statements), per_line_number=True)
    itemised = _block_lines(itemised_blocks(statements, strict_advance), per_line_number=False)
    return daily.unionByName(itemised).select(*LINE_COLUMNS)


def fee_allocation(statements: DataFrame) -> DataFrame:
    """Per line of every usable block: n_lines and the three fee shares."""
    daily = _block_lines(daily_blocks(statements), per_line_number=True)
    itemised = _block_lines(itemised_blocks(statements), per_line_number=False)
    cols = ["path", "block_no", "line_no", "n_lines", "commission", "tax", "extras"]
    return daily.select(*cols).unionByName(itemised.select(*cols))


def statement_rejects(statements: DataFrame) -> DataFrame:
    """Statements and blocks the extraction could not use, with the reason.

    ``name`` (file name), ``year`` and ``no_blocks`` are statement-level
    (block_no null); ``date``, ``pairing`` and ``amount`` are per block.
    A block without lines loses nothing and is not listed.
    """
    names = statements.where(~F.col("name_ok")).select(
        "path", F.lit(None).cast("int").alias("block_no"), F.lit("name").alias("reason")
    )
    parts = [names]
    for blocks in (daily_blocks(statements), itemised_blocks(statements)):
        first = F.col("block_no").isNull() | (F.col("block_no") == 1)
        statement_level = blocks.where(F.col("statement_reason").isNotNull() & first).select(
            "path", F.lit(None).cast("int").alias("block_no"), F.col("statement_reason").alias("reason")
        )
        block_level = blocks.where(F.col("reason").isNotNull() & (F.col("n_lines") > 0)).select("path", "block_no", "reason")
        parts += [statement_level, block_level]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advance_tax_correction(statements: DataFrame) -> DataFrame:
    """Tax of usable itemised blocks per pay month and branch, as read by default and
    strictly, and by how much international charges overstate it."""
    block = F.col("block")
    strict = sum_tokens(F.regexp_extract_all(block, F.lit(P.ITEMISED_ADVANCE_STRICT), 1))
    usable = itemised_blocks(statements).where(
        F.col("statement_reason").isNull() & F.col("reason").isNull() & (F.col("n_lines") > 0))
    rows = usable.select(
        F.year("pay_date").alias("year"), F.month("pay_date").alias("month"), "branch", "tax",
        (F.col("vat") + F.col("withholdings") + strict).alias("strict_tax"))
    totals = rows.groupBy("year", "month", "branch").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("tax").cast("decimal(38,2)").alias("tax"),
        F.sum("strict_tax").cast("decimal(38,2)").alias("strict_tax"))
    return totals.withColumn("overstated", (F.col("tax") - F.col("strict_tax")).cast("decimal(38,2)"))


def declared_totals(blocks: DataFrame) -> DataFrame:
    """A daily block's printed totals checked against what was extracted from it."""
    tail = F.regexp_extract("block", P.DAILY_DECLARED_TOTALS, 0)
    rows = blocks.where(F.col("block").isNotNull()).select(
        "path", "block_no", "commission", "tax", "extras", "n_lines", "amounts", "reason",
        "statement_reason",
        statement_amount(F.regexp_extract(tail, P.DAILY_DECLARED_TOTALS, 1)).alias("declared_gross"),
        statement_amount(F.regexp_extract(tail, P.DAILY_DECLARED_TOTALS, 2)).alias("declared_fees"),
        statement_amount(F.regexp_extract(tail, P.DAILY_DECLARED_TOTALS, 3)).alias("declared_net"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    line_sum = F.aggregate("amounts", zero, lambda acc, a: (acc + a).cast("decimal(38,2)"))
    usable = F.col("statement_reason").isNull() & F.col("reason").isNull() & (F.col("n_lines") > 0)
    rows = rows.withColumn("lines_amount", F.when(usable, line_sum))
    rows = rows.withColumn(
        "block_fees", (F.col("commission") + F.col("tax") + F.col("extras")).cast("decimal(38,2)")
    )
    return rows.select(
        "path", "block_no", "declared_gross", "declared_fees", "declared_net", "lines_amount", "block_fees",
        (F.col("declared_gross") == F.col("lines_amount")).alias("gross_ok"),
        (F.col("declared_fees") == F.col("block_fees")).alias("fees_ok"),
        (F.col("declared_net") == (F.col("declared_gross") - F.col("declared_fees"))).alias("net_ok"),
    )
