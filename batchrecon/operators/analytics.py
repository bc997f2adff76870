"""Monitoring and analysis over reconciliations, ledgers and uploads.

All of these aggregate before they order or join: windows run over
per-key totals (batch keys, branch-months), never over raw coupon rows, and
top-k keeps a per-sub-group top-k before the final ranking.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.types import StringType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions.dates import months_index, period
from ..functions.keys import merchant_of
from ..functions.money import FEE_TOTAL, TOTAL
from ..session import part_count
from .coupons import upload_month
from .reconcile import TOLERANCE
from .statements import name_fields



def _zero():
    return F.lit(0).cast(TOTAL)


def null_safe_join(left: DataFrame, right: DataFrame, cols: list, how: str = "inner") -> DataFrame:
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in cols})
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


# ---------------------------------------------------------------- dates and keys

def period_columns(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each distinct sale or pay date with its month, year and row counts."""
    sales = coupons.select(F.col("sale_date").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("p"))
    pays = settlements.select(F.col("pay_date").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("p"))
    days = sales.unionByName(pays).where(F.col("day").isNotNull())
    month, year = period(F.col("day"))
    return days.groupBy("day").agg(
        F.sum("s").cast("bigint").alias("n_sales"), F.sum("p").cast("bigint").alias("n_payments")
    ).select("day", month.alias("month"), year.alias("year"), "n_sales", "n_payments")


def lowercase_keys(five_field_lines: DataFrame) -> DataFrame:
    """Distinct raw branch and card spellings with their lower-case key."""
    pairs = five_field_lines.select(
        F.inline(
            F.array(
                F.struct(F.lit("branch").alias("role"), F.get(F.col("fields"), 1).alias("raw")),
                F.struct(F.lit("card").alias("role"), F.get(F.col("fields"), 2).alias("raw")),
            )
        )
    )
    return pairs.groupBy("role", "raw").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "role", "raw", F.lower("raw").alias("key"), "n_lines"
    )


@F.pandas_udf(StringType())
def name_normal(raw: pd.Series) -> pd.Series:
    def norm(s):
        if s is None:
            return None
        s = " ".join(s.split()).lower()
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))

    return raw.map(norm)


def branch_name_variants(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """Raw branch spellings that collapse to one name once case, accents and
    blanks are ignored.  The normaliser runs once per distinct spelling."""
    raw = coupons.select(F.col("branch").alias("raw"), F.lit(1).alias("c"), F.lit(0).alias("s")).unionByName(
        settlements.select(F.col("branch").alias("raw"), F.lit(0).alias("c"), F.lit(1).alias("s"))
    )
    counts = raw.where(F.col("raw").isNotNull()).groupBy("raw").agg(
        F.sum("c").cast("bigint").alias("n_coupons"), F.sum("s").cast("bigint").alias("n_settlements")
    )
    named = counts.withColumn("normal", name_normal("raw"))
    shared = named.groupBy("normal").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).drop("_k")
    return named.join(shared, "normal", "left_semi").select("raw", "normal", "n_coupons", "n_settlements")


# ---------------------------------------------------------------- uploads

def coupon_file_summary(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per upload file: lines read, accepted, rejected, money and sale dates."""
    files = raw.groupBy("file_path").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines")
    )
    ok = F.col("reason").isNull()
    outcome = parsed.groupBy("file_path").agg(
        F.count_if(ok).alias("n_accepted"),
        F.count_if(~ok).alias("n_rejected"),
        F.sum(F.when(ok, F.col("amount"))).cast(TOTAL).alias("presented"),
        F.min(F.when(ok, F.col("sale_date"))).alias("first_sale"),
        F.max(F.when(ok, F.col("sale_date"))).alias("last_sale"),
    )
    return files.join(outcome, "file_path", "left").select(
        "file_path", "received_at", "n_lines",
        F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        "presented", "first_sale", "last_sale",
    )


def late_coupon_lines(accepted: DataFrame) -> DataFrame:
    """Accepted coupons uploaded in a later month's file than their sale month."""
    file_month = upload_month(F.col("file_path"))
    fm_year = F.substring(file_month, 1, 4).cast("int")
    fm_month = F.substring(file_month, 6, 2).cast("int")
    late = months_index(fm_year, fm_month) - months_index(F.year("sale_date"), F.month("sale_date"))
    return (
        accepted.select("file_path", "line_no", "sale_date", file_month.alias("file_month"),
                        late.cast("int").alias("months_late"))
        .where(F.col("file_month").isNotNull() & (F.col("months_late") >= 1))
    )


def repeated_coupon_uploads(scanned: DataFrame) -> DataFrame:
    """Data lines found in two or more files of the same merchant.

    Lines are dealt in parts of bounded size before they are counted, since most are different.
    """
    return (
        scanned.select(merchant_of(F.col("file_path")).alias("merchant"), "line", "file_path")
        .repartition(part_count(scanned), "merchant", "line")
        .groupBy("merchant", "line")
        .agg(F.countDistinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_files") >= 2)
    )


# ---------------------------------------------------------------- statements

def extraction_summary(statements: DataFrame) -> DataFrame:
    """Per statement: pages, blocks, lines, their amount and rejects."""
    from .extraction import daily_blocks, itemised_blocks, settlement_lines, statement_rejects

    blocks = daily_blocks(statements).select("path", "block_no").unionByName(
        itemised_blocks(statements).select("path", "block_no")
    )
    n_blocks = blocks.groupBy("path").agg(F.count("block_no").cast("int").alias("n_blocks"))
    lines = settlement_lines(statements).groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"), F.sum("amount").cast(TOTAL).alias("lines_amount")
    )
    rejects = statement_rejects(statements).groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("n_rejects"))
    base = statements.select("path", "card", "layout", "n_pages")
    out = base.join(n_blocks, "path", "left").join(lines, "path", "left").join(rejects, "path", "left")
    return out.select(
        "path", "card", "layout", F.col("n_pages").cast("int"),
        F.coalesce("n_blocks", F.lit(0)).cast("int").alias("n_blocks"),
        F.coalesce("n_lines", F.lit(0)).cast("int").alias("n_lines"),
        "lines_amount",
        F.coalesce("n_rejects", F.lit(0)).cast("int").alias("n_rejects"),
        ((F.coalesce("n_rejects", F.lit(0)) == 0) & F.col("layout").isNotNull()).alias("ok"),
    )


def name_month_of(path):
    """Leading ``yyyy-mm`` of a statement's file name when it names a real month."""
    name = F.element_at(F.split(path, "/", -1), -1)
    head = F.substring(name, 1, 8)
    return F.when(head.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])-$"), F.substring(name, 1, 7))


def late_statement_files(files: DataFrame, max_days: int = 30) -> DataFrame:
    """Files uploaded more than ``max_days`` after the end of their name's month."""
    nm = name_month_of(F.col("path"))
    month_end = F.last_day(F.to_date(F.concat(nm, F.lit("-01"))))
    days = F.datediff(F.to_date(F.col("modification_time")), month_end)
    return (
        files.select("path", nm.alias("name_month"), "modification_time",
                     F.when(nm.isNotNull(), days).cast("int").alias("days_late"))
        .where(F.col("name_month").isNotNull() & (F.col("days_late") > max_days))
    )


def duplicate_statements(texts: DataFrame) -> DataFrame:
    """Paths whose full statement text equals another path's.

    Groups by a SHA-256 digest of the whole text, so only 64-character
    digests are shuffled, never the texts.
    """
    hashed = texts.select("path", F.sha2(F.col("text"), 256).alias("h"), F.length("text").alias("n"))
    groups = hashed.groupBy("h", "n").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("n_paths")
    ).where(F.col("n_paths") >= 2)
    return hashed.join(groups, ["h", "n"]).select("path", "group_path", "n_paths")


def missing_statements(accepted: DataFrame, statement_paths: DataFrame) -> DataFrame:
    """Months, cards and branches with coupons but no statement, for cards with statements."""
    coupons = accepted.where(F.col("card").isin("visa", "cabal", "maestro")).select(
        merchant_of(F.col("file_path")).alias("merchant"),
        F.year("sale_date").cast("int").alias("year"),
        F.month("sale_date").cast("int").alias("month"),
        "card", "branch", "amount",
    )
    card, branch, ok = name_fields(F.col("path"))
    nm = name_month_of(F.col("path"))
    stmts = statement_paths.select(
        merchant_of(F.col("path")).alias("merchant"),
        F.substring(nm, 1, 4).cast("int").alias("year"),
        F.substring(nm, 6, 2).cast("int").alias("month"),
        card.alias("card"), branch.alias("branch"),
    ).where(ok & nm.isNotNull()).distinct()
    keys = ["merchant", "year", "month", "card", "branch"]
    totals = coupons.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_coupons"), F.sum("amount").cast(TOTAL).alias("presented")
    )
    return totals.join(stmts, keys, "left_anti")


# ---------------------------------------------------------------- payment delays

def payment_lag(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """Days from a matched batch's last sale to its first payment."""
    month, year = period(F.col("sale_date"))
    last_sale = (
        coupons.select(month.alias("month"), year.alias("year"), "branch", "card", "batch", "sale_date")
        .groupBy(*KEY).agg(F.max("sale_date").alias("last_sale"))
    )
    pmonth, pyear = period(F.col("pay_date"))
    first_pay = (
        settlements.select(pmonth.alias("month"), pyear.alias("year"), "branch", "card", "batch", "pay_date")
        .groupBy(*KEY).agg(F.min("pay_date").alias("first_pay"))
    )
    return last_sale.join(first_pay, KEY).select(
        *KEY, "last_sale", "first_pay", F.datediff("first_pay", "last_sale").cast("int").alias("lag_days")
    )


def lag_summary(lags: DataFrame) -> DataFrame:
    return lags.groupBy("card", "year", "month").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min("lag_days").cast("int").alias("min_lag"),
        F.max("lag_days").cast("int").alias("max_lag"),
        F.avg("lag_days").cast("double").alias("mean_lag"),
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile delay per card from a mergeable quantile sketch."""
    q = F.percentile_approx("lag_days", [0.5, 0.95], accuracy)
    return lags.groupBy("card").agg(F.count(F.lit(1)).alias("n_batches"), q.alias("q")).select(
        "card", "n_batches", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def approx_distinct_batches(coupons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct batches per branch, card and month from a HyperLogLog++ sketch."""
    month, year = period(F.col("sale_date"))
    rows = coupons.select(year.alias("year"), month.alias("month"), "branch", "card", "batch")
    rows = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                      & F.col("branch").isNotNull() & F.col("card").isNotNull())
    return rows.groupBy("year", "month", "branch", "card").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("batch", rsd).cast("bigint").alias("distinct_batches"),
    )


# ---------------------------------------------------------------- fees

def fee_rates(settlements: DataFrame) -> DataFrame:
    """Effective fee rate per pay month, branch and card."""
    month, year = period(F.col("pay_date"))
    rows = settlements.select(
        year.alias("year"), month.alias("month"), "branch", "card", "amount",
        (F.col("commission") + F.col("tax") + F.col("extras")).alias("fee"),
    )
    agg = rows.groupBy("year", "month", "branch", "card").agg(
        F.sum("amount").cast(TOTAL).alias("settled"),
        F.sum("fee").cast(FEE_TOTAL).alias("fees"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    rate = F.when(F.col("settled") != 0, F.col("fees").cast("double") / F.col("settled").cast("double"))
    return agg.select("year", "month", "branch", "card", "settled", "fees", rate.alias("fee_rate"), "n_lines")


def fee_rate_outliers(rates: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Branch-months whose fee rate lies more than ``z_limit`` deviations from the card's mean."""
    rows = rates.where(F.col("fee_rate").isNotNull())
    stats = rows.groupBy("card").agg(
        F.avg("fee_rate").alias("mean_rate"), F.stddev_pop("fee_rate").alias("sd")
    )
    joined = null_safe_join(rows, stats, ["card"])
    z = (F.col("fee_rate") - F.col("mean_rate")) / F.col("sd")
    return joined.where((F.col("sd") > 0) & (F.abs(F.col("fee_rate") - F.col("mean_rate")) > z_limit * F.col("sd"))).select(
        "year", "month", "branch", "card", "fee_rate", "mean_rate", z.alias("z")
    )


# ---------------------------------------------------------------- reconciliation views

def reconciliation_rollup(recon: DataFrame) -> DataFrame:
    """Totals by (year, month, card, branch) with card, month and grand subtotals."""
    status = F.col("status")
    aggs = [
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(status == "paid").alias("n_paid"),
        F.count_if(status == "unpaid").alias("n_unpaid"),
        F.count_if(status == "mismatched").alias("n_mismatched"),
        F.coalesce(F.sum("presented"), _zero()).cast(TOTAL).alias("presented"),
        F.coalesce(F.sum("settled"), _zero()).cast(TOTAL).alias("settled"),
        F.coalesce(F.sum("fees"), _zero()).cast(TOTAL).alias("fees"),
        F.grouping_id("year", "month", "card", "branch").alias("_gid"),
    ]
    sets = [
        [F.col("year"), F.col("month"), F.col("card"), F.col("branch")],
        [F.col("year"), F.col("month"), F.col("card")],
        [F.col("year"), F.col("month")],
        [],
    ]
    out = recon.groupingSets(sets, "year", "month", "card", "branch").agg(*aggs)
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return out.select(level.cast("int").alias("level"), "year", "month", "card", "branch", *[
        "n_batches", "n_paid", "n_unpaid", "n_mismatched", "presented", "settled", "fees"
    ])


def branch_card_pivot(presented: DataFrame, cards=("visa", "cabal", "maestro")) -> DataFrame:
    """Monthly presented amount per branch, one column per card plus ``other``."""
    known = [F.coalesce(F.sum(F.when(F.col("card") == c, F.col("presented"))), _zero()).cast(TOTAL).alias(c)
             for c in cards]
    other = F.coalesce(
        F.sum(F.when(F.col("card").isNull() | ~F.col("card").isin(*cards), F.col("presented"))), _zero()
    ).cast(TOTAL).alias("other")
    out = presented.groupBy("year", "month", "branch").agg(*known, other)
    total = sum((F.col(c) for c in [*cards, "other"]), _zero())
    return out.withColumn("total", total.cast(TOTAL))


def top_mismatches(recon: DataFrame, top: int = 10) -> DataFrame:
    """Each month's ``top`` largest mismatches by absolute difference.

    A month's top-k is drawn from the top-k of each branch and card first,
    so no task ever sorts a whole month.
    """
    rows = recon.where((F.col("status") == "mismatched") & F.col("year").isNotNull() & F.col("month").isNotNull())
    order = [F.abs("difference").desc(), F.col("branch").asc(), F.col("card").asc(), F.col("batch").asc()]
    local = Window.partitionBy("year", "month", "branch", "card").orderBy(*order)
    pre = rows.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= top)
    final = Window.partitionBy("year", "month").orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
    return ranked.select("year", "month", F.col("rank").cast("int"), "branch", "card", "batch",
                         "presented", "settled", "difference")


def unpaid_aging(recon_first_sale: DataFrame, coupons: DataFrame, as_of="2020-01-31") -> DataFrame:
    """Unpaid batches aged from their first sale to ``as_of`` in 30-day buckets."""
    month, year = period(F.col("sale_date"))
    first = (
        coupons.select(month.alias("month"), year.alias("year"), "branch", "card", "batch", "sale_date")
        .groupBy(*KEY).agg(F.min("sale_date").alias("first_sale"))
    )
    unpaid = recon_first_sale.where(F.col("status") == "unpaid").select(*KEY, "presented")
    rows = null_safe_join(unpaid, first, KEY)
    day = F.lit(str(as_of)).cast("date")
    age = F.datediff(day, F.col("first_sale"))
    bucket = (
        F.when(F.col("age_days") <= 30, "0-30").when(F.col("age_days") <= 60, "31-60")
        .when(F.col("age_days") <= 90, "61-90").otherwise(">90")
    )
    return (
        rows.where(F.col("first_sale") <= day)
        .withColumn("age_days", age.cast("int"))
        .select(*KEY, "presented", "first_sale", "age_days", bucket.alias("bucket"))
    )


def monthly_trend(presented: DataFrame) -> DataFrame:
    """Each branch and card's monthly total against the previous calendar month."""
    totals = presented.where(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy(
        "branch", "card", "year", "month"
    ).agg(F.sum("presented").cast(TOTAL).alias("presented"))
    totals = totals.withColumn("_m", months_index(F.col("year"), F.col("month")))
    prev = totals.select("branch", "card", (F.col("_m") + 1).alias("_m"), F.col("presented").alias("prev_presented"))
    joined = null_safe_join(totals, prev, ["branch", "card", "_m"], "left")
    return joined.select(
        "branch", "card", "year", "month", "presented", "prev_presented",
        (F.col("presented") - F.col("prev_presented")).cast(TOTAL).alias("change"),
    )


def running_unpaid_balance(recon: DataFrame) -> DataFrame:
    """Per branch and month: unpaid presented amount and its running total."""
    rows = recon.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    monthly = rows.groupBy("branch", "year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "unpaid", F.col("presented"))), _zero()).cast(TOTAL).alias("unpaid")
    )
    w = Window.partitionBy("branch").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_unpaid", F.sum("unpaid").over(w).cast(TOTAL))


def late_month_settlements(recon: DataFrame, settled: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Unpaid batches settled under the same branch, card and batch the month after."""
    unpaid = recon.where(F.col("status") == "unpaid").select(
        *KEY, "presented",
        (months_index(F.col("year"), F.col("month")) + 1).alias("_next"),
    )
    later = settled.select(
        "branch", "card", "batch",
        months_index(F.col("year"), F.col("month")).alias("_next"),
        F.col("settlement_nos").alias("next_settlement_nos"),
        F.col("settled").alias("next_settled"),
    )
    joined = unpaid.join(later, ["branch", "card", "batch", "_next"])
    diff = F.round(F.col("next_settled") - F.col("presented"), 2).cast(TOTAL)
    out = joined.select(
        *KEY, "presented", "next_settlement_nos",
        F.col("next_settled").cast(TOTAL).alias("next_settled"), diff.alias("difference"),
    )
    return out.withColumn(
        "next_status", F.when(F.abs("difference") < F.lit(tolerance), "paid").otherwise("mismatched")
    )


def duplicate_settlement_lines(settlements: DataFrame) -> DataFrame:
    """Settlement lines stored more than once (all nine columns equal, null equal to null)."""
    cols = ["branch", "card", "pay_date", "settlement_no", "batch", "amount", "commission", "tax", "extras"]
    return settlements.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)



def fee_breakdown(settlements: DataFrame) -> DataFrame:
    """Per pay month and card: settled amount and its commission, tax and extras, with their shares."""
    month, year = period(F.col("pay_date"))
    rows = settlements.select(year.alias("year"), month.alias("month"), "card", "amount",
                              "commission", "tax", "extras")
    agg = rows.groupBy("year", "month", "card").agg(
        F.sum("amount").cast(TOTAL).alias("settled"),
        F.sum("commission").cast(FEE_TOTAL).alias("commission"),
        F.sum("tax").cast(FEE_TOTAL).alias("tax"),
        F.sum("extras").cast(FEE_TOTAL).alias("extras"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    def share(c):
        return F.when(F.col("settled") != 0, F.col(c).cast("double") / F.col("settled").cast("double"))
    return agg.select("*", *[share(c).alias(f"{c}_share") for c in ["commission", "tax", "extras"]])


def branch_key_coverage(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every (branch, card) key of either ledger: rows on each side and which sides hold it.

    A key on one side only is a branch or card spelled differently by the
    uploads and the statements, or a card no processor statement covers.
    """
    c = coupons.select("branch", "card", F.lit(1).alias("c"), F.lit(0).alias("s"),
                       F.col("sale_date").alias("d"))
    s = settlements.select("branch", "card", F.lit(0).alias("c"), F.lit(1).alias("s"),
                           F.col("pay_date").alias("d"))
    agg = c.unionByName(s).groupBy("branch", "card").agg(
        F.sum("c").cast("bigint").alias("n_coupons"),
        F.sum("s").cast("bigint").alias("n_settlement_lines"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )
    side = (
        F.when((F.col("n_coupons") > 0) & (F.col("n_settlement_lines") > 0), "both")
        .when(F.col("n_coupons") > 0, "coupons_only")
        .otherwise("settlements_only")
    )
    return agg.withColumn("sides", side)


def processor_balance(coupons: DataFrame, settlements: DataFrame) -> DataFrame:
    """What processors owe per branch and card at each month end.

    One row per calendar month from the pair's first month to the latest month of
    either ledger.  A null branch or card is a value of its own; rows without a date
    are left out and null amounts count as 0.
    """
    nothing = F.lit(0).cast(TOTAL)

    def moves(rows: DataFrame, day: str, presented, settled) -> DataFrame:
        return rows.where(F.col(day).isNotNull()).select(
            "branch", "card", F.trunc(day, "MM").alias("m"), presented.alias("presented"), settled.alias("settled"))

    amount = F.coalesce(F.col("amount").cast(TOTAL), nothing)
    moved = moves(coupons, "sale_date", amount, nothing).unionByName(moves(settlements, "pay_date", nothing, amount))
    monthly = moved.groupBy("branch", "card", "m").agg(
        F.sum("presented").cast(TOTAL).alias("presented"), F.sum("settled").cast(TOTAL).alias("settled"))
    last = F.lit(monthly.agg(F.max("m")).first()[0]).cast("date")
    idle = monthly.groupBy("branch", "card").agg(F.min("m").alias("first")).select(
        "branch", "card", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("m"),
        nothing.alias("presented"), nothing.alias("settled"))
    account = Window.partitionBy("branch", "card").orderBy("m")
    return (
        monthly.unionByName(idle).groupBy("branch", "card", "m")
        .agg(F.sum("presented").cast(TOTAL).alias("presented"), F.sum("settled").cast(TOTAL).alias("settled"))
        .withColumn("closing", F.sum(F.col("presented") - F.col("settled")).over(account).cast(TOTAL))
        .select("branch", "card", F.year("m").alias("year"), F.month("m").alias("month"),
                F.coalesce(F.lag("closing").over(account), nothing).alias("opening"), "presented", "settled", "closing")
    )
