"""Dense line numbers inside large ordered groups without one task per group.

``row_number()`` over ``partitionBy(group)`` sorts each whole group in one
task.  ``numbered`` splits a group into sub-groups (``split`` columns, a
prefix of the order), numbers rows inside each sub-group, and adds the row
count of all earlier sub-groups, computed over the small table of
sub-group counts.  The result equals a single ``row_number`` over the
group ordered by ``split + order``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: list, split: list, order: list, name: str = "rn") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``group`` by ``split + order``.

    Null values sort first.  Null-safe equality joins the offsets back.
    """
    sub = group + split
    inner = Window.partitionBy(*sub).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = df.withColumn("_rn_in", F.row_number().over(inner))
    counts = ranked.groupBy(*sub).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*group)
        .orderBy(*[F.col(c).asc_nulls_first() for c in split])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    renamed = offsets.withColumnsRenamed({c: f"_o_{c}" for c in sub})
    joined = ranked.join(renamed, [ranked[c].eqNullSafe(renamed[f"_o_{c}"]) for c in sub], "inner")
    return joined.withColumn(name, (F.col("_rn_in") + F.col("_off")).cast("int")).drop(
        "_rn_in", "_off", *[f"_o_{c}" for c in sub]
    )
