"""Which presented batches will end unpaid or mismatched?  A logistic model.

Each presented batch key becomes one feature row: its card, how close its
last sale is to the month end (a batch sold on the last day is often paid
in the next month and so shows as unpaid), its number of coupons, its size
and whether it holds refunds.  The label is 1 for 'unpaid' or
'mismatched'.  The model is fitted with Spark ML (distributed gradient
aggregation) on periods up to a cut-off and scores every later batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions.dates import months_index

FEATURES = ["card_vec", "days_to_month_end", "n_coupons_log", "presented_log", "has_refund", "late_sale"]


def batch_features(coupons: DataFrame, recon: DataFrame) -> DataFrame:
    """One row per presented key with a known status: features and label."""
    month, year = F.month("sale_date").cast("int"), F.year("sale_date").cast("int")
    per_key = coupons.select(month.alias("month"), year.alias("year"), "branch", "card", "batch",
                             "sale_date", "amount").groupBy(*KEY).agg(
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("n_coupons"),
        F.max(F.when(F.col("amount") < 0, 1).otherwise(0)).alias("has_refund"),
    )
    rows = recon.where(F.col("status").isNotNull()).select(*KEY, "presented", "status").join(per_key, KEY)
    to_end = F.datediff(F.last_day("last_sale"), F.col("last_sale"))
    return rows.select(
        *KEY, "status",
        F.coalesce("card", F.lit("")).alias("card_key"),
        to_end.cast("double").alias("days_to_month_end"),
        (to_end <= 2).cast("double").alias("late_sale"),
        F.log1p("n_coupons").alias("n_coupons_log"),
        F.log1p(F.abs(F.coalesce(F.col("presented").cast("double"), F.lit(0.0)))).alias("presented_log"),
        F.col("has_refund").cast("double").alias("has_refund"),
        (F.col("status") != "paid").cast("double").alias("label"),
        months_index(F.col("year"), F.col("month")).alias("_period"),
    )


def fit_and_score(features: DataFrame, train_until: tuple[int, int]) -> DataFrame:
    """Fit on periods up to ``train_until`` (year, month) and score the later ones."""
    cut = train_until[0] * 12 + (train_until[1] - 1)
    train = features.where(F.col("_period") <= cut)
    test = features.where(F.col("_period") > cut)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="card_key", outputCol="card_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["card_idx"], outputCols=["card_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        *KEY, "status", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("risk"),
        F.col("prediction").cast("int").alias("predicted"),
    )
