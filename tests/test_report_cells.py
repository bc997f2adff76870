"""Report cell printing."""

from decimal import Decimal

import pytest
from batchrecon.functions.report import money_cell, text_cell
from pyspark.sql import functions as F


@pytest.mark.parametrize(
    "value, text",
    [
        (Decimal("500.00"), "500,0"),
        (Decimal("75.25"), "75,25"),
        (Decimal("75.20"), "75,2"),
        (Decimal("-0.49"), "-0,49"),
        (Decimal("0"), "0,0"),
        (Decimal("12345678.90"), "12345678,9"),
        (None, "None"),
    ],
)
def test_money_cell(spark, value, text):
    df = spark.createDataFrame([(value,)], "v decimal(38,2)")
    assert df.select(money_cell(F.col("v"))).first()[0] == text


def test_text_cell_turns_dots_into_commas(spark):
    df = spark.createDataFrame([("av. sur",), (None,)], "v string")
    assert [r[0] for r in df.select(text_cell(F.col("v"))).collect()] == ["av, sur", "None"]
