import math
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.rows import (
    make_dataframe,
    format_rows,
    make_raw_inputs,
    make_record,
    make_transaction,
)
from tieout import InvalidRows, reconcile
from tieout.functions.cells import float_to_amount


def make_double_amount_inputs(spark, legs, records):
    double_amount = col("amount").cast("double")
    return [
        df.withColumn("amount", double_amount)
        for df in make_raw_inputs(spark, legs, records)
    ]


def test_rounds_exact_binary_value_to_cents_half_even(spark):
    rng = Random(0)
    numbers = [
        2.675,
        0.125,
        0.375,
        0.005,
        0.0004,
        5e-324,
        12000000.5,
        999999999999999.875,
    ]
    for digits in range(1, 18):
        midpoints = [(rng.randrange(10**digits) + 0.5) / 100 for _ in range(200)]
        numbers += [
            math.nextafter(mid, target)
            for mid in midpoints
            for target in (0, mid, math.inf)
        ]
    df = make_dataframe(spark, "number double", [(number,) for number in numbers])
    actual = [
        amount for (amount,) in df.select(float_to_amount(col("number"))).collect()
    ]
    assert actual == [
        Decimal(n).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for n in numbers
    ]


def test_large_and_tiny_doubles_match(spark):
    legs = make_transaction("large", "12000000.5") + make_transaction("tiny", "0.0004")
    result = reconcile(
        *make_double_amount_inputs(
            spark,
            legs,
            [make_record("large", "12000000.5"), make_record("tiny", "0.01")],
        )
    )
    assert format_rows(result.outcomes) == [
        "large MATCHED 12000000.50 12000000.50 1 0.00",
        "tiny MATCHED 0.00 0.01 1 0.00",
    ]


def test_rejects_invalid_double_amounts(spark):
    records = [
        make_record("A", amount)
        for amount in ("NaN", "inf", "-inf", "1e15", "0", "-1", None)
    ]
    with pytest.raises(InvalidRows, match=r"feed rows: 7.*\(amount\)"):
        reconcile(*make_double_amount_inputs(spark, [], records))
